"""End-to-end tests for the pipelines and the command line."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starmart.plans import sql as expected
from starmart.plans.department_cleaning import run_department_cleaning
from starmart.plans.warehouse_build import build_warehouse, resume_warehouse_build
from starmart.quality.sql import PRIMARY_KEY_VIOLATIONS, REQUIRED_COLUMN_NULLS
from starmart.sources.exports import MissingInputError
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    parametrize_jobs,
    collect_tuples,
    write_exports,
)

JOBS = {
    run_department_cleaning: expected.CLEANING_ROW_COUNTS,
    resume_warehouse_build: expected.STAR_AFTER_RESTART,
}


@parametrize_jobs(JOBS)
def test_job_matches_reference_sql(spark, shop, job, sql):
    assert_matches_sql(job(spark, shop), sql, shop)


@pytest.mark.parametrize("data", ["shop", "empty_shop"])
def test_completed_build_reports_table_sizes_without_rebuilding(
    spark, request, built, data
):
    data_dir = request.getfixturevalue(data)
    warehouse_dir = built(data_dir)
    files_before = list_data_files(Path(warehouse_dir))
    assert_matches_sql(
        build_warehouse(spark, data_dir, warehouse_dir),
        expected.STAR_TABLE_SIZES,
        data_dir,
    )
    assert list_data_files(Path(warehouse_dir)) == files_before


def test_different_input_requires_new_run_date(spark, shop, empty_shop, built):
    with pytest.raises(ValueError, match="new run date"):
        build_warehouse(spark, empty_shop, built(shop))


def test_subsequent_build_appends_to_some_tables_and_overwrites_others(
    spark, shop, tmp_path
):
    first_run, second_run = (
        {
            row[0]: row[1:]
            for row in collect_tuples(
                build_warehouse(spark, shop, str(tmp_path), run_date)
            )
        }
        for run_date in (date(2024, 1, 1), date(2024, 1, 3))
    )
    assert second_run.pop("date_dimension") == tuple(
        days + 2 for days in first_run["date_dimension"]
    )
    for table_name, metrics in second_run.items():
        row_count, key_count, _ = first_run[table_name]
        load_count = 2 if table_name in ("order_dimension", "product_sale_fact") else 1
        assert metrics == (load_count * row_count, key_count, load_count * row_count)


def test_build_reports_constraint_violations(spark, shop, built):
    reports = {
        "primary_keys": PRIMARY_KEY_VIOLATIONS,
        "required_columns": REQUIRED_COLUMN_NULLS,
    }
    for name, sql in reports.items():
        violations_df = spark.read.parquet(f"{built(shop)}/reports/violations/{name}")
        assert_matches_sql(violations_df, sql, shop)


def test_cleaning_empty_input_reports_zero_row_counts(spark, empty_shop):
    counts_df = run_department_cleaning(spark, empty_shop).select("rows_in", "rows_out")
    assert_rows_equal(counts_df, [(0, 0)] * 12)


def test_cleaning_selected_departments_is_idempotent_and_logs_each_run(
    spark, shop, tmp_path
):
    first_run = collect_tuples(
        run_department_cleaning(spark, shop, str(tmp_path), ["business"])
    )
    assert_rows_equal(
        run_department_cleaning(spark, shop, str(tmp_path), ["business"]), first_run
    )
    assert [path.name for path in (tmp_path / "clean").iterdir()] == ["products"]
    assert (
        spark.read.parquet(f"{tmp_path}/run_log").select("run_id").distinct().count()
        == 2
    )


def test_rejects_unknown_departments(spark, shop):
    with pytest.raises(ValueError, match="legal"):
        run_department_cleaning(spark, shop, departments=["business", "legal"])


@pytest.mark.parametrize("run", [run_department_cleaning, build_warehouse])
def test_missing_input_fails_before_any_write(spark, tmp_path, run):
    with pytest.raises(MissingInputError, match="product_list is missing"):
        run(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    delays_path = f"{write_exports(tmp_path / 'raw')}/order_delays.parquet"
    pq.write_table(
        pq.read_table(delays_path).drop_columns("delay_in_days"), delays_path
    )
    with pytest.raises(
        MissingInputError, match="order_delays lacks the columns delay_in_days"
    ):
        run(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
