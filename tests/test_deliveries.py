"""Tests for reading files in place and ingesting department files as export tables."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starmart.analytics.sql import WIDE_SALES
from starmart.plans.department_files import build_from_files, run_from_department_files
from starmart.session import using_settings
from starmart.sources.line_files import pair_line_files
from starmart.sources.split_files import read_csv
from tests.sample_files import as_csv
from tests.support import assert_matches_sql, assert_rows_equal, sample_dir


def write_file(path, data):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return str(path)


@pytest.mark.parametrize("split_bytes", ["3k", "1m"])
def test_line_files_pair_by_position_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    def make_products_csv(count):
        return as_csv(
            ["", "product_name", "Product Id"],
            [[7, f' "{n}", ', n] for n in range(count)],
        )

    def make_prices_csv(count):
        return as_csv(
            ["order_id", "price", "quantity"], [[n, "NA", ""] for n in range(count)]
        )

    files = {
        "products1": make_products_csv(900),
        "products2": make_products_csv(3),
        "products3": make_products_csv(5),
    }
    for name, data in {
        **files,
        "prices1": make_prices_csv(800),
        "prices2": make_prices_csv(4),
    }.items():
        write_file(tmp_path / f"{name}.csv", data)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        globs = (f"{tmp_path}/{prefix}*.csv" for prefix in ("products", "prices"))
        paired_df = pair_line_files(spark, *globs, file_no_pattern=r"(\d+)\.csv$")
    expected = [
        (file_no, n, str(n), f' "{n}", ', str(n), "NA", None)
        for file_no, count in [(1, 800), (2, 3)]
        for n in range(count)
    ]
    assert_rows_equal(paired_df, expected)


def test_read_csv_returns_no_rows_for_empty_directory(spark, tmp_path):
    assert read_csv(spark, str(tmp_path), ["a"]).isEmpty()


def test_read_csv_fails_on_header_mismatch(spark, tmp_path):
    write_file(tmp_path / "1.csv", b"a,b\n1,2\n")
    write_file(tmp_path / "2.csv", b"b,a\n1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_sales_from_sample_files_match_sql_on_landed_tables(spark, tmp_path):
    sales_df = run_from_department_files(
        spark, sample_dir("sf0.01"), str(tmp_path), trusted=True
    )
    [landed_dir] = tmp_path.glob("raw/*")
    assert sales_df.count() > 1000
    assert_matches_sql(sales_df, WIDE_SALES, str(landed_dir))


def test_manifest_load_is_idempotent_and_rejects_changed_files(spark, tmp_path):
    delays_path = write_file(tmp_path / "delays.csv", b"order_id,delay in days\na,2\n")
    entries = [{"export": "order_delays", "path": delays_path}]
    manifest_path = write_file(tmp_path / "manifest.json", json.dumps(entries).encode())
    for _ in range(2):
        row_counts_df = build_from_files(spark, manifest_path, f"{tmp_path}/warehouse")
        assert_rows_equal(
            row_counts_df.filter("row_count > 0"), [("order_dimension", 1, 1)]
        )
    write_file(tmp_path / "delays.csv", b"order_id,delay in days\na,2\nb,3\n")
    with pytest.raises(ValueError, match="new run date"):
        build_from_files(spark, manifest_path, f"{tmp_path}/warehouse")
