"""Tests that loads minimize shuffles, redundant writes and storage size."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.analytics import sales
from starmart.buckets import BucketSpec, read_bucket_spec
from starmart.cleaning.layer import CleanLayer
from starmart.cleaning.operations import LINE_ITEMS
from starmart.operators import joins
from starmart.plans.warehouse_build import (
    BuildRun,
    build_warehouse,
    resume_warehouse_build,
)
from starmart.session import using_settings
from starmart.sources.exports import (
    Exports,
    export_path,
    read_export,
    register_external_export,
)
from starmart.warehouse import repairs
from starmart.warehouse.fact import counting_links
from starmart.warehouse.star import StarSchemaSource
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import ORDER_DIMENSION, SALE_FACT, USER_DIMENSION
from tests.small_shop import COMBINED_EXPORTS, MARCH_EXPORTS, MASTER_DATA, MAY_EXPORTS
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_executed_plan,
    make_records,
    collect_tuples,
    write_exports,
)

ORDER_ID_SHUFFLE = "Exchange hashpartitioning(order_id"


@pytest.fixture(scope="module")
def two_deliveries(spark, tmp_path_factory):
    """Return the path of a warehouse loaded twice: the March order, then the March and May orders."""
    warehouse_dir = tmp_path_factory.mktemp("two_deliveries") / "the shop's warehouse"
    for month, tables in {4: MARCH_EXPORTS, 6: COMBINED_EXPORTS}.items():
        data_dir = write_exports(
            warehouse_dir.parent / f"month_{month}", **MASTER_DATA, **tables
        )
        BuildRun(
            Warehouse(spark, str(warehouse_dir)), data_dir, date(2021, month, 1)
        ).finish()
    return warehouse_dir


def test_counts_orders_across_deliveries_without_order_id_shuffle(
    spark, two_deliveries
):
    sizes_df = repairs.table_sizes(Warehouse(spark, str(two_deliveries)))
    assert ORDER_ID_SHUFFLE not in get_executed_plan(sizes_df)
    assert {("order_dimension", 4, 3), ("product_sale_fact", 8, 3)} < set(
        collect_tuples(sizes_df)
    )


def test_stored_clean_layer_joins_without_shuffle(spark, two_deliveries, as_if_large):
    clean_layer = CleanLayer(
        spark, f"{two_deliveries}/deliveries/2021-06-01"
    ).by_order()
    joined_df = (
        clean_layer.table("line_items")
        .join(clean_layer.table("orders"), "order_id")
        .select("order_id")
    )
    assert "Exchange" not in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, zip("aabbcc"))


@pytest.mark.parametrize(
    "table", [USER_DIMENSION, ORDER_DIMENSION], ids=lambda table: table.name
)
def test_dimension_merges_clean_tables_without_shuffle(spark, shop, built, table):
    stored_source = StarSchemaSource(spark, built(shop)).prepared_for(table)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dimension_df = stored_source.rows_to_load(table)
        assert "Exchange" not in get_executed_plan(dimension_df)
    assert_rows_equal(
        dimension_df, collect_tuples(StarSchemaSource(spark, shop).rows_to_load(table))
    )


@pytest.mark.parametrize("user_id", ["USER00001", None])
def test_skewed_user_id_disables_bucketing(spark, tmp_path, user_id):
    user_jobs = [{"export_name": "user_job", "user_id": user_id}] * 6_000
    assert (
        CleanLayer(
            spark, write_exports(tmp_path, user_exports=user_jobs)
        ).user_buckets()
        is None
    )


def test_tables_and_backups_are_compressed(two_deliveries):
    backups = list_data_files(two_deliveries / "backups/product_sale_fact")
    assert {gzip.decompress(path.read_bytes())[:19] for path in backups} == {
        b"product_id,order_id"
    }
    footers = map(pq.read_metadata, list_data_files(two_deliveries / "star"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


@pytest.mark.parametrize("order_id", ["a", None])
def test_skewed_order_id_disables_bucketing(spark, tmp_path, order_id):
    data_dir = write_exports(tmp_path, order_links=[{"order_id": order_id}] * 6_000)
    assert CleanLayer(spark, data_dir).by_order().buckets is None


def test_join_fanout_disables_fact_bucketing_despite_bucketed_inputs(spark, tmp_path):
    tables = {
        "order_links": MARCH_EXPORTS["order_links"] * 100,
        "line_item_products": [{"product_id": "PRODUCT00001"}] * 100,
        "line_item_prices": [
            {"order_id": "a", "quantity": f"{n + 1}"} for n in range(100)
        ],
    }
    data_dir = write_exports(tmp_path / "raw", **MASTER_DATA, **MARCH_EXPORTS | tables)
    run = BuildRun(Warehouse(spark, f"{tmp_path}/dwh"), data_dir, date(2021, 4, 1))
    run.store_clean_layer()
    assert (
        StarSchemaSource(spark, f"{tmp_path}/dwh/deliveries/2021-04-01")
        .clean.by_order()
        .buckets
    )
    assert run.buckets(SALE_FACT) is None and run.rows(SALE_FACT).count() == 10_000


@pytest.mark.parametrize("max_codes", [0, joins.MAX_CODES])
def test_line_items_match_with_and_without_product_encoding(
    spark, shop, monkeypatch, max_codes
):
    monkeypatch.setattr(joins, "MAX_CODES", max_codes)
    exports = Exports(spark, shop)
    assert_rows_equal(
        LINE_ITEMS.rows(exports, BucketSpec("order_id", 3)),
        collect_tuples(LINE_ITEMS.rows(exports)),
    )


def test_large_staff_table_does_not_shuffle_links_by_staff_id(spark, tmp_path):
    staff = [{"staff_id": f"STAFF{n}", "name": f"Sam {n:x}"} for n in range(20_000)]
    order_staff_pairs = [
        ("a", "STAFF1"),
        ("a", "STAFF1"),
        ("b", "STAFF20000"),
        ("c", None),
    ]
    links = make_records(
        "order_id staff_id", *order_staff_pairs, merchant_id="MERCHANT1"
    )
    data_dir = write_exports(
        tmp_path, **MASTER_DATA | {"staff_data": staff, "order_links": links}
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        valid_links_df = counting_links(CleanLayer(spark, data_dir).by_order())
        assert "hashpartitioning(staff_id" not in get_executed_plan(valid_links_df)
    assert_rows_equal(
        valid_links_df.select(*repairs.LINK_KEYS), [("a", "M1", "S1")] * 2
    )


def test_reads_registered_external_export(spark, tmp_path):
    external_path = export_path(
        write_exports(tmp_path / "may", **MAY_EXPORTS), "order_delays"
    )
    register_external_export(spark, f"{tmp_path}/june", "order_delays", external_path)
    assert_rows_equal(
        read_export(spark, f"{tmp_path}/june", "order_delays"), [("b", 0), ("c", 1)]
    )


def test_interrupted_and_resumed_builds_use_same_bucketing_and_backup_format(
    spark, tmp_path, monkeypatch
):
    layouts, original_write = [], Warehouse.write

    def write_and_capture_layout(warehouse, table, *args, **kwargs):
        record = original_write(warehouse, table, *args, **kwargs)
        if table is SALE_FACT:
            warehouse_dir = Path(warehouse.folder.uri.removeprefix("file:"))
            [load_dir] = warehouse_dir.glob("star/product_sale_fact/load_id=*")
            backup_suffixes = {
                path.suffix
                for path in list_data_files(warehouse_dir / "backups/product_sale_fact")
            }
            layouts.append(
                (read_bucket_spec(spark, [str(load_dir)]).key, backup_suffixes)
            )
        return record

    monkeypatch.setattr(Warehouse, "write", write_and_capture_layout)
    result_df = resume_warehouse_build(
        spark, write_exports(tmp_path, **MASTER_DATA, **COMBINED_EXPORTS)
    )
    assert layouts == [("order_id", {".gz"})] * 2
    assert ("product_sale_fact", 6, 2) in collect_tuples(result_df)


def test_build_counts_orders_without_order_id_shuffle(spark, two_deliveries):
    data_dir = f"{two_deliveries.parent}/month_6"
    sizes_df = build_warehouse(spark, data_dir, str(two_deliveries), date(2021, 6, 1))
    assert ORDER_ID_SHUFFLE not in get_executed_plan(sizes_df)
    assert ("product_sale_fact", 8, 3, 8) in collect_tuples(sizes_df)


def test_wide_table_joins_orders_using_bucketed_fact_scan(
    spark, tmp_path, monkeypatch, as_if_large
):
    plans, original_write = [], sales.write_parquet

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(sales, "write_parquet", capture_plan_and_write)
    wide_df = sales.sales_wide_table(
        spark, write_exports(tmp_path, **MASTER_DATA, **COMBINED_EXPORTS)
    )
    [fact_scan] = (
        line for line in plans[0].splitlines() if "Scan" in line and "date_id" in line
    )
    assert "Bucketed: true" in fact_scan
    assert_rows_equal(
        wide_df.select("order_id", "order_delay_in_days"),
        [("a", 4), ("b", 0), ("c", 1)] * 2,
    )
