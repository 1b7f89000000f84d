"""Tests for initial loads, refreshes and incremental loads of the star schema."""

import re
from datetime import date, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmart.cleaning.layer import CleanLayer
from starmart.session import using_settings
from starmart.sources.exports import MissingInputError
from starmart.warehouse import dimensions, increments, loads, tables
from starmart.warehouse import sql as expected
from starmart.warehouse.fact import lines_awaiting_orders, build_batch_sales
from starmart.warehouse.star import StarSchemaSource
from starmart.warehouse.store import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    largest_task_share,
    make_records,
    collect_tuples,
    write_exports,
)

PRODUCT_SCHEMA = (
    "product_id string, product_name string, product_type string, product_price double"
)
ORDER_SCHEMA = "order_id string, order_estimated_arrival_in_days int"
ORDER_SCHEMA += ", order_is_discount_availed boolean, order_delay_in_days int"


def write_single_product_exports(data_dir, orders, lines, links=(), campaigns=()):
    return write_exports(
        data_dir,
        product_list=[{"product_id": "PRODUCT00001"}],
        merchant_data=[{"merchant_id": "MERCHANT1"}],
        staff_data=[{"staff_id": "STAFF1"}],
        order_data=make_records(
            "order_id transaction_date", *orders, user_id="USER00001"
        ),
        line_item_products=[{"product_id": "PRODUCT00001"}] * len(lines),
        line_item_prices=make_records("order_id quantity", *lines),
        order_links=make_records("order_id merchant_id staff_id", *links),
        campaign_transactions=make_records(
            "order_id transaction_date campaign_id", *campaigns
        ),
    )


def test_fact_uses_placeholder_keys_and_preserves_duplicate_links(spark, tmp_path):
    data_dir = write_single_product_exports(
        tmp_path,
        orders=[("a", "2021-03-04"), ("b", "junk")],
        lines=[("a", "1"), ("b", "2"), ("unordered", "3")],
        links=[
            ("a", "MERCHANT1", "STAFF2"),
            ("b", "MERCHANT1", "STAFF1"),
            ("b", "M1", "S1"),
        ],
        campaigns=[("a", "2021-03-05", "CAMPAIGN1"), ("b", None, "CAMPAIGN2")],
    )
    fact_df = StarSchemaSource(spark, data_dir).table(tables.SALE_FACT)
    placeholder_row = (
        "P00001",
        "a",
        1,
        "U00001",
        date(2021, 3, 4),
        "C00000",
        "M00000",
        "S0000000",
    )
    assert_rows_equal(
        fact_df,
        [placeholder_row, *[("P00001", "b", 2, "U00001", None, "C2", "M1", "S1")] * 2],
    )


def test_fact_distributes_skewed_order_across_partitions(as_if_large, spark, tmp_path):
    orders = [(f"order-{i}", "2021-03-04") for i in range(500)]
    lines = [(f"order-{0 if i % 7 else i % 500}", str(i)) for i in range(30_000)]
    links = [(order_id, "MERCHANT1", "STAFF1") for order_id, _ in orders[::2]]
    data_dir = write_single_product_exports(tmp_path, orders, lines, links)
    fact_df = StarSchemaSource(spark, data_dir).table(tables.SALE_FACT)
    assert_matches_sql(fact_df, expected.PRODUCT_SALE_FACT, data_dir)
    assert largest_task_share(fact_df) < 0.4


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_fact_distributes_order_skewed_only_by_join_fanout(
    spark, tmp_path, broadcast_limit
):
    lines = [("a", str(i)) for i in range(1500)] + [("b", "1")]
    links = [("a", "MERCHANT1", "STAFF1")] * 1500
    data_dir = write_single_product_exports(
        tmp_path, [("a", "2021-03-04"), ("b", "2021-03-04")], lines, links
    )
    with using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        fact_df = StarSchemaSource(spark, data_dir).table(tables.SALE_FACT)
        by_partition = fact_df.selectExpr(
            "spark_partition_id() AS task", "quantity"
        ).groupBy("task")
        _, row_counts, quantities = zip(
            *collect_tuples(by_partition.agg(count("*"), F.sum("quantity"))),
            strict=True,
        )
    assert (sum(row_counts), sum(quantities)) == (
        1500 * 1500 + 1,
        1500 * sum(range(1500)) + 1,
    )
    assert max(row_counts) < sum(row_counts) / 3


def test_orders_with_many_rows_or_links_load_completely(as_if_large, spark, tmp_path):
    start_date = date(2000, 1, 1)
    orders = [("resent", str(start_date + timedelta(days))) for days in range(6000)]
    orders += [("linked", "2021-03-04"), ("badly linked", "2021-03-04")]
    links = [
        ("linked", "MERCHANT1", "STAFF1"),
        ("badly linked", "MERCHANT1", "STAFF2"),
    ] * 6000
    lines = [(order_id, "1") for order_id in ("resent", "linked", "badly linked")]
    data_dir = write_single_product_exports(
        tmp_path, orders, lines, links, [("resent", "2000-01-02", "C1")]
    )
    fact_df, order_dim_df = StarSchemaSource(spark, data_dir).tables(
        tables.SALE_FACT, tables.ORDER_DIMENSION
    )
    assert_matches_sql(fact_df, expected.PRODUCT_SALE_FACT, data_dir)
    assert_matches_sql(order_dim_df, expected.ORDER_DIMENSION, data_dir)


def test_fact_joins_share_one_shuffle_and_broadcast_only_products(
    as_if_large, spark, shop
):
    plan = get_executed_plan(StarSchemaSource(spark, shop).table(tables.SALE_FACT))
    assert len(re.findall(r"Exchange hashpartitioning\(\w*order_id", plan)) == 4
    assert plan.count("BroadcastExchange") == 1
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Cartesian", "SinglePartition")
    )


def test_order_batch_does_not_shuffle_stored_line_items(
    as_if_large, spark, shop, built
):
    clean_layer = CleanLayer(spark, built(shop))
    sales_df = build_batch_sales(
        clean_layer.table("orders"), lines_awaiting_orders(clean_layer)
    )
    assert get_executed_plan(sales_df).count("Exchange") == 1
    assert_matches_sql(sales_df, expected.PRODUCT_SALE_FACT, shop)


def test_date_dimension_spans_five_years_and_appends_only_new_dates(spark, tmp_path):
    data_dir = write_single_product_exports(
        tmp_path / "raw", orders=[("a", "2020-01-01")], lines=[]
    )
    rows = collect_tuples(
        loads.load_date_dimension(spark, data_dir, str(tmp_path), date(2020, 1, 1))
    )
    assert (len(rows), max(rows)[0], sum(row[8] for row in rows)) == (
        1826,
        date(2024, 12, 30),
        45,
    )
    assert (
        loads.load_date_dimension(
            spark, data_dir, str(tmp_path), date(2020, 1, 3)
        ).count()
        == 1828
    )


def test_date_dimension_is_empty_when_orders_start_after_end_date(spark):
    orders_df = create_df(spark, "transaction_date date", [(date(2040, 1, 1),)])
    assert dimensions.date_dimension(orders_df, date(2020, 1, 1)).isEmpty()


def test_time_dimension(spark, tmp_path):
    assert loads.load_time_dimension(spark, str(tmp_path)).count() == 1440
    time_dim_df = dimensions.time_dimension(
        spark, time(9, 59), time(10, 2), timedelta(seconds=90)
    )
    assert_rows_equal(
        time_dim_df, [(35940, 9, 59, 0), (36030, 10, 0, 30), (36120, 10, 2, 0)]
    )


def test_load_fails_before_writing_when_clean_table_is_missing(spark, tmp_path):
    (tmp_path / "layer/clean").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="clean_staff"):
        loads.load_staff_dimension(spark, f"{tmp_path}/layer", f"{tmp_path}/warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_full_refresh_overwrites_table_and_backup(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/Ann's warehouse")
    for name in ("old", "new"):
        warehouse.load(
            tables.PRODUCT_DIMENSION,
            create_df(spark, PRODUCT_SCHEMA, [("P1", name, "", 1.0)]),
        )
    for read in (warehouse.read, warehouse.read_backup):
        assert_rows_equal(
            read(tables.PRODUCT_DIMENSION), [("P1", "new", "", Decimal(1))]
        )


def test_interrupted_refresh_preserves_existing_rows(spark, tmp_path):
    table = tables.PRODUCT_DIMENSION
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(table, create_df(spark, PRODUCT_SCHEMA, [("P1", "old", "", 1.0)]))
    warehouse.write(
        table, create_df(spark, PRODUCT_SCHEMA, [("P1", "new", "", 1.0)]), "unfinished"
    )
    catalog_df = spark.table(warehouse.ensure_table(table))
    for df in (warehouse.read(table), warehouse.read_backup(table), catalog_df):
        assert_rows_equal(df, [("P1", "old", "", Decimal(1))])


def test_appends_are_idempotent_and_visible_in_new_namespace(spark, tmp_path):
    def create_order_df(order_id):
        return create_df(spark, ORDER_SCHEMA, [(order_id, None, False, 0)])

    table = tables.ORDER_DIMENSION
    warehouse = Warehouse(spark, str(tmp_path))
    for order_id, load_id in [("a", "1"), ("b", "2"), ("sent again", "2")]:
        warehouse.load(table, create_order_df(order_id), load_id)
    warehouse.write(table, create_order_df("unfinished"), "3")
    for instance in (
        warehouse,
        Warehouse(spark, str(tmp_path), namespace="reattached"),
    ):
        for df in (instance.read(table), spark.table(instance.ensure_table(table))):
            assert_rows_equal(df.select("order_id"), [("a",), ("b",)])
    first_load = warehouse.finished_loads(table)[0]
    assert (first_load.row_count, first_load.columns_with_nulls) == (
        1,
        ["order_estimated_arrival_in_days"],
    )


def test_incremental_loads_continue_surrogate_key_sequence(spark, shop):
    fact_df = increments.append_fact_increment(spark, shop)
    assert_matches_sql(fact_df.drop("product_sale_id"), expected.SALES_BY_BATCH, shop)
    ids, batches = zip(
        *sorted(collect_tuples(fact_df.select("product_sale_id", "batch_no"))),
        strict=True,
    )
    assert list(ids) == list(range(1, len(ids) + 1))
    assert list(batches) == sorted(batches) and set(batches) == {1, 2}
