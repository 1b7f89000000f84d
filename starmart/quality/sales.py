"""Audit the sales fact table and reconcile it against the source order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from starmart.cleaning.layer import CleanLayer
from starmart.operators.columns import add_label_columns, union_shards
from starmart.operators.profiling import load_audit
from starmart.quality.constraints import find_orphan_keys
from starmart.warehouse.fact import counting_links, product_lookup
from starmart.warehouse.star import StarSchemaSource
from starmart.warehouse.tables import PLACEHOLDERS, SALE_FACT


def fact_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's row count and per-column nulls and placeholders before loading."""
    return load_audit(
        StarSchemaSource(spark, data_dir).rows_to_load(SALE_FACT), PLACEHOLDERS
    )


def unknown_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs in the order links that are missing from the merchant or staff table.

    If either key is orphaned, the order's sales lose both their merchant and staff attribution.
    """
    links, *parent_dfs = CleanLayer(spark, data_dir).tables(
        "order_links", "merchants", "staff"
    )
    parents_by_key = dict(zip(["merchant_id", "staff_id"], parent_dfs, strict=True))
    return find_orphan_keys(links, parents_by_key).withColumnRenamed(
        "row_count", "link_rows"
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines the fact load drops, keeps once or duplicates, by file and reason.

    Lines, orders and links are aggregated before joining on ``order_id`` to limit hot-key skew.
    """
    clean = CleanLayer(spark, data_dir)
    lines, products, orders = clean.tables("line_items", "products", "orders")
    order_refs = union_shards(
        [
            add_label_columns(orders.select("order_id"), is_link=False),
            add_label_columns(counting_links(clean).select("order_id"), is_link=True),
        ]
    )
    order_counts = order_refs.groupBy("order_id").agg(
        count_if(~col("is_link")).alias("order_rows"),
        count_if("is_link").alias("links"),
    )
    known_products = product_lookup(
        add_label_columns(products, is_listed=True), "is_listed"
    )
    line_totals = (
        lines.join(known_products, "product_id", "left")
        .groupBy("file_no", "order_id", "is_listed")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("quantity"))
        .join(order_counts, "order_id", "left")
    )
    order_rows = zeroifnull("order_rows")
    outcome = (
        when(isnull("is_listed"), "unknown_product")
        .when(order_rows == 0, "no_order")
        .when(order_rows > 1, "repeated_order")
        .when(col("links") > 1, "repeated_link")
        .otherwise("once")
    )
    fanout = when(col("is_listed"), order_rows * greatest("links", lit(1))).otherwise(0)
    return line_totals.groupBy("file_no", outcome.alias("outcome")).agg(
        F.sum("lines").alias("line_count"),
        F.sum("quantity").alias("line_quantity"),
        F.sum(fanout * col("lines")).alias("fact_rows"),
        F.sum(fanout * col("quantity")).alias("fact_quantity"),
    )
