"""Incremental loads that update stored orders and sales without a full rebuild.

The jobs that take a ``cutoff`` treat the orders received before it as the initial load, and the
remaining orders as the next batch.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit, struct

from starmart.cleaning.layer import CleanLayer
from starmart.cleaning.operations import ORDER_VALUE_SCHEMA
from starmart.operators.ordering import assign_surrogate_key
from starmart.session import run_concurrently
from starmart.sinks.keyed_table import KeyedTable
from starmart.sources.exports import FILE_POSITION
from starmart.storage import materialize, new_run_folder
from starmart.warehouse.fact import (
    ORDER_ROW,
    OrderRows,
    lines_awaiting_orders,
    build_batch_sales,
)
from starmart.warehouse.loads import open_warehouse
from starmart.warehouse.monthly_fact import MonthlyFactTable
from starmart.warehouse.star import StarSchemaSource
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import NUMBERED_SALE_FACT, SALE_FACT

DEFAULT_CUTOFF = datetime(2023, 7, 1)

# The latest row's file position is stored as a tie-breaker for later merges.
CURRENT_ORDER_SCHEMA = {
    **ORDER_VALUE_SCHEMA,
    "first_received_at": "timestamp_ntz",
    "last_received_at": "timestamp_ntz",
    **FILE_POSITION,
}


def assign_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys from 1, ordered by date and then the other columns."""
    fact = StarSchemaSource(spark, data_dir).table(SALE_FACT)
    leading_cols = ("date_id", "order_id")
    sort_cols = [
        *leading_cols,
        *(name for name in fact.columns if name not in leading_cols),
    ]
    return assign_surrogate_key(
        fact, "product_sale_id", [*map(asc_nulls_last, sort_cols)]
    )


def append_sales(warehouse: Warehouse, sales: DataFrame, batch_no: int) -> None:
    """Append a batch of fact rows with the next sequential ids, unless it is already loaded."""
    load_id = f"batch-{batch_no}"
    if warehouse.is_loaded(NUMBERED_SALE_FACT, load_id):
        return
    last_id = sum(
        load.row_count for load in warehouse.finished_loads(NUMBERED_SALE_FACT)
    )
    keyed_df = assign_surrogate_key(sales, "product_sale_id", start=last_id + 1)
    warehouse.load(
        NUMBERED_SALE_FACT, keyed_df.withColumn("batch_no", lit(batch_no)), load_id
    )


def append_fact_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    first_batch_no: int = 1,
) -> DataFrame:
    """Load the sales as two batches split at the cutoff, then replay the second batch.

    To load further batches, pass a ``first_batch_no`` that the warehouse has not used yet.
    """
    orders, pending_lines = _stored_sale_inputs(spark, data_dir)
    initial_sales = build_batch_sales(
        orders.filter(_received_before(cutoff)), pending_lines
    )
    new_sales = build_batch_sales(
        orders.filter(~_received_before(cutoff)), pending_lines
    )
    warehouse = open_warehouse(spark, warehouse_dir)
    for offset, sales in [(0, initial_sales), (1, new_sales), (1, new_sales)]:
        append_sales(warehouse, sales, first_batch_no + offset)
    return warehouse.read(NUMBERED_SALE_FACT)


def refresh_fact_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge a batch into the month-partitioned fact table and compare totals before and after.

    The batch may contain only new orders or repeat earlier ones; existing sales are preserved
    either way. If the table does not exist, it is initialized with the sales before the cutoff.
    """
    orders, pending_lines = _stored_sale_inputs(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "monthly_fact")
    fact = MonthlyFactTable(spark, f"{folder}/monthly_sale_fact")
    if not fact.exists():
        fact.merge(
            build_batch_sales(
                orders.filter(_received_before(cutoff)), pending_lines, [ORDER_ROW]
            )
        )
        orders = orders.filter(~_received_before(cutoff))
    before = _monthly_totals(fact).alias("before")
    fact.merge(build_batch_sales(orders, pending_lines, [ORDER_ROW]))
    after = _monthly_totals(fact).alias("after")
    comparison = after.join(
        before, expr("after.month_start <=> before.month_start"), "left"
    )
    return comparison.selectExpr(
        "after.month_start",
        "zeroifnull(before.row_count) AS rows_before",
        "after.row_count AS rows_after",
        "after.quantity AS quantity_after",
        "after.refresh IS DISTINCT FROM before.refresh AS was_rewritten",
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """Return the latest clean row for each order, with its first and last received timestamps."""
    versions = orders.withColumn("first_received_at", col("received_at"))
    return _latest_versions(
        versions.withColumnRenamed("received_at", "last_received_at")
    )


def current_order_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for upserting each batch's `current_orders`."""
    return KeyedTable(
        spark, f"{folder}/current_orders", CURRENT_ORDER_SCHEMA, _latest_versions
    )


def merge_orders(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert one batch into the current orders table (one row per order) and return the table."""
    table = current_order_table(spark, output_dir)
    table.merge(current_orders(CleanLayer(spark, data_dir).table("orders")))
    return table.read().drop(*FILE_POSITION)


def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Simulate `merge_orders` on two batches split at the cutoff, then replay the first batch.

    Corrections replace earlier versions, and the replayed batch does not revert them.
    """
    orders = materialize(CleanLayer(spark, data_dir).table("orders"))
    table = current_order_table(
        spark, output_dir or new_run_folder(spark, "current_orders")
    )
    is_before_cutoff = _received_before(cutoff)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, is_before_cutoff):
        table.merge(current_orders(orders.filter(batch_filter)))
    return table.read().drop(*FILE_POSITION)


def _latest_versions(versions: DataFrame) -> DataFrame:
    value_cols = [name for name in ORDER_VALUE_SCHEMA if name != "order_id"]
    orders = versions.groupBy("order_id").agg(
        F.min("first_received_at").alias("first_received_at"),
        F.max(struct("last_received_at", *FILE_POSITION, *value_cols)).alias("latest"),
    )
    return orders.select("*", "latest.*").select(*CURRENT_ORDER_SCHEMA)


def _monthly_totals(fact: MonthlyFactTable) -> DataFrame:
    by_month = fact.read().groupBy("month_start", "refresh")
    return by_month.agg(
        count("*").alias("row_count"), F.sum("quantity").alias("quantity")
    )


def _stored_sale_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, OrderRows]:
    """Materialize the clean orders and the line items to join to them, for reuse across batches."""
    clean = CleanLayer(spark, data_dir)
    tasks = [
        partial(materialize, clean.table("orders")),
        partial(lines_awaiting_orders, clean),
    ]
    orders, pending_lines = run_concurrently(spark, tasks)
    return orders, pending_lines


def _received_before(cutoff: datetime) -> Column:
    return col("received_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
