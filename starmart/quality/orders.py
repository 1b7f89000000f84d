"""Data quality reports for order ingestion: rejected rows, late arrivals and mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    struct,
    when,
    zeroifnull,
)

from starmart.cleaning.layer import CleanLayer
from starmart.cleaning.operations import (
    CRITICAL_ORDER_COLUMNS,
    ORDER_VALUE_SCHEMA,
    has_valid_user,
    count_orders_by_stage,
)
from starmart.functions.calendar import month_start, months_apart
from starmart.operators.dedup import dedup_keep_first
from starmart.operators.joins import with_group_aggregates
from starmart.operators.ordering import top_n_per_key
from starmart.sinks.files import write_parquet
from starmart.sources.exports import FILE_POSITION, ORDER_COLUMNS, read_export
from starmart.storage import new_run_folder


def order_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage, per order file."""
    return count_orders_by_stage(read_export(spark, data_dir, "order_data"))


def preview_clean_orders(
    spark: SparkSession, data_dir: str, rows_per_file: int = 5
) -> DataFrame:
    """Return the first cleaned rows of each order file, for the run log."""
    orders = CleanLayer(spark, data_dir).table("orders")
    preview_df = top_n_per_key(
        orders, ["file_no"], ["row_no"], rows_per_file, "position"
    )
    return preview_df.select("file_no", "position", *ORDER_VALUE_SCHEMA)


def rejected_orders(raw_df: DataFrame) -> DataFrame:
    """Return the raw order rows dropped by cleaning, each with the first matching ``reason``."""
    duplicate_aggs = [F.min("row_no").alias("first_row_no"), count("*").alias("copies")]
    annotated_df = with_group_aggregates(
        raw_df,
        ["file_no", *ORDER_COLUMNS],
        duplicate_aggs,
        "row_no",
        "copies > 1",
        "left",
    )
    reason = when(expr("row_no > first_row_no"), "duplicate")
    for name in CRITICAL_ORDER_COLUMNS:
        reason = reason.when(isnull(name), f"null_{name}")
    reason = reason.when(~has_valid_user(), "invalid_user_id")
    labeled_df = annotated_df.select(
        *FILE_POSITION, *ORDER_COLUMNS, reason.alias("reason")
    )
    return labeled_df.filter("reason IS NOT NULL")


def quarantine_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order rows dropped by cleaning to a quarantine table so they can be repaired."""
    rejected_df = rejected_orders(read_export(spark, data_dir, "order_data"))
    base_dir = output_dir or new_run_folder(spark, "quarantine")
    return write_parquet(rejected_df, f"{base_dir}/quarantine/orders")


def resent_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with multiple cleaned rows and flag the columns that differ between them.

    The fact table counts every row. No differences indicate a resend; otherwise it is a correction.
    """

    def has_multiple_values(name: str) -> Column:
        return F.min(struct(name)) != F.max(struct(name))

    orders = CleanLayer(spark, data_dir).table("orders")
    summaries = orders.groupBy("order_id").agg(
        count("*").alias("order_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        has_multiple_values("user_id").alias("user_differs"),
        has_multiple_values("transaction_date").alias("date_differs"),
        has_multiple_values("estimated_arrival_in_days").alias("arrival_differs"),
    )
    return summaries.filter("order_rows > 1")


def campaign_order_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report campaign transactions that match no order row, with the mismatch reason.

    A mismatched arrival estimate gives the order multiple dimension rows. A mismatched date also
    causes its sales to lose their campaign attribution.
    """
    orders, transactions = CleanLayer(spark, data_dir).tables(
        "orders", "campaign_transactions"
    )
    transaction_cols = [
        "order_id",
        "campaign_id",
        "transaction_date",
        "estimated_arrival_in_days",
    ]
    order_versions = orders.groupBy(
        "order_id",
        col("transaction_date").alias("day"),
        col("estimated_arrival_in_days").alias("days"),
    ).agg(count("*").alias("copies"))
    date_matches = expr("copies IS NOT NULL AND day <=> transaction_date")
    compared = (
        transactions.join(order_versions, "order_id", "left")
        .groupBy(*transaction_cols)
        .agg(
            zeroifnull(F.sum("copies")).alias("order_rows"),
            bool_or(date_matches).alias("day_agrees"),
            bool_or(date_matches & expr("days <=> estimated_arrival_in_days")).alias(
                "agrees"
            ),
        )
    )
    reason = (
        when(col("order_rows") == 0, "no_order")
        .when(~col("day_agrees"), "date_differs")
        .otherwise("arrival_differs")
    )
    return compared.filter("NOT agrees").select(
        *transaction_cols, reason.alias("reason"), "order_rows"
    )


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in months from order date to first receipt, to size the reload lookback."""
    orders = CleanLayer(spark, data_dir).table("orders")
    dated_orders = orders.filter("transaction_date IS NOT NULL")
    lags = (
        dedup_keep_first(dated_orders, ["order_id"], ["received_at", *FILE_POSITION])
        .groupBy(
            month_start("transaction_date").alias("order_month"),
            months_apart("transaction_date", "received_at").alias("lag_months"),
        )
        .agg(count("*").alias("order_count"))
    )
    month_window = Window.partitionBy("order_month")
    running_total = F.sum("order_count").over(month_window.orderBy("lag_months"))
    return lags.withColumn(
        "complete_share", running_total / F.sum("order_count").over(month_window)
    )
