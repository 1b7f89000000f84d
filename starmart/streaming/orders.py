"""Streaming jobs over incoming orders: clean orders, daily counts and the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from starmart.cleaning.layer import CleanLayer
from starmart.cleaning.operations import (
    ORDER_VALUE_SCHEMA,
    filter_valid_orders,
    standardize_orders,
)
from starmart.sinks.keyed_table import KeyedTable
from starmart.sources.exports import ORDER_COLUMNS
from starmart.storage import ScratchDir, new_run_folder
from starmart.streaming.running import (
    append_writer,
    run_until_caught_up,
    deduplicate_stream,
    read_appended,
    checkpointed_writer,
    stream_export,
    write_batch,
)
from starmart.warehouse.fact import OrderRows, lines_awaiting_orders, build_batch_sales
from starmart.warehouse.tables import SALE_FACT

DAILY_MEASURES = {
    "order_count": "bigint",
    "buyer_count": "bigint",
    "last_received_at": "timestamp_ntz",
}


def new_clean_orders(raw_df: DataFrame) -> DataFrame:
    """Return a stream of valid, typed order rows, deduplicated per file."""
    return standardize_orders(
        deduplicate_stream(
            filter_valid_orders(raw_df).select("file_no", *ORDER_COLUMNS)
        )
    )


def clean_orders_writer(raw_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append clean orders to ``<output_dir>/orders``."""
    return append_writer(new_clean_orders(raw_df), output_dir, "orders")


def stream_clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming orders, deduplicating each file's rows across micro-batches."""
    run_dir = output_dir or new_run_folder(spark, "stream")
    raw_df = stream_export(spark, data_dir, "order_data", run_dir)
    run_until_caught_up(
        spark, clean_orders_writer(raw_df, run_dir), data_dir, "order_data"
    )
    return read_appended(
        spark, run_dir, "orders", {"file_no": "bigint", **ORDER_VALUE_SCHEMA}
    )


def daily_order_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the daily counts table. Measures never decrease, so the max is the latest value."""

    def keep_latest(df: DataFrame) -> DataFrame:
        return df.groupBy("transaction_date").agg(
            *(F.max(m).alias(m) for m in DAILY_MEASURES)
        )

    schema = {"transaction_date": "date", **DAILY_MEASURES}
    return KeyedTable(spark, f"{output_dir}/daily_orders", schema, keep_latest)


def daily_orders_writer(raw_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert the daily aggregates updated by each micro-batch into `daily_order_table`.

    State holds one small entry per distinct order, buyer or arrival time in a day, rather than
    one set per day, so a high-volume day is distributed across all state partitions.
    """
    orders = standardize_orders(filter_valid_orders(raw_df)).filter(
        "transaction_date IS NOT NULL"
    )
    unpivoted = orders.selectExpr(
        "transaction_date",
        "stack(3, order_id, NULL, NULL, NULL, user_id, NULL, NULL, NULL, received_at)"
        " AS (order_id, user_id, received_at)",
    )
    daily_counts = (
        deduplicate_stream(unpivoted)
        .groupBy("transaction_date")
        .agg(
            count("order_id").alias("order_count"),
            count("user_id").alias("buyer_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    table = daily_order_table(raw_df.sparkSession, output_dir)
    writer = checkpointed_writer(daily_counts, output_dir, "daily_orders").outputMode(
        "update"
    )
    return writer.foreachBatch(lambda batch_df, _: table.merge(batch_df))


def stream_daily_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact daily counts of distinct orders and buyers despite late or duplicate rows."""
    run_dir = output_dir or new_run_folder(spark, "stream")
    raw_df = stream_export(spark, data_dir, "order_data", run_dir)
    run_until_caught_up(
        spark, daily_orders_writer(raw_df, run_dir), data_dir, "order_data"
    )
    return daily_order_table(spark, run_dir).read()


def sale_fact_writer(
    raw_df: DataFrame, staged_lines: OrderRows, output_dir: str
) -> DataStreamWriter:
    """Join each micro-batch of new orders to the staged lines and append to the sales fact."""

    def append_batch(orders: DataFrame, batch_id: int) -> None:
        # A stateful stream's session plans without statistics or adaptive query execution. Joining
        # in the parent session lets Spark detect that a batch is small enough to broadcast.
        with ScratchDir(raw_df.sparkSession) as scratch:
            write_batch(
                build_batch_sales(scratch.store(orders), staged_lines),
                output_dir,
                SALE_FACT.name,
                batch_id,
            )

    return checkpointed_writer(
        new_clean_orders(raw_df), output_dir, SALE_FACT.name
    ).foreachBatch(append_batch)


def stream_sale_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append to the sales fact as orders arrive. All other inputs are staged once per run."""
    run_dir = output_dir or new_run_folder(spark, "stream")
    staged_lines = lines_awaiting_orders(CleanLayer(spark, data_dir))
    raw_df = stream_export(spark, data_dir, "order_data", run_dir)
    run_until_caught_up(
        spark, sale_fact_writer(raw_df, staged_lines, run_dir), data_dir, "order_data"
    )
    return read_appended(spark, run_dir, SALE_FACT.name, SALE_FACT.schema)
