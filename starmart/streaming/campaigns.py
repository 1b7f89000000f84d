"""Streaming upsert of one campaign record per order, tolerating out-of-order arrival."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.cleaning.marketing import (
    CAMPAIGN_TRANSACTIONS,
    tidy_campaign_transactions,
)
from starmart.operators.dedup import dedup_keep_first
from starmart.sinks.keyed_table import KeyedTable
from starmart.storage import new_run_folder
from starmart.streaming.running import (
    run_until_caught_up,
    checkpointed_writer,
    stream_export,
)


def campaign_record_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that stores each order's earliest campaign record and its ``row_no``."""
    schema = {"order_id": "string", "row_no": "bigint", **CAMPAIGN_TRANSACTIONS.schema}
    keep_earliest = partial(dedup_keep_first, keys=["order_id"])
    return KeyedTable(spark, f"{output_dir}/campaign_records", schema, keep_earliest)


def campaign_records_writer(raw_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert each micro-batch into `campaign_record_table`; no other state is needed."""
    table = campaign_record_table(raw_df.sparkSession, output_dir)
    writer = checkpointed_writer(raw_df, output_dir, "campaign_records")
    return writer.foreachBatch(
        lambda batch_df, _: table.merge(tidy_campaign_transactions(batch_df))
    )


def stream_campaign_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each order's first campaign record, replacing it if an earlier one arrives late."""
    run_dir = output_dir or new_run_folder(spark, "stream")
    raw_df = stream_export(spark, data_dir, "campaign_transactions", run_dir)
    run_until_caught_up(
        spark,
        campaign_records_writer(raw_df, run_dir),
        data_dir,
        "campaign_transactions",
    )
    return campaign_record_table(spark, run_dir).read()
