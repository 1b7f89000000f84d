"""Streaming ingestion of landing files with file-level deduplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2
from pyspark.sql.streaming import DataStreamWriter

from starmart.cleaning.operations import ORDER_VALUE_SCHEMA, tidy_orders
from starmart.operators.columns import text_columns
from starmart.session import run_concurrently
from starmart.sources.landing import decode_landed, landed_records, unread_files
from starmart.sources.whole_files import file_format
from starmart.storage import ScratchDir, new_run_folder
from starmart.streaming.running import (
    run_until_caught_up,
    deduplicate_stream,
    read_appended,
    checkpointed_writer,
    stream_export,
    write_batch,
)

DELIVERY_KEY = ("file_format", "file_digest")


def landed_orders_writer(
    files: DataFrame, output_dir: str, trusted: bool = False
) -> DataStreamWriter:
    """Append new files' clean orders to ``landed_orders`` and unread files to ``unread_files``.

    Files with the same table, extension and content are duplicates. State stores a digest
    instead of the content, and duplicates are dropped before decoding.
    """
    spark = files.sparkSession
    keyed_files = files.withColumns(
        {
            "file_format": file_format("file_name"),
            "file_digest": sha2("file_bytes", 256),
        }
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            decoded = scratch.store(decode_landed(batch_df, trusted))
            orders = tidy_orders(landed_records(decoded, "orders", keep=DELIVERY_KEY))
            run_concurrently(
                spark,
                [
                    partial(write_batch, orders, output_dir, "landed_orders", batch_id),
                    partial(
                        write_batch,
                        unread_files(decoded),
                        output_dir,
                        "unread_files",
                        batch_id,
                    ),
                ],
            )

    unique_files = deduplicate_stream(keyed_files, ["table_name", *DELIVERY_KEY])
    return checkpointed_writer(unique_files, output_dir, "landed_orders").foreachBatch(
        append_batch
    )


def stream_landing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trusted: bool = False,
) -> DataFrame:
    """Load orders from each distinct landing file exactly once, even if a branch resends it."""
    run_dir = output_dir or new_run_folder(spark, "stream")
    files = stream_export(spark, data_dir, "landing_files", run_dir)
    run_until_caught_up(
        spark, landed_orders_writer(files, run_dir, trusted), data_dir, "landing_files"
    )
    schema = {**text_columns(*DELIVERY_KEY), "row_no": "bigint", **ORDER_VALUE_SCHEMA}
    return read_appended(spark, run_dir, "landed_orders", schema)
