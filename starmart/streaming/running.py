"""Helpers for reading exports as streams and running checkpointed streaming queries."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.operators.columns import Schema, as_ddl, conform_to_schema
from starmart.session import using_settings
from starmart.sinks.files import write_parquet
from starmart.sources.exports import EXPORT_SCHEMAS, locate_export, read_export
from starmart.storage import ScratchDir, SharedPath, file_versions

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Target number of micro-batches for processing a backlog. Very large backlogs take more.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000
INPUT_BYTES_PER_STATE_PARTITION = 256 * 2**20


def stream_export(
    spark: SparkSession, data_dir: str, name: str, output_dir: str
) -> DataFrame:
    """Read an export table as a stream of micro-batches.

    A folder source is monitored for new files and rejected if an existing file was rewritten.
    File streams consume whole files, so for a single-file source any new rows are first copied
    to ``<output_dir>/inbox``.
    """
    export_df = read_export(spark, data_dir, name)
    source = SharedPath(spark, locate_export(spark, data_dir, name))
    if source.is_folder():
        _fail_on_rewritten_files(
            source, SharedPath(spark, f"{output_dir}/files_seen/{name}")
        )
        schema = spark.read.parquet(source.uri).schema
    else:
        inbox = SharedPath(spark, f"{output_dir}/inbox/{name}")
        _append_new_rows(export_df, source.version(), inbox)
        schema, source = export_df.schema, inbox
    files = spark.read.schema(schema).parquet(source.uri).inputFiles()
    files_per_batch = min(
        math.ceil(len(files) / BACKLOG_BATCHES) or 1, MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_to_schema(reader.parquet(source.uri), EXPORT_SCHEMAS[name])


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key across all micro-batches. ``keys`` defaults to all columns.

    Streaming deduplication shuffles every duplicate of a key to the same task. Rows are first
    deduplicated within each Arrow batch so that a heavily duplicated key does not cause skew.
    """
    keys = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "at", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )
            yield batch.take(first_indices["at_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def checkpointed_writer(
    stream: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Return a writer that checkpoints to ``<output_dir>/checkpoints/<name>``."""
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )


def append_writer(stream: DataFrame, output_dir: str, name: str) -> DataStreamWriter:
    """Return an exactly-once append writer for the Parquet table ``<output_dir>/<name>``."""
    return (
        checkpointed_writer(stream, output_dir, name)
        .format("parquet")
        .option("path", f"{output_dir}/{name}")
    )


def write_batch(
    rows: DataFrame, output_dir: str, name: str, batch_id: int
) -> DataFrame:
    """Write a micro-batch to its own partition, which is overwritten if the batch is replayed."""
    return write_parquet(rows, f"{output_dir}/{name}/batch_id={batch_id}")


def read_appended(
    spark: SparkSession, output_dir: str, name: str, schema: Schema
) -> DataFrame:
    """Read all rows that a stream has appended to a table so far."""
    table = SharedPath(spark, f"{output_dir}/{name}")
    paths = [table.uri] if table.exists() else []
    return spark.read.schema(as_ddl(schema)).parquet(*paths).select(*schema)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int
) -> StreamingQuery:
    """Start a stream. ``state_partitions`` is fixed after the first run, so allow for growth."""
    settings = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(state_partitions)}
    with using_settings(spark, settings):
        return writer.start()


def run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, data_dir: str, *exports: str
) -> None:
    """Process all available export data, deriving the state partition count from its size."""
    input_bytes = sum(
        SharedPath(spark, locate_export(spark, data_dir, name)).size()
        for name in exports
    )
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes / INPUT_BYTES_PER_STATE_PARTITION),
    )
    start_stream(
        spark, writer.trigger(availableNow=True), state_partitions
    ).awaitTermination()


def _append_new_rows(rows: DataFrame, version: str, inbox: SharedPath) -> None:
    """Idempotently append this file version's new rows to the inbox in a few hash partitions."""
    version_marker = inbox / f"_versions/{version}"
    if version_marker.exists():
        return
    with ScratchDir(inbox.spark) as scratch:
        if inbox.names():
            existing = (
                inbox.spark.read.schema(rows.schema)
                .parquet(inbox.uri)
                .select(*rows.columns)
            )
            rows = scratch.store(rows.exceptAll(existing))
        partition_id = pmod(xxhash64(*rows.columns), BACKLOG_BATCHES)
        rows.withColumn("piece", partition_id).write.partitionBy("piece").parquet(
            inbox.uri, "append"
        )
    version_marker.create_text("")


def _fail_on_rewritten_files(source: SharedPath, file_log: SharedPath) -> None:
    """Raise if a known file changed. Streams never reread a path and would silently miss it."""
    files = file_versions(source.spark, [source.uri])
    if file_log.exists():
        seen_files = source.spark.read.schema(files.schema).parquet(file_log.uri)
        files = files.subtract(seen_files)
        rewritten = files.join(seen_files, "path", "left_semi").first()
        if rewritten:
            raise ValueError(
                f"{rewritten.path} has changed; deliver new rows in a new file"
            )
    files.write.parquet(file_log.uri, "append")
