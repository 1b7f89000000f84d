"""Parquet and CSV writers. Writes never append to existing data."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_csv

from starmart.operators.columns import Schema, as_ddl
from starmart.session import get_shuffle_partitions
from starmart.storage import SharedPath

PARQUET_COMPRESSION = "zstd"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Standard quoting, no trimming and full timestamps. Null is an empty field; an empty string is "".
_LOSSLESS_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_parquet(
    rows: DataFrame, path: str, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet, partitioned by ``apart_by``, and return a scan of the output."""
    _overwrite_writer(rows, apart_by).parquet(path, compression=PARQUET_COMPRESSION)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(
    rows: DataFrame,
    path: str,
    apart_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write rows as CSV with a header, partitioned by ``apart_by``."""
    _overwrite_writer(rows, apart_by).options(**_LOSSLESS_CSV).csv(
        path, compression=compression
    )


def write_small_csv_files(
    rows: DataFrame, path: str, apart_by: str, order_by: str
) -> None:
    """Write one sorted CSV file per value of a high-cardinality integer key to a new directory.

    The format matches `write_csv`. Per-file overhead dominates, so keys are spread across all
    tasks. On a mounted file system, Hadoop may spawn several processes per file to set permissions,
    and the driver then moves each directory sequentially. To avoid this, tasks on such file systems
    write Spark's CSV lines directly to the partition directories.
    """
    spark = rows.sparkSession
    output_dir = SharedPath(spark, path)
    if output_dir.exists():
        raise FileExistsError(output_dir.uri)
    partitioned_df = rows.repartition(get_shuffle_partitions(spark), apart_by)
    sorted_df = partitioned_df.sortWithinPartitions(apart_by, order_by)
    if not output_dir.uri.startswith("file:"):
        write_csv(sorted_df, path, [apart_by])
        return

    root = output_dir.uri.removeprefix("file:")
    columns = [name for name in rows.columns if name != apart_by]
    options = {name: str(value) for name, value in _LOSSLESS_CSV.items()}
    [header] = (
        spark.range(1).select(to_csv(struct(*map(lit, columns)), options)).first()
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for value, group in groupby(lines, itemgetter(0)):
            partition_dir = f"{root}/{apart_by}={value}"
            os.makedirs(partition_dir, exist_ok=True)
            # Atomically rename to a fixed file name so that task retries cannot duplicate rows.
            temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
            with open(temp_path, "x", encoding="utf-8", newline="") as file:
                file.write(f"{header}\n")
                file.writelines(f"{line}\n" for _, line in group)
            os.replace(temp_path, f"{partition_dir}/part-00000.csv")
        return iter(())

    value = coalesce(col(apart_by).cast("bigint").cast("string"), lit(_NULL_PARTITION))
    line = to_csv(struct(columns), options)
    lines = sorted_df.select(value.alias("value"), line.alias("line"))
    output_dir.create_folder()
    lines.mapInArrow(write_files, lines.schema).write.save(format="noop", mode="append")
    (output_dir / "_SUCCESS").create_text("")


def read_written_csv(
    spark: SparkSession, path: str | list[str], schema: Schema
) -> DataFrame:
    """Read the output of `write_csv` back losslessly.

    A header that differs from the schema, or a value of the wrong type, fails the job.
    """
    # By default the reader also parses "" as null. An explicit null sentinel distinguishes the
    # two, and a random one avoids collisions with stored values.
    return spark.read.options(**_LOSSLESS_CSV, nullValue=uuid.uuid4().hex).csv(
        path,
        schema=as_ddl(schema),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def rebalance_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` before a partitioned write to reduce the number of small files.

    Unlike ``repartition``, rebalancing splits skewed partitions that are too large for one task.
    """
    return rows.hint("rebalance", *columns)


def _overwrite_writer(rows: DataFrame, apart_by: Sequence[str]) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*apart_by)
