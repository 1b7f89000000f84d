"""Read large files with Spark's native readers, preserving each record's position in its file.

A file may be read by any number of tasks; row positions are independent of the input splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from starmart.operators.ordering import BLOCK, BLOCK_POSITION, assign_positions
from starmart.sources.whole_files import NULL_WORDS
from starmart.storage import materialize


def with_row_ordinal(
    scan: DataFrame, columns: Sequence[Column | str], across_files: bool = False
) -> DataFrame:
    """Select ``columns`` from a text file scan, adding ``file_path`` and a 0-based ``row_no``.

    Numbering restarts in each file, or continues in path order if ``across_files`` is set.
    Rows are numbered within each split, then offset by the row count of the preceding splits. The
    numbered splits are materialized first because a second scan might be split differently.
    """
    path = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    splits = materialize(
        scan.select(
            path.alias("file_path"),
            (struct(path, offset) if across_files else offset).alias(BLOCK),
            monotonically_increasing_id().alias(BLOCK_POSITION),
            *columns,
        )
    )
    # Upper bound: a task reads at most one full split, and a file has at most one partial split.
    max_splits = len(splits.inputFiles()) + len(scan.inputFiles())
    return assign_positions(
        splits, "row_no", 0, max_splits, [] if across_files else ["file_path"]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    delimiter: str = ",",
    multi_line: bool = False,
    null_words: Sequence[str] = NULL_WORDS,
) -> DataFrame:
    """Read ``columns`` as strings from CSV files, adding ``file_path`` and ``row_no``.

    All files must share the same header, or the job fails. Set ``multi_line`` if values contain
    line breaks; each file is then read by a single task.
    """
    options = {"sep": delimiter, "escape": '"', "multiLine": multi_line}
    reader = spark.read.options(recursiveFileLookup=True, **options)
    has_header = not reader.text(path).isEmpty()
    headers = (
        [header or "" for header in reader.csv(path).first()] if has_header else columns
    )
    schema = StructType([StructField(header, StringType()) for header in headers])
    scan = reader.csv(path, schema=schema, header=True, enforceSchema=False)
    select_exprs = [
        when(~value.isin(*null_words), value).alias(name)
        for name, value in _match_columns_by_header(scan, columns).items()
    ]
    return with_row_ordinal(scan, select_exprs).select("file_path", "row_no", *columns)


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings from Parquet files, adding ``file_path`` and ``row_no``.

    All files must share the same schema.
    """
    scan = spark.read.parquet(path)
    return scan.select(
        "_metadata.file_path",
        col("_metadata.row_index").alias("row_no"),
        *(
            value.alias(name)
            for name, value in _match_columns_by_header(scan, columns).items()
        ),
    )


def _match_columns_by_header(
    scan: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Map each name to the first column whose normalized header matches, as a string, or null."""
    quoted_headers = {}
    for header in scan.columns:
        escaped = header.replace("`", "``")
        quoted_headers.setdefault(
            header.strip().lower().replace(" ", "_"), f"`{escaped}`"
        )
    return {
        name: (col(quoted_headers[name]) if name in quoted_headers else lit(None)).cast(
            "string"
        )
        for name in columns
    }
