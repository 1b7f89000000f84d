"""Helpers for reading corpus tables, and joins that avoid shuffling document text."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from starmart.operators.joins import lookup_join
from starmart.session import using_settings
from starmart.storage import materialize

# With a few fixed-width columns, this many rows take tens of megabytes in a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the size of Arrow batches sent to Python.

    Executors hold several off-heap copies of each batch and do not release that memory.
    """
    return using_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Never null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit("")).cast("string")


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a null or duplicate ``doc_id``."""
    return xxhash64(null_to_empty("text")).alias("text_hash")


def hash_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample up to ``size`` rows by taking those with the smallest key hashes.

    The input is pre-filtered to about twice the sample size. Otherwise every partition would send
    its top rows to a single task, whose input would grow with the table.
    """
    key_hash = xxhash64(*keys)
    fraction = (2 * size + 100) / max(1, df.count())
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_materialized(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table. Broadcast it if small, else salt hot keys."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    return lookup_join(df, lookup, [key], how)


def keep_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``doc_keys`` on ``doc_id`` and `text_hash`."""
    return _filter_documents(docs, doc_keys, "left_semi")


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that do not match ``doc_keys`` on ``doc_id`` and `text_hash`."""
    return _filter_documents(docs, doc_keys, "left_anti")


def _filter_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_few_rows(materialize(doc_keys.select("doc_id", "text_hash")))
    doc_hash = xxhash64(null_to_empty(docs["text"]))
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        doc_hash == keys["text_hash"]
    )
    return docs.join(keys, join_condition, how)
