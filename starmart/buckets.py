"""Bucket tables by a single key so that joins and aggregations on that key avoid a shuffle.

Pass None as the bucket spec to disable bucketing. Results are the same either way, and other
readers can load the files as plain Parquet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import Schema, as_ddl
from starmart.sinks.files import PARQUET_COMPRESSION, write_parquet
from starmart.storage import SharedPath

BYTES_PER_BUCKET = 32 << 20

_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketSpec:
    key: str
    count: int

    @classmethod
    def for_files(
        cls, spark: SparkSession, key: str, paths: Sequence[str]
    ) -> BucketSpec:
        """Start at one bucket per core and double until the mean size fits `BYTES_PER_BUCKET`."""
        total_bytes = sum(SharedPath(spark, path).size() for path in paths)
        num_buckets = spark.sparkContext.defaultParallelism
        while num_buckets * BYTES_PER_BUCKET < total_bytes:
            num_buckets *= 2
        return cls(key, num_buckets)


def repartition_by_bucket(df: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    """Repartition to one partition per bucket, so groupings that include the key do not shuffle."""
    return df.repartition(buckets.count, buckets.key) if buckets else df


def write_buckets(df: DataFrame, path: str, buckets: BucketSpec | None) -> DataFrame:
    """Write bucketed Parquet. Expects input already partitioned by `repartition_by_bucket`."""
    if not buckets:
        return write_parquet(df, path)
    spark = df.sparkSession
    table_name = f"starmart_{uuid.uuid4().hex}"
    table_dir = SharedPath(spark, path)
    writer = df.write.bucketBy(buckets.count, buckets.key)
    writer.saveAsTable(
        table_name,
        "parquet",
        "overwrite",
        path=table_dir.uri,
        compression=PARQUET_COMPRESSION,
    )
    bucketed_df = _read_detached_table(spark, table_name)
    (table_dir / _LAYOUT_FILE).create_text(json.dumps(asdict(buckets)))
    return bucketed_df


def read_bucket_spec(spark: SparkSession, paths: Sequence[str]) -> BucketSpec | None:
    """Return the bucket spec shared by all paths, or None if any is missing or different."""
    files = [SharedPath(spark, path) / _LAYOUT_FILE for path in paths]
    specs = {
        BucketSpec(**json.loads(file.read_text())) if file.exists() else None
        for file in files
    }
    return specs.pop() if len(specs) == 1 else None


def read_buckets(
    spark: SparkSession, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read sibling Parquet directories as one table, bucketed according to `read_bucket_spec`."""
    buckets = read_bucket_spec(spark, paths)
    if not buckets:
        return spark.read.schema(as_ddl(schema)).parquet(*paths)
    uris = [SharedPath(spark, path).uri for path in paths]
    location = commonprefix(uris)
    if len(uris) > 1:
        location += "{" + ",".join(uri.removeprefix(location) for uri in uris) + "}"
    table_name = f"starmart_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table_name} ({as_ddl(schema)}) USING parquet"
        f" CLUSTERED BY (`{buckets.key}`) INTO {buckets.count} BUCKETS LOCATION {quoted(location)}"
    )
    return _read_detached_table(spark, table_name)


def quoted(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _read_detached_table(spark: SparkSession, table_name: str) -> DataFrame:
    # Bucketing requires a catalog entry, but the DataFrame retains the bucket spec once resolved.
    # The table is external, so dropping it does not delete its files.
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df
