"""Detect skewed (hot) keys that have too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from starmart.operators.columns import union_shards
from starmart.session import get_shuffle_partitions

# Tracking this many values bounds the sketch's count error at 0.1% of the total row count.
TRACKED_VALUES = 3_000
SKETCH_ERROR = 0.001
SKETCH_MERGE_TASKS = 64

# Target splits of join output per partition. Keys below MIN_HOT_ROWS are never split.
SPLITS_PER_PARTITION = 4
MIN_HOT_ROWS = 5_000

_PEAK_AND_TOTAL = ("coalesce(max(count), 1) AS peak", "zeroifnull(sum(count)) AS total")


@dataclass(frozen=True)
class HotKeys:
    """Split counts for the hot values of a set of key columns, indexed by key hash.

    Hot keys only affect how a join is distributed across tasks, never its result, so they can be
    computed from a cheaper table upstream of the one being joined.
    """

    columns: tuple[str, ...] = ()
    pieces_by_hash: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def __or__(self, other: HotKeys) -> HotKeys:
        """Merge two estimates for the same table, keeping the larger split count per key."""
        return self._combine(other, max)

    def __mul__(self, other: HotKeys) -> HotKeys:
        """Return the hot keys of a join by multiplying the two tables' split counts."""
        return self._combine(other, math.prod)

    def with_pieces(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column with the split count of each row's key, or 1 if the key is not hot."""
        lookup = pa.table(
            {"_hot": [*self.pieces_by_hash], name: [*self.pieces_by_hash.values()]}
        )
        lookup_df = broadcast(df.sparkSession.createDataFrame(lookup))
        joined = df.join(lookup_df, xxhash64(*self.columns) == col("_hot"), "left")
        return joined.drop("_hot").fillna({name: 1})

    def _combine(self, other: HotKeys, merge: Callable[[list[int]], int]) -> HotKeys:
        sides = self.pieces_by_hash, other.pieces_by_hash
        merged = {
            key: merge([side.get(key, 1) for side in sides])
            for key in {*sides[0], *sides[1]}
        }
        return HotKeys(self.columns or other.columns, merged)


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, *columns: str, bucketed: bool = False) -> HotKeys:
    """Eagerly scan the key columns and return the keys that exceed the target split size."""
    return find_hot_join_keys([df], *columns, bucketed=bucketed)[0]


def find_hot_keys_by_column(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, HotKeys]:
    """Like `find_hot_keys`, but for each column independently, in one scan and one shuffle.

    A hot key exceeds the target split size, so each column has fewer hot keys than total splits.
    """
    if not columns:
        return {}
    total_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    keys = df.select(posexplode(array(*map(xxhash64, columns))).alias("place", "key"))
    counts = keys.groupBy("place", "key").count()
    total = counts.agg(F.sum("count") / len(columns)).scalar()
    num_splits = ceil(total_splits * col("count") / total).alias("pieces")
    candidates = counts.filter(col("count") >= MIN_HOT_ROWS).select(
        "place", "key", num_splits
    )
    top_keys = (
        candidates.orderBy(desc("pieces")).limit(total_splits * len(columns)).collect()
    )
    hot_keys = [row for row in top_keys if row.pieces > 1]
    return {
        name: HotKeys(
            (name,), {row.key: row.pieces for row in hot_keys if row.place == index}
        )
        for index, name in enumerate(columns)
    }


def find_hot_join_keys(
    tables: Sequence[DataFrame], *columns: str, bucketed: bool = False
) -> list[HotKeys]:
    """Count rows per join key and return each table's hot keys with their split counts.

    Skew is measured by join output, the product of a key's row counts, so a key can be hot even if
    no single count is large. Its splits form a grid with one axis per table, and tables with more
    rows for that key get more splits. Every hot key fills at least one split, so there are at most
    `SPLITS_PER_PARTITION` hot keys per shuffle partition.

    Tables that are ``bucketed`` by one of the columns are first counted without a shuffle. Their
    keys are shuffled only if the maximum counts show that a hot key is possible.
    """
    total_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(tables[0].sparkSession)
    if bucketed:
        key_counts = (table.groupBy(*columns).count() for table in tables)
        stats = union_shards(
            df.selectExpr(*_PEAK_AND_TOTAL) for df in key_counts
        ).collect()
        max_key_rows = math.prod(s.peak for s in stats)
        min_total_rows = max(s.total for s in stats)
        if max_key_rows < MIN_HOT_ROWS or max_key_rows * total_splits <= min_total_rows:
            return [HotKeys(columns) for _ in tables]

    sides = [f"side_{index}" for index in range(len(tables))]
    keys = union_shards(
        table.select(xxhash64(*columns).alias("key"), lit(True).alias(side))
        for side, table in zip(sides, tables, strict=True)
    )
    counts = keys.groupBy("key").agg(
        *(expr(f"greatest(count({s}), 1D) AS {s}") for s in sides)
    )
    output_counts = counts.withColumn("made", expr(" * ".join(sides)))
    total = output_counts.agg(F.sum("made")).scalar()
    candidates = output_counts.filter(col("made") >= MIN_HOT_ROWS).withColumn(
        "total", total
    )

    splits_by_side: dict[str, dict[int, int]] = {side: {} for side in sides}
    for row in candidates.orderBy(desc("made")).limit(total_splits).collect():
        splits = total_splits * row.made / row.total
        for side in sides:
            side_splits = math.ceil(splits ** math.log(row[side], row.made))
            if side_splits > 1:
                splits_by_side[side][row.key] = side_splits
    return [HotKeys(columns, splits) for splits in splits_by_side.values()]


def has_skewed_key(df: DataFrame, column: str) -> bool:
    """Return whether any value, including null, is frequent enough to cause a straggler task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_share = max(1 / (SPLITS_PER_PARTITION * cores), SKETCH_ERROR)
    frequent = frequent_values(df, xxhash64(column), min_share)
    return not frequent.filter(col("estimated_rows") >= MIN_HOT_ROWS).isEmpty()


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return values whose ``estimated_rows`` reach ``min_share`` of the non-null ``total_rows``.

    Only fixed-size sketches are shuffled. They are merged in two stages so that no single task
    receives a sketch from every input partition.
    """
    merge_group = (spark_partition_id() % SKETCH_MERGE_TASKS).alias("lane")
    partial_sketches = (
        df.select(value.alias("value"), merge_group)
        .groupBy("lane")
        .agg(
            expr("count(value) AS row_count"),
            expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS sketch"),
        )
    )
    # Without a grouping key, an empty partition would yield a sketch that Spark fails to encode.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr("sum(row_count) AS total_rows"),
        expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) AS sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(1 / min_share)})"
    estimates = merged.selectExpr(
        "total_rows", f"inline({top_k_expr}) AS (value, estimated_rows)"
    )
    return estimates.filter(
        f"value IS NOT NULL AND estimated_rows >= total_rows * {min_share}"
    )
