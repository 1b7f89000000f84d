"""Equi-joins that salt hot keys to distribute them across tasks.

Adaptive query execution (AQE) alone is not enough. It detects skew by compressed size, which hides
large numbers of similar rows, and it cannot split a full outer join or a join that reuses an
earlier shuffle.

None of these joins forces a broadcast; Spark decides based on the measured size of each side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from starmart.operators.columns import union_shards, drop_qualifiers
from starmart.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    find_hot_keys_by_column,
)
from starmart.session import is_broadcastable, get_shuffle_partitions
from starmart.storage import materialize

# Groups use one salt per shuffle partition, with this as the minimum.
# 64 salts fit in a single long bitmask.
MIN_GROUP_SALTS = 64

COPIES_PER_RUN = 10_000
RECORDS_PER_RANGE = 32
MAX_BROADCAST_TEXT_BYTES = 32 << 20
MAX_CODES = 1_000_000


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: Sequence[str] = (),
    bucketed: bool = False,
) -> DataFrame:
    """Join using standard equality for the ``on`` keys and null-safe equality for ``null_safe``.

    Tables that are ``bucketed`` by the ``on`` columns are joined without a shuffle.
    """
    keys = [*on, *null_safe]
    conditions = [
        f"`{key}` {'=' if key in on else '<=>'} `_right_{key}`" for key in keys
    ]
    if bucketed and null_safe:
        # Wrapping these comparisons in least() stops Spark from using them as shuffle keys.
        conditions[len(on) :] = [f"least(true, {', '.join(conditions[len(on) :])})"]
    renamed_right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    joined = left.join(renamed_right, expr(" AND ".join(conditions)), how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, f"_right_{key}") for key in keys}
        )
    return joined.drop(*(f"_right_{key}" for key in keys))


def full_join_in_buckets(
    left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: Sequence[str] = ()
) -> DataFrame:
    """Run a full outer `equi_join` of bucketed tables, preserving partitioning for later joins.

    Spark loses the output partitioning after a full join, but keeps it after a left join and an
    anti join. Both inputs are read twice, so they should be materialized.
    """
    left = drop_qualifiers(left)
    right = drop_qualifiers(right)
    left_joined = equi_join(left, right, on, "left", null_safe, bucketed=True)
    right_only = equi_join(right, left, on, "left_anti", null_safe, bucketed=True)
    return union_shards([left_joined, right_only])


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot_left: HotKeys,
    hot_right: HotKeys = NO_HOT_KEYS,
    null_safe: Sequence[str] = (),
    bucketed: bool = False,
) -> DataFrame:
    """Run an inner, left, full or semi `equi_join`, salting the hot keys of each side.

    Rows that match a hot key are replicated for each of its salts. Without hot keys this is a
    plain join, so successive joins on the same key reuse one shuffle.
    """

    def anti_join(df: DataFrame, other_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        keys = other_df.select(*on, *null_safe).distinct()
        return salted_join(df, keys, on, "left_anti", hot_keys, null_safe=null_safe)

    # A replicated row may be unmatched for one salt but matched for another, so the unmatched
    # rows of a replicated side need a separate anti join.
    if how == "full" and (hot_left or hot_right):
        left_joined = salted_join(
            left, right, on, "left", hot_left, hot_right, null_safe
        )
        return union_shards([left_joined, anti_join(right, left, hot_right)])
    if how == "left" and hot_right:
        matched = salted_join(left, right, on, "inner", hot_left, hot_right, null_safe)
        return union_shards([matched, anti_join(left, right, hot_left)])

    salt_cols = []
    if hot_left:
        left, right = _salt(left, right, hot_left, "_left_salt")
        salt_cols.append("_left_salt")
    if hot_right and how == "inner":
        right, left = _salt(right, left, hot_right, "_other_salt")
        salt_cols.append("_other_salt")
    if salt_cols:
        # A small input can fan out to many rows, so AQE must not coalesce these partitions by size.
        num_partitions = get_shuffle_partitions(left.sparkSession)
        left, right = (
            side.repartition(num_partitions, *on, *salt_cols) for side in (left, right)
        )
    return equi_join(left, right, [*on, *salt_cols], how, null_safe, bucketed).drop(
        *salt_cols
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    like: DataFrame | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, which Spark broadcasts if it is small.

    Otherwise ``df`` is first scanned for hot keys to salt. If it is expensive to compute, pass a
    materialized table with a similar key distribution as ``like`` to scan instead. See
    `find_hot_join_keys` for ``bucketed``.
    """
    scan_df = df if like is None else like
    is_small = is_broadcastable(lookup)
    hot_keys = (
        NO_HOT_KEYS if is_small else find_hot_keys(scan_df, *on, bucketed=bucketed)
    )
    return salted_join(df, lookup, on, how, hot_keys)


def lookup_joins(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str
) -> DataFrame:
    """Run a `lookup_join` for each entry of ``lookups``, a mapping of join key to lookup table.

    A single scan of ``df`` finds the hot keys for all tables that are too large to broadcast.
    """
    large_lookup_keys = [
        key for key, lookup in lookups.items() if not is_broadcastable(lookup)
    ]
    hot_keys_by_column = find_hot_keys_by_column(df, large_lookup_keys)
    for key, lookup in lookups.items():
        df = salted_join(
            df, lookup, [key], how, hot_keys_by_column.get(key, NO_HOT_KEYS)
        )
    return df


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    spread_by: str,
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task.

    Rows are salted by ``spread_by``, a column that varies within groups. Aggregates are replicated
    only to the salts their group uses, so small groups add no overhead. Null keys form a group.
    Groups that fail ``having`` are dropped, or get null aggregates if ``how`` is ``left``.
    """
    num_salts = max(MIN_GROUP_SALTS, get_shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_salt", expr(f"pmod(hash({spread_by}), {num_salts})"))
    if num_salts == MIN_GROUP_SALTS:
        salt_agg = "bit_or(shiftleft(1L, _salt))"
        salt_array = (
            f"filter(sequence(0, {num_salts - 1}), salt -> bit_get(_used, salt) = 1)"
        )
    else:
        salt_agg = "collect_set(_salt)"
        salt_array = "_used"
    groups = salted.groupBy(*keys).agg(*aggs, expr(salt_agg).alias("_used"))
    replicated = groups.filter(having).selectExpr(
        "* EXCEPT (_used)", f"explode({salt_array}) AS _salt"
    )
    return equi_join(salted, replicated, ["_salt"], how, null_safe=keys).drop("_salt")


def expand_copies(df: DataFrame, spread: bool = True) -> DataFrame:
    """Repeat each row by its ``copies`` column, distributing the work if ``spread`` is set."""
    columns = [name for name in df.columns if name != "copies"]
    batches = df.withColumn(
        "_done", expr(f"explode(sequence(0, copies - 1, {COPIES_PER_RUN}))")
    )
    partitioned = (
        batches.repartition(get_shuffle_partitions(df.sparkSession), *batches.columns)
        if spread
        else batches
    )
    copy_index = expr(f"explode(sequence(1, least(copies - _done, {COPIES_PER_RUN})))")
    return partitioned.withColumn("_copy", copy_index).select(*columns)


def broadcast_if_small(df: DataFrame, *text_columns: str) -> DataFrame:
    """Add a broadcast hint if the text columns fit the size limit. Assumes a bounded row count."""
    byte_sums = (F.sum(octet_length(name)) for name in text_columns)
    text_bytes = (
        sum(total or 0 for total in df.agg(*byte_sums).first()) if text_columns else 0
    )
    return broadcast(df) if text_bytes <= MAX_BROADCAST_TEXT_BYTES else df


def build_codebook(df: DataFrame, *text_columns: str) -> DataFrame | None:
    """Map the distinct values of ``text_columns`` to a compact ``code`` to shuffle instead.

    Returns None if the values are too numerous or too large to broadcast.
    """
    if df.agg(approx_count_distinct(xxhash64(*text_columns))).first()[0] > MAX_CODES:
        return None
    distinct_values = df.select(*text_columns).distinct()
    codebook = materialize(
        distinct_values.withColumn("code", monotonically_increasing_id())
    )
    byte_sums = codebook.agg(
        *(zeroifnull(F.sum(octet_length(name))) for name in text_columns)
    )
    return codebook if sum(byte_sums.first()) <= MAX_BROADCAST_TEXT_BYTES else None


def zip_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join records by position, matching on ``file_no`` and ``row_no``.

    Positions are unique, so even a very large file is evenly distributed. The two sides are
    similar in size, so neither is worth broadcasting. Also supports streaming DataFrames.

    A batch inner join partitions by short ranges of records, since adjacent records tend to share
    values and compress well in the shuffle.
    """
    position_cols = ["file_no", "row_no"]
    if how != "inner" or left.isStreaming or right.isStreaming:
        return left.join(right.hint("merge"), position_cols, how)
    renamed_right = right.withColumnsRenamed(
        {name: f"_{name}" for name in position_cols}
    )
    # An equality predicate on row_no would make Spark use it as a shuffle key too.
    join_condition = f"""file_no = _file_no
        AND row_no DIV {RECORDS_PER_RANGE} = _row_no DIV {RECORDS_PER_RANGE}
        AND row_no >= _row_no AND row_no <= _row_no"""
    joined = left.join(renamed_right.hint("merge"), expr(join_condition))
    return joined.selectExpr(
        *position_cols, "* EXCEPT (file_no, row_no, _file_no, _row_no)"
    )


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, name: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the columns spreads rows within a source partition; the partition id spreads identical
    # rows from different partitions. Unlike a random salt, both are stable across task retries.
    row_salt = pmod(xxhash64(spark_partition_id(), *skewed_df.columns), name)
    all_salts = explode(sequence(lit(0), col(name) - 1))
    return (
        hot_keys.with_pieces(skewed_df, name).withColumn(name, row_salt),
        hot_keys.with_pieces(other_df, name).withColumn(name, all_salts),
    )
