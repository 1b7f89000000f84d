"""Tests for joins, deduplication and ordering under skew (one key has at least a third of the rows)."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.operators import dedup, joins, ordering, profiling
from starmart.operators.skew import find_hot_keys, find_hot_keys_by_column
from starmart.warehouse.history import version_history
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    largest_task_share,
    collect_tuples,
)

ROW_COUNT = 30_000


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame: half the rows have key 0 and the rest span 1,000 keys."""
    df = spark.range(ROW_COUNT, numPartitions=32)
    return df.selectExpr(
        "if(id % 2 = 0, 0, id % 2000) AS key", "sha1(string(id)) AS payload"
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows for each key from -250 to 249."""
    return spark.range(1000).selectExpr("id % 500 - 250 AS key", "id AS value")


def test_only_hot_keys_get_proportional_salt_buckets(as_if_large, hot, lookup):
    assert list(find_hot_keys(hot, "key").pieces_by_hash.values()) == [16]
    assert not find_hot_keys(hot.filter("key > 0"), "key")
    assert not find_hot_keys(lookup, "key")
    assert not find_hot_keys(hot.limit(0), "key")


def test_single_scan_finds_hot_keys_for_all_columns(as_if_large, hot):
    df = hot.withColumn("other", expr("nullifzero(key % 3)"))
    hot_keys_by_column = {name: find_hot_keys(df, name) for name in df.columns}
    assert [bool(keys) for keys in hot_keys_by_column.values()] == [True, False, True]
    assert find_hot_keys_by_column(df, df.columns) == hot_keys_by_column
    assert not any(find_hot_keys_by_column(df.limit(0), df.columns).values())


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_lookup_joins_match_unsalted_joins_and_reduce_skew(
    as_if_large, spark, hot, lookup, how
):
    df = hot.withColumn("other", expr("key % 3"))
    names_df = spark.range(2).selectExpr("id AS other", "string(id) AS name")
    joined_df = joins.lookup_joins(df, {"other": names_df, "key": lookup}, how)
    unsalted_df = df.join(names_df, "other", how).join(lookup, "key", how)
    assert_rows_equal(joined_df, collect_tuples(unsalted_df.select(*joined_df.columns)))
    assert largest_task_share(joined_df) < largest_task_share(unsalted_df) / 2


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi"])
def test_salted_join_reduces_left_side_skew(as_if_large, hot, lookup, how):
    joined_df = joins.salted_join(hot, lookup, ["key"], how, find_hot_keys(hot, "key"))
    unsalted_df = hot.join(lookup, "key", how)
    assert_rows_equal(joined_df, collect_tuples(unsalted_df))
    assert largest_task_share(joined_df) < largest_task_share(unsalted_df) / 2


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_reduces_right_side_skew(as_if_large, hot, lookup, how):
    hot_keys_per_side = [find_hot_keys(df, "key") for df in (lookup, hot)]
    joined_df = joins.salted_join(lookup, hot, ["key"], how, *hot_keys_per_side)
    unsalted_df = lookup.join(hot, "key", how)
    assert_rows_equal(joined_df, collect_tuples(unsalted_df))
    assert largest_task_share(joined_df) < largest_task_share(unsalted_df) / 2


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_false_positive_hot_keys_do_not_change_join_result(
    as_if_large, hot, lookup, how
):
    false_hot_keys = find_hot_keys(hot, "key")
    assert false_hot_keys
    other_df = lookup.withColumnRenamed("value", "other")
    for left_df, right_df in [
        (lookup, other_df),
        (lookup, other_df.filter("key <> 0")),
        (other_df.limit(0), lookup),
    ]:
        joined_df = joins.salted_join(
            left_df, right_df, ["key"], how, false_hot_keys, false_hot_keys
        )
        assert_rows_equal(joined_df, collect_tuples(left_df.join(right_df, "key", how)))


def test_group_aggregates_distribute_hot_group_across_tasks(as_if_large, hot):
    df = hot.selectExpr("nullifzero(key) AS key", "payload")
    with_counts_df = joins.with_group_aggregates(
        df, ["key"], [F.count("*")], spread_by="payload"
    )
    assert_rows_equal(
        with_counts_df,
        collect_tuples(df.selectExpr("*", "count(*) OVER (PARTITION BY key)")),
    )
    assert largest_task_share(with_counts_df) < 0.25


def test_nulls_match_only_on_null_safe_join_keys(spark):
    left_df = create_df(
        spark, "id int, day int, a string", [(1, None, "x"), (None, 1, "y")]
    )
    right_df = create_df(
        spark, "id int, day int, b string", [(1, None, "p"), (None, 1, "q")]
    )
    assert_rows_equal(
        joins.equi_join(left_df, right_df, ["id"], "full", null_safe=["day"]),
        [(1, None, "x", "p"), (None, 1, "y", None), (None, 1, None, "q")],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_keeps_whole_rows_regardless_of_partitioning(spark, partitions):
    rows = [(5, "a", "late"), (1, "a", None), (3, None, "first"), (4, None, None)]
    raw_df = create_df(
        spark, "row_no long, key string, value string", rows
    ).repartition(partitions)
    assert_rows_equal(dedup.dedup_keep_first(raw_df, ["key"]), [rows[1], rows[2]])
    assert_rows_equal(dedup.dedup_keep_last(raw_df, ["key"]), [rows[0], rows[3]])


def test_dedup_cascade_differs_from_composite_key_dedup(spark):
    rows = [(0, 1, "A"), (1, 1, "B"), (2, 2, "B"), (3, 3, "A")]
    raw_df = create_df(spark, "row_no long, id int, name string", rows)
    assert_rows_equal(dedup.dedup_cascade(raw_df, ["id", "name"]), [rows[0], rows[2]])


def test_profiling_empty_table_returns_zero_counts(spark):
    empty_df = create_df(spark, "a string", [])
    assert_rows_equal(dedup.dedup_metrics(empty_df, ["a"]), [(0, 0, 0, 0)])
    assert_rows_equal(profiling.null_counts(empty_df), [("a", 0, 0)])
    assert_rows_equal(profiling.load_audit(empty_df, {"a": "?"}), [("a", 0, False, 0)])
    assert_rows_equal(profiling.stage_row_counts(empty_df, {}), [(0, 0)])


def test_surrogate_keys_follow_sort_order_across_blocks(as_if_large, hot):
    numbered_df = ordering.assign_surrogate_key(
        hot.select("key"), "id", ["key"], start=10
    )
    assert sorted(collect_tuples(numbered_df)) == list(
        enumerate(sorted(key for key, _ in collect_tuples(hot)), 10)
    )


def test_unordered_surrogate_keys_have_no_gaps(hot):
    numbered_rows = collect_tuples(ordering.assign_surrogate_key(hot, "id"))
    assert sorted(row[0] for row in numbered_rows) == list(range(1, ROW_COUNT + 1))
    assert sorted(row[1:] for row in numbered_rows) == sorted(collect_tuples(hot))


def test_assign_positions_skips_broadcast_above_block_limit(as_if_large, hot):
    block_count = ordering.MAX_BROADCAST_BLOCKS + 1
    numbered_df = ordering.assign_positions(
        ordering.sort_into_blocks(hot), "id", 0, block_count
    )
    assert "Broadcast" not in get_executed_plan(numbered_df)
    assert sorted(row[0] for row in collect_tuples(numbered_df)) == list(
        range(ROW_COUNT)
    )


def test_duplicate_rows_are_distributed_across_blocks(as_if_large, hot):
    blocks_df = ordering.sort_into_blocks(hot.select("key"), ["key"])
    assert blocks_df.filter("key = 0").select(ordering.BLOCK).distinct().count() > 1


def test_percentiles_are_exact_across_blocks(as_if_large, spark):
    rng = random.Random(1)
    values = {
        "big": [rng.randrange(-500, 500) for _ in range(3000)],
        "two": [7, 1],
        "one": [4],
    }
    df = create_df(
        spark, "name string, value int", [(k, v) for k in values for v in values[k]]
    )
    counts_df = ordering.cumulative_counts(df, "name", "value")
    percentiles_df = counts_df.groupBy("name").agg(
        *(ordering.percentile("value", p) for p in (50, 90))
    )
    sorted_values = sorted(values["big"])
    assert_rows_equal(
        percentiles_df,
        [
            ("big", sorted_values[1499], sorted_values[2699]),
            ("two", 1, 7),
            ("one", 4, 4),
        ],
    )
    count_rows = collect_tuples(
        counts_df.filter("name = 'big'")
        .orderBy("value")
        .select("row_count", "rows_through")
    )
    assert [cumulative for _, cumulative in count_rows] == list(
        accumulate(count for count, _ in count_rows)
    )


def test_top_n_limits_rows_before_shuffle(hot):
    top_df = ordering.top_n_per_key(hot, ["key"], ["payload"], 2, "rank")
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert top_df.filter("key = 0").count() == 2


def test_version_history_is_continuous_across_blocks(as_if_large, spark):
    rng = random.Random(2)
    tiers = (
        [rng.choice(["a", "b", None]) for _ in range(600)] + ["c"] * 1200 + ["a", None]
    )
    rows = [("hot", 10 * i, tier) for i, tier in enumerate(tiers)]
    raw_df = create_df(
        spark,
        "id string, row_no long, tier string",
        [*rows, ("z", 1, None), (None, 2, "a")],
    )
    version_starts = [
        row for i, row in enumerate(rows) if i == 0 or row[2] != rows[i - 1][2]
    ]
    version_ends = [row_no for _, row_no, _ in version_starts[1:]] + [None]
    expected = [
        ("hot", version, tier, row_no, end, end is None)
        for version, ((_, row_no, tier), end) in enumerate(
            zip(version_starts, version_ends, strict=True), 1
        )
    ]
    assert_rows_equal(
        version_history(raw_df, "id", ["tier"]),
        [*expected, ("z", 1, None, 1, None, True)],
    )
