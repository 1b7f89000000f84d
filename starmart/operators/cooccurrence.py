"""Exact item pair co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    size,
    sort_array,
    xxhash64,
)

from starmart.session import get_shuffle_partitions
from starmart.storage import materialize

ITEMS_PER_TILE = 256


def frequent_item_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    Also returns ``together``, ``baskets_a``, ``baskets_b`` and ``all_baskets``. Items must come
    from a catalogue of bounded size, which limits both the basket size and the broadcast item
    counts. Neither input column may be null.

    The ``min_baskets - 1`` largest baskets cannot make a pair frequent on their own, so they are
    never exploded into pairs; they only add to the counts of pairs found in other baskets.
    Infrequent items are also pruned.
    """
    item_set = sort_array(collect_set(item_col))
    baskets = materialize(df.groupBy(basket_col).agg(item_set.alias("items")))
    largest_baskets = materialize(
        baskets.orderBy(size("items").desc(), basket_col)
        .limit(min_baskets - 1)
        .select(basket_col, col(basket_col).alias("large_basket"))
    )
    flagged_baskets = baskets.join(broadcast(largest_baskets), basket_col, "left")
    frequent_items = materialize(
        flagged_baskets.select(explode("items").alias("item"), "large_basket")
        .groupBy("item")
        .agg(
            count("*").alias("baskets"),
            collect_set("large_basket").alias("large_baskets"),
        )
        .filter(col("baskets") >= min_baskets)
    )
    remaining_baskets = flagged_baskets.filter(
        "large_basket IS NULL AND size(items) > 1"
    )
    pairs = _count_cooccurrences(remaining_baskets, frequent_items.select("item"), tile)
    for side in "ab":
        item_stats = frequent_items.toDF(
            f"item_{side}", f"baskets_{side}", f"large_{side}"
        )
        pairs = pairs.join(broadcast(item_stats), f"item_{side}")
    return pairs.select(
        "item_a",
        "item_b",
        expr("together + size(array_intersect(large_a, large_b))").alias("together"),
        "baskets_a",
        "baskets_b",
        baskets.agg(count("*")).scalar().alias("all_baskets"),
    ).filter(col("together") >= min_baskets)


def _count_cooccurrences(
    baskets: DataFrame, frequent_items: DataFrame, tile: int
) -> DataFrame:
    """Count pairs of ``frequent_items``, aggregating them as they are generated.

    Small baskets are exploded without a shuffle. A large basket's triangular pair matrix is split
    into tiles of bounded size that are distributed across all tasks. Identical tiles are exploded
    once and weighted by their count.
    """
    is_small = size("items") <= tile
    small_tiles = baskets.filter(is_small).selectExpr(
        "items AS lows", "items AS highs", "1L AS copies"
    )
    tiles = (
        baskets.filter(~is_small)
        .selectExpr("items", f"explode(sequence(1, size(items), {tile})) AS low")
        .selectExpr("*", f"explode(sequence(low, size(items), {tile})) AS high")
        .selectExpr(
            f"slice(items, low, {tile}) AS lows", f"slice(items, high, {tile}) AS highs"
        )
        .groupBy("lows", "highs")
        .agg(count("*").alias("copies"))
    )
    # A small input explodes into many pairs, so AQE must not coalesce these partitions by size.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(baskets.sparkSession), xxhash64("lows", "highs")
    )
    return (
        small_tiles.union(repartitioned)
        .select(explode("lows").alias("item_a"), "highs", "copies")
        .join(broadcast(frequent_items.toDF("item_a")), "item_a", "left_semi")
        .select("item_a", explode("highs").alias("item_b"), "copies")
        .filter("item_a < item_b")
        .join(broadcast(frequent_items.toDF("item_b")), "item_b", "left_semi")
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("together"))
    )
