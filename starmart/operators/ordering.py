"""Row numbers, running totals and exact quantiles without a window over a whole table or group.

A window processes each of its partitions in a single task. These operators instead split rows into
evenly sized blocks, process each block independently, and combine only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from starmart.storage import materialize

BLOCK = "_block"
BLOCK_POSITION = "_place"

MAX_BROADCAST_BLOCKS = 200_000


def sort_into_blocks(df: DataFrame, order: Sequence[Column | str] = ()) -> DataFrame:
    """Sort by ``order``, add the `BLOCK` and `BLOCK_POSITION` columns, and materialize the result.

    Positions are consecutive within a block. Materializing fixes the sampled block boundaries, so
    they stay the same across later passes and task retries.
    """
    if order:
        # Break ties by source partition, so that rows with equal sort keys can span several blocks.
        with_source = df.withColumn("_source", spark_partition_id())
        df = with_source.orderBy(*order, "_source").drop("_source")
    return materialize(
        df.withColumns(
            {BLOCK: spark_partition_id(), BLOCK_POSITION: monotonically_increasing_id()}
        )
    )


def assign_positions(
    blocks: DataFrame,
    output_col: str,
    start: int,
    max_blocks: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert `BLOCK` and `BLOCK_POSITION` to consecutive positions per ``group_cols`` group.

    Each block is offset by the number of preceding rows. The offsets, one per block, are broadcast
    if ``max_blocks`` is within the broadcast limit, and shuffle-joined otherwise.
    """
    keys = [*group_cols, BLOCK]
    block_stats = blocks.groupBy(*keys).agg(
        count("*").alias("_rows"), F.max(BLOCK_POSITION).alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*group_cols).orderBy(BLOCK))
    offsets = block_stats.select(
        *keys, (running_count - col("_last") + (start - 1)).alias("_shift")
    )
    if max_blocks <= MAX_BROADCAST_BLOCKS:
        offsets = broadcast(offsets)
    data_cols = [
        column for column in blocks.columns if column not in (BLOCK, BLOCK_POSITION)
    ]
    return blocks.join(offsets, keys).select(
        (col(BLOCK_POSITION) + col("_shift")).alias(output_col), *data_cols
    )


def assign_surrogate_key(
    df: DataFrame, output_col: str, order: Sequence[Column | str] = (), start: int = 1
) -> DataFrame:
    """Assign consecutive keys from ``start``. Rows are not shuffled unless ``order`` is given."""
    blocks = sort_into_blocks(df, order)
    return assign_positions(
        blocks, output_col, start, max_blocks=len(blocks.inputFiles())
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: str, weight: Column, output_col: str
) -> DataFrame:
    """Add each group's running sum of ``weight`` as ``output_col`` and its total as ``group_rows``.

    The keys must not be null.
    """
    blocks = sort_into_blocks(df, [*keys, order])
    block_keys = [*keys, BLOCK]
    group_window = Window.partitionBy(*keys)
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(F.sum(weight).alias("_rows"))
        .select(
            *block_keys,
            (F.sum("_rows").over(group_window.orderBy(BLOCK)) - col("_rows")).alias(
                "_offset"
            ),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    running_sum = col("_offset") + F.sum(weight).over(
        Window.partitionBy(*block_keys).orderBy(BLOCK_POSITION)
    )
    return blocks.join(offsets, block_keys).select(
        *df.columns, running_sum.alias(output_col), "group_rows"
    )


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col`` and the group size as ``group_rows``."""
    return running_total(df, keys, order, lit(1), output_col)


def cumulative_counts(
    df: DataFrame, group_col: str, value_col: str, *measures: Column
) -> DataFrame:
    """Compute each group's cumulative distribution, with one row per distinct value.

    Each row has the value's ``row_count``, any extra ``measures``, the ascending cumulative count
    ``rows_through`` and the group size ``group_rows``. Neither input column may be null.
    """
    counts = df.groupBy(group_col, value_col).agg(
        count("*").alias("row_count"), *measures
    )
    return running_total(
        counts, [group_col], value_col, col("row_count"), "rows_through"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of `cumulative_counts`."""
    return F.min(
        when(expr(f"100 * rows_through >= {percent} * group_rows"), col(value_col))
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based rank in ``output_col``.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, rank).filter(col(output_col) <= n)
