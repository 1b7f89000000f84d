"""Choosing one row per key, and reporting the rows that share one.

Null keys form one group. Everything here is an aggregation, so copies are combined before the
shuffle and a group of any size costs one row per input partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from starmart.operators.joins import with_group_aggregates


def distinct_rows(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Collapse rows that differ only in ``row_no`` and the ``carry`` columns to the first one."""
    return dedup_keep_first(
        rows, [name for name in rows.columns if name not in ("row_no", *carry)]
    )


def dedup_keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Keep each key's earliest row. ``order`` must tell a key's distinct rows apart."""
    return _keep_one_per_key(rows, keys, order, "min")


def dedup_keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Keep each key's latest row. ``order`` must tell a key's distinct rows apart."""
    return _keep_one_per_key(rows, keys, order, "max")


def dedup_cascade(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep the first row per key for one key after another, each among the survivors so far."""
    for key in keys:
        rows = dedup_keep_first(rows, [key])
    return rows


def duplicate_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once, with their number of ``copies``."""
    return rows.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def duplicate_report(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs more than once, with ``group_size`` and ``is_first``."""
    values = [count("*").alias("group_size"), F.min("row_no").alias("first_row_no")]
    repeated = with_group_aggregates(
        rows, keys, values, spread_by="row_no", having="group_size > 1"
    )
    return repeated.selectExpr(
        "* EXCEPT (first_row_no)", "row_no = first_row_no AS is_first"
    )


def dedup_metrics(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """How many rows share a key, and how many keeping one per key removes and leaves."""
    groups = rows.groupBy(*by, *keys).agg(count("*").alias("size"))
    size = col("size")
    return groups.groupBy(*by).agg(
        zeroifnull(F.sum(size)).alias("rows_in"),
        zeroifnull(F.sum(when(size > 1, size))).alias("duplicate_rows"),
        zeroifnull(F.sum(size - 1)).alias("rows_removed"),
        count("*").alias("rows_out"),
    )


def _keep_one_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], pick: str
) -> DataFrame:
    # One aggregate per column, not one over a struct, so that unused columns are pruned.
    rank = ", ".join(order)
    values = [
        (
            f"{pick}({name}) AS {name}"
            if name == rank
            else f"{pick}_by({name}, ({rank})) AS {name}"
        )
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*map(expr, values)).selectExpr(*rows.columns)
