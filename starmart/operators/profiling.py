"""Data profiling metrics, each computed in a single pass over the table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, zeroifnull


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``null_count`` and ``row_count`` for each ``column_name``, per ``by`` group."""
    columns = [name for name in df.columns if name not in by]
    counts = (expr(f"count_if(`{name}` IS NULL) AS `{name}`") for name in columns)
    return (
        df.groupBy(*by)
        .agg(count("*").alias("_rows"), *counts)
        .unpivot([*by, "_rows"], None, "column_name", "null_count")
        .selectExpr(*by, "column_name", "null_count", "_rows AS row_count")
    )


def load_audit(df: DataFrame, placeholders: Mapping[str, str]) -> DataFrame:
    """Report the row count, presence of nulls and placeholder count for each column."""

    def build_audit_expr(name: str) -> str:
        is_placeholder = (
            f"`{name}` = '{placeholders[name]}'" if name in placeholders else "false"
        )
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(`{name}`) < count(*) AS has_null,
            count_if({is_placeholder}) AS placeholder_rows)"""

    return df.selectExpr(
        f"inline(array({', '.join(map(build_audit_expr, df.columns))}))"
    )


def stage_row_counts(
    df: DataFrame, checks: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows_read``, ``rows_distinct`` and the distinct rows after each successive check."""
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    counts = [
        zeroifnull(F.sum("_copies")).alias("rows_read"),
        count("*").alias("rows_distinct"),
    ]
    is_valid = lit(True)
    for name, check in checks.items():
        is_valid = is_valid & check
        counts.append(count_if(is_valid).alias(name))
    return distinct_df.groupBy(*by).agg(*counts)


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate that is true when none of ``columns`` is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
