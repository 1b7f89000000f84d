"""Helpers for renaming, selecting and casting DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# Ordered mapping of column name to Spark SQL type.
Schema = Mapping[str, str]

# Mapping of column name to cleaning rule.
Rules = Mapping[str, Callable[[str], Column]]


def text_columns(*names: str) -> dict[str, str]:
    """Build a schema of string columns."""
    return dict.fromkeys(names, "string")


def as_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns. Values that cannot be cast become null."""
    return df.selectExpr(
        *(
            f"try_cast(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Replace each column in ``rules`` with the result of its cleaning rule."""
    return df.withColumns({name: rule(name) for name, rule in rules.items()})


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Add ``prefix`` to every column name that does not already start with it."""
    return df.toDF(*(prefix + name.removeprefix(prefix) for name in df.columns))


def add_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def drop_qualifiers(df: DataFrame) -> DataFrame:
    """Remove table qualifiers from columns, since they make a union lose shared bucketing."""
    return df.toDF(*df.columns)


def union_shards(shards: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, shard: acc.unionByName(shard, allowMissingColumns=True), shards
    )
