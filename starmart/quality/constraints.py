"""Validate the star schema's declared constraints, which file-based tables cannot enforce."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from starmart.functions.text import look_up
from starmart.operators.columns import add_label_columns, union_shards
from starmart.operators.profiling import null_counts
from starmart.session import map_concurrently
from starmart.warehouse import tables
from starmart.warehouse.star import StarSchemaSource
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import (
    DIMENSIONS,
    PLACEHOLDERS,
    STAR_SCHEMA_TABLES,
    Table,
)

# Dimensions sourced directly from exports; the others contain only derived values.
EXPORTED_DIMENSIONS = (
    tables.PRODUCT_DIMENSION,
    tables.CAMPAIGN_DIMENSION,
    tables.MERCHANT_DIMENSION,
    tables.STAFF_DIMENSION,
    tables.USER_DIMENSION,
)


def key_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Return a table's null or duplicate primary key values."""
    counts = rows.groupBy(table.key).agg(count("*").alias("row_count"))
    is_null = isnull(table.key)
    return counts.filter(is_null | (col("row_count") > 1)).select(
        lit(table.name).alias("table_name"),
        col(table.key).cast("string").alias("key_value"),
        when(is_null, "null_key").otherwise("repeated_key").alias("violation"),
        "row_count",
    )


def required_column_nulls(table: Table, rows: DataFrame) -> DataFrame:
    """Count the nulls in each required column of a table."""
    required_df = rows.select(*(field.name for field in table.fields if field.required))
    counts = null_counts(required_df).selectExpr(
        "column_name", "null_count", "null_count = 0 AS passed"
    )
    return add_label_columns(counts, table_name=table.name)


def required_column_nulls_from_journal(warehouse: Warehouse) -> DataFrame:
    """Compute `required_column_nulls` for all tables from load audits, without scanning data."""
    rows = []
    for table in STAR_SCHEMA_TABLES:
        loads = warehouse.journal.current(table.name)
        for name in (field.name for field in table.fields if field.required):
            null_count = sum(load.null_counts[name] for load in loads)
            labels = {"table_name": table.name, "column_name": name}
            rows.append({**labels, "null_count": null_count, "passed": not null_count})
    return warehouse.spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def domain_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Return one row per uncast value that is too long or cannot be cast to its column's type."""
    checks = []
    for field in table.fields:
        value = col(field.name)
        if field.max_length:
            violation = "too_long"
            is_invalid = length(value) > field.max_length
        elif field.data_type != "string":
            violation = (
                "not_a_timestamp"
                if field.data_type == "timestamp_ntz"
                else "out_of_range"
            )
            is_invalid = value.isNotNull() & value.try_cast(field.data_type).isNull()
        else:
            continue
        details = struct(
            lit(field.name).alias("column_name"),
            col(table.key).cast("string").alias("key_value"),
            lit(violation).alias("violation"),
        )
        checks.append(when(is_invalid, details))
    violations = rows.select(inline(array(*checks))).filter("violation IS NOT NULL")
    return add_label_columns(violations, table_name=table.name)


def find_orphan_keys(rows: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values missing from their referenced table, with their ``row_count``.

    The input is scanned once and aggregated by key before the join, so hot keys cause no skew.
    """

    def unpivot_keys(table: DataFrame, *names: str) -> DataFrame:
        key_cols = [col(name).cast("string").alias(name) for name in names]
        return table.unpivot([], key_cols, "column_name", "key_value").filter(
            "key_value IS NOT NULL"
        )

    foreign_keys = unpivot_keys(rows, *dimensions)
    key_counts = foreign_keys.groupBy(*foreign_keys.columns).agg(
        count("*").alias("row_count")
    )
    dimension_keys = union_shards(
        unpivot_keys(table, name) for name, table in dimensions.items()
    )
    return key_counts.join(dimension_keys.distinct(), foreign_keys.columns, "left_anti")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys of all seven dimensions."""
    star = StarSchemaSource(spark, data_dir)
    return _check_tables(spark, DIMENSIONS, key_violations, star.keys)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the star schema."""
    star = StarSchemaSource(spark, data_dir)
    return _check_tables(spark, STAR_SCHEMA_TABLES, required_column_nulls, star.table)


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaned values that violate their column's length, precision or type."""
    star = StarSchemaSource(spark, data_dir)
    return _check_tables(
        spark, EXPORTED_DIMENSIONS, domain_violations, star.rows_to_load
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's orphan foreign keys, with the number of fact rows for each."""
    *dimensions, fact = StarSchemaSource(spark, data_dir).tables(*STAR_SCHEMA_TABLES)
    dims_by_key = {
        table.key: df for table, df in zip(DIMENSIONS, dimensions, strict=True)
    }
    is_placeholder = equal_null("key_value", look_up("column_name", PLACEHOLDERS))
    orphan_keys = find_orphan_keys(fact, dims_by_key).withColumnRenamed(
        "row_count", "fact_rows"
    )
    return orphan_keys.withColumn("is_placeholder", is_placeholder)


def _check_tables(
    spark: SparkSession,
    target_tables: Sequence[Table],
    check: Callable[[Table, DataFrame], DataFrame],
    read_table: Callable[[Table], DataFrame],
) -> DataFrame:
    results = map_concurrently(
        spark, lambda table: check(table, read_table(table)), target_tables
    )
    return union_shards(results)
