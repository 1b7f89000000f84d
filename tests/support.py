"""Helpers for writing small test datasets and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.exports import EXPORT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Disable auto-broadcast and AQE partition coalescing so a few thousand rows act like a large input.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def build_export_table(name: str, rows: Sequence[dict], first_no: int = 0) -> pa.Table:
    """Build an export table from partial rows.

    By default, ``row_no`` and ``file_id`` increment from ``first_no``, ``file_no`` and
    ``received_at`` are constant, and all other columns are null.
    """
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in EXPORT_SCHEMAS[name].items()]
    )
    defaults = {"file_no": 1, "received_at": datetime(2021, 4, 1)}
    records = [
        {"row_no": row_no, "file_id": row_no, **defaults, **row}
        for row_no, row in enumerate(rows, first_no)
    ]
    return pa.Table.from_pylist(records, schema)


def write_exports(
    data_dir: Path, on_top_of: str | None = None, **tables: Sequence[dict]
) -> str:
    """Write every export table as Parquet, adding the rows to the ``on_top_of`` dataset if given."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in EXPORT_SCHEMAS:
        table = build_export_table(
            name, tables.get(name, ()), first_no=10**6 if on_top_of else 0
        )
        if on_top_of:
            base_table = pq.read_table(
                f"{on_top_of}/{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([table, base_table.cast(table.schema)])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_records(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    """Build row dictionaries from space-separated column names and tuples of values."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        make_records(" ".join(schema.names), *rows), to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared approximately."""
    actual = collect_tuples(df)
    expected = list(expected)
    assert Counter(map(_exact_part, actual)) == Counter(map(_exact_part, expected))
    assert _extract_floats(actual) == pytest.approx(
        _extract_floats(expected), rel=1e-12, nan_ok=True
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    actual_schema = to_arrow_schema(df.schema)
    assert (actual_schema.names, actual_schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(df, collect_tuples(expected))


def parametrize_jobs(sql_by_job: dict) -> pytest.MarkDecorator:
    """Parametrize a test with each ``job`` and its reference ``sql``."""
    names = [job.__name__ for job in sql_by_job]
    return pytest.mark.parametrize(("job", "sql"), sql_by_job.items(), ids=names)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = Counter(
        row[-1] for row in collect_tuples(df.selectExpr("*", "spark_partition_id()"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def list_data_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("part-*") if path.is_file()}


def _exact_part(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(rows: list[tuple]) -> list[float]:
    def sort_key(row: tuple) -> tuple:
        non_nan_floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return repr(_exact_part(row)), non_nan_floats

    return [
        value
        for row in sorted(rows, key=sort_key)
        for value in row
        if isinstance(value, float)
    ]
