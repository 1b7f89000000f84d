"""Schemas and readers for the five departments' raw export tables.

``row_no`` is a row's position in its export and ``file_no`` identifies its source file. Spark does
not preserve row order, so these columns determine which row deduplication keeps and serve as the
join key between the product and price records of an order line.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.columns import Schema, conform_to_schema, text_columns
from starmart.session import map_concurrently, ensure_parallelism
from starmart.storage import SharedPath

ROW_POSITION = {"row_no": "bigint"}
FILE_POSITION = {"file_no": "bigint", "row_no": "bigint"}

ADDRESS = ("street", "state", "city", "country")
ORDER_COLUMNS = ("order_id", "user_id", "estimated_arrival", "transaction_date")
CAMPAIGN_COLUMNS = ("campaign_id", "campaign_name", "campaign_description", "discount")
MERCHANT_COLUMNS = ("merchant_id", "creation_date", "name", *ADDRESS, "contact_number")
STAFF_COLUMNS = (
    "staff_id",
    "name",
    "job_level",
    *ADDRESS,
    "contact_number",
    "creation_date",
)

# The customer department unions these three exports into the user_exports table.
USER_EXPORTS = {
    "user_data": (
        "user_id",
        "creation_date",
        "name",
        *ADDRESS,
        "birthdate",
        "gender",
        "device_address",
        "user_type",
    ),
    "user_credit_card": ("user_id", "name", "credit_card_number", "issuing_bank"),
    "user_job": ("user_id", "name", "job_title", "job_level"),
}

EXPORT_SCHEMAS: dict[str, Schema] = {
    "product_list": {
        **ROW_POSITION,
        **text_columns("product_id", "product_name", "product_type"),
        "price": "double",
    },
    "user_exports": {
        **ROW_POSITION,
        "export_name": "string",
        **{name: "string" for columns in USER_EXPORTS.values() for name in columns},
    },
    "merchant_data": {**ROW_POSITION, **text_columns(*MERCHANT_COLUMNS)},
    "staff_data": {**ROW_POSITION, **text_columns(*STAFF_COLUMNS)},
    "order_links": {
        "file_no": "bigint",
        **text_columns("order_id", "merchant_id", "staff_id"),
    },
    "campaign_data": {**ROW_POSITION, **text_columns(*CAMPAIGN_COLUMNS)},
    "campaign_transactions": {
        **ROW_POSITION,
        **text_columns(
            "transaction_date", "campaign_id", "order_id", "estimated_arrival"
        ),
        "availed": "int",
    },
    "order_data": {
        **FILE_POSITION,
        "received_at": "timestamp_ntz",
        **text_columns(*ORDER_COLUMNS),
    },
    "order_delays": {"order_id": "string", "delay_in_days": "int"},
    "line_item_products": {
        **FILE_POSITION,
        **text_columns("order_id", "product_name", "product_id"),
    },
    "line_item_prices": {
        **FILE_POSITION,
        **text_columns("order_id", "price", "quantity"),
    },
    "landing_files": {
        "file_id": "bigint",
        **text_columns("file_name", "table_name"),
        "received_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "department_files": {
        "file_id": "bigint",
        **text_columns("file_name", "export_name"),
        "file_no": "bigint",
        "received_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
}

# The eleven record-level tables the warehouse is built from; the other two store binary files.
RAW_TABLES = tuple(
    name for name, schema in EXPORT_SCHEMAS.items() if "file_bytes" not in schema
)


class MissingInputError(Exception):
    """Raised when a required input table or column is missing."""


def export_path(data_dir: str, table: str) -> str:
    """Return the path to an export table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def register_external_export(
    spark: SparkSession, data_dir: str, table: str, location: str
) -> None:
    """Register an external table in a data directory without copying it."""
    _reference_path(spark, data_dir, table).create_text(SharedPath(spark, location).uri)


def locate_export(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve an export's path in ``data_dir``, falling back to its registered location."""
    path = export_path(data_dir, table)
    reference = _reference_path(spark, data_dir, table)
    if reference.exists() and not SharedPath(spark, path).exists():
        return reference.read_text().strip()
    return path


def _reference_path(spark: SparkSession, data_dir: str, table: str) -> SharedPath:
    return SharedPath(spark, f"{data_dir}/{table}.location")


def stored_table(name: str) -> str:
    """Return the name of the physical table that stores an export."""
    return "user_exports" if name in USER_EXPORTS else name


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export table, or one of the `USER_EXPORTS`, conformed to its declared schema."""
    if name in USER_EXPORTS:
        combined_df = read_export(spark, data_dir, stored_table(name))
        return combined_df.filter(col("export_name") == name).select(
            "row_no", *USER_EXPORTS[name]
        )
    path = locate_export(spark, data_dir, name)
    if not SharedPath(spark, path).exists():
        raise MissingInputError(f"input table {name} is missing: {path}")
    raw_df = spark.read.parquet(path)
    missing = [
        column for column in EXPORT_SCHEMAS[name] if column not in raw_df.columns
    ]
    if missing:
        raise MissingInputError(
            f"input table {name} lacks the columns {', '.join(missing)}"
        )
    return conform_to_schema(raw_df, EXPORT_SCHEMAS[name])


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table with enough partitions to decode it on all cores."""
    return ensure_parallelism(read_export(spark, data_dir, "landing_files"))


class Exports(dict[str, DataFrame]):
    """A mapping of export names to DataFrames, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._read = partial(read_export, spark, data_dir)

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._read(name))


def read_exports(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named exports concurrently, failing fast on missing tables or columns."""
    unique_names = list(dict.fromkeys(names))
    tables = map_concurrently(
        spark, partial(read_export, spark, data_dir), unique_names
    )
    return dict(zip(unique_names, tables, strict=True))
