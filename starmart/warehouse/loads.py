"""Jobs that each load one star schema table.

Each reads ``data_dir`` (raw exports or a stored clean layer) and fails before writing if its
input is missing. It creates the namespace and table in ``warehouse_dir`` if needed, logs the row
count and the columns with nulls, writes a CSV backup, and returns the loaded table.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starmart.buckets import BucketSpec
from starmart.operators.joins import equi_join
from starmart.storage import new_run_folder
from starmart.warehouse import tables
from starmart.warehouse.dimensions import time_dimension
from starmart.warehouse.star import DEFAULT_RUN_DATE, StarSchemaSource
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import Table


def load_product_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the product dimension with the clean products."""
    return _load_one(spark, data_dir, warehouse_dir, tables.PRODUCT_DIMENSION)


def load_campaign_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the campaign dimension with the clean campaigns."""
    return _load_one(spark, data_dir, warehouse_dir, tables.CAMPAIGN_DIMENSION)


def load_merchant_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the clean merchants that are not yet in the merchant dimension."""
    return _load_one(spark, data_dir, warehouse_dir, tables.MERCHANT_DIMENSION)


def load_staff_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the staff dimension with the clean staff."""
    return _load_one(spark, data_dir, warehouse_dir, tables.STAFF_DIMENSION)


def load_user_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the user dimension with the joined profiles, cards and jobs."""
    return _load_one(spark, data_dir, warehouse_dir, tables.USER_DIMENSION)


def load_order_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the joined orders, campaign transactions and delays to the order dimension."""
    return _load_one(spark, data_dir, warehouse_dir, tables.ORDER_DIMENSION)


def load_date_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append any missing dates, from the first order to five years after the run date."""
    return _load_one(spark, data_dir, warehouse_dir, tables.DATE_DIMENSION, run_date)


def load_time_dimension(
    spark: SparkSession, warehouse_dir: str, minutes: int = 1
) -> DataFrame:
    """Replace the time dimension with the intervals of one day. Requires no input data."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.load(
        tables.TIME_DIMENSION, time_dimension(spark, step=timedelta(minutes=minutes))
    )
    return warehouse.read(tables.TIME_DIMENSION)


def load_product_sale_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the sales from all order, line item and link files to the fact table."""
    return _load_one(spark, data_dir, warehouse_dir, tables.SALE_FACT)


def load_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    load_id: str | None = None,
    run_no: int = 1,
    buckets: BucketSpec | None = None,
) -> None:
    """Load a star schema table, skipping existing dates and merchants, which recur in every run."""
    if table in (
        tables.DATE_DIMENSION,
        tables.MERCHANT_DIMENSION,
    ) and warehouse.has_loads(table):
        existing_keys = warehouse.read(table).select(table.key)
        df = equi_join(df, existing_keys, [], "left_anti", null_safe=[table.key])
    warehouse.load(table, df, load_id, run_no, buckets=buckets)


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``, or a new one on shared storage if none is given."""
    return Warehouse(spark, warehouse_dir or new_run_folder(spark, "warehouse"))


def _load_one(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: Table,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    source = StarSchemaSource(spark, data_dir, run_date).prepared_for(table)
    df = source.rows_to_load(table)
    warehouse = open_warehouse(spark, warehouse_dir)
    load_table(warehouse, table, df, buckets=source.buckets(table))
    return warehouse.read(table)
