"""Access to the star schema tables of a data folder, whether or not they have been loaded."""

from __future__ import annotations

from copy import copy
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.buckets import BucketSpec, write_buckets
from starmart.cleaning.layer import CleanLayer
from starmart.operators.columns import conform_to_schema
from starmart.session import map_concurrently, run_concurrently
from starmart.storage import ScratchDir, materialize
from starmart.warehouse import dimensions, tables
from starmart.warehouse.fact import FAN_OUT_TABLES, product_sale_fact
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import Table

# A fixed date rather than today, so that a job without a run date is reproducible.
DEFAULT_RUN_DATE = date(2024, 1, 1)

# Maps each table built by joining on order id to its clean sources that can have duplicate ids.
_SOURCES_JOINED_ON_ORDER_ID = {
    tables.ORDER_DIMENSION: ("orders", "order_delays"),
    tables.SALE_FACT: FAN_OUT_TABLES,
}


class StarSchemaSource:
    """The source for loads and reports: a built warehouse, a stored clean layer or raw exports."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
    ):
        self.spark = spark
        self.clean = CleanLayer(spark, data_dir)
        self._warehouse = Warehouse(spark, data_dir)
        self._run_date = run_date

    def prepared_for(self, table: Table) -> StarSchemaSource:
        """Return a source with its clean layer bucketed by order id, if the table joins on it."""
        if table not in _SOURCES_JOINED_ON_ORDER_ID:
            return self
        source = copy(self)
        source.clean = self.clean.by_order()
        return source

    def buckets(self, table: Table) -> BucketSpec | None:
        """Return the bucket spec of `rows_to_load`, if any. Salting hot keys prevents bucketing."""
        if table not in _SOURCES_JOINED_ON_ORDER_ID or not self.clean.buckets:
            return None
        return (
            None
            if any(self.clean.hot_orders(*_SOURCES_JOINED_ON_ORDER_ID[table]))
            else self.clean.buckets
        )

    def keys(self, table: Table) -> DataFrame:
        """Return the key column of a `table`, for grouping."""
        if self._warehouse.has_loads(table):
            return self._warehouse.read_by_key(table).select(table.key)
        return self.table(table).select(table.key)

    def table(self, table: Table) -> DataFrame:
        """Read a table from the warehouse if loaded, or build it as an initial load would."""
        if self._warehouse.has_loads(table):
            return self._warehouse.read(table)
        return conform_to_schema(self.rows_to_load(table), table.schema)

    def tables(self, *requested_tables: Table) -> list[DataFrame]:
        return map_concurrently(self.spark, self.table, requested_tables)

    def stored_table(self, table: Table) -> DataFrame:
        """Like `table`, but materialized so that repeated reads are cheap."""
        df = self.table(table)
        return df if self._warehouse.has_loads(table) else materialize(df)

    def stored_by_key(self, table: Table) -> DataFrame:
        """Like `stored_table`, but bucketed if the table has `buckets`."""
        if self._warehouse.has_loads(table):
            return self._warehouse.read_by_key(table)
        return write_buckets(
            self.table(table), ScratchDir(self.spark).new_path(), self.buckets(table)
        )

    def rows_to_load(self, table: Table) -> DataFrame:
        """Build a table's rows from the clean layer, without casting them to its schema."""
        clean = self.clean
        match table:
            case tables.PRODUCT_DIMENSION:
                return dimensions.product_dimension(clean.table("products"))
            case tables.CAMPAIGN_DIMENSION:
                return dimensions.campaign_dimension(clean.table("campaigns"))
            case tables.MERCHANT_DIMENSION:
                return dimensions.merchant_dimension(clean.table("merchants"))
            case tables.STAFF_DIMENSION:
                return dimensions.staff_dimension(clean.table("staff"))
            case tables.USER_DIMENSION:
                sources = clean.tables_by_user(
                    "user_profiles", "user_cards", "user_jobs"
                )
                return dimensions.user_dimension(*sources)
            case tables.ORDER_DIMENSION:
                tasks = [
                    partial(clean.hot_orders, *_SOURCES_JOINED_ON_ORDER_ID[table]),
                    partial(
                        clean.tables, "orders", "campaign_transactions", "order_delays"
                    ),
                ]
                hot_keys, sources = run_concurrently(self.spark, tasks)
                return dimensions.order_dimension(
                    *sources,
                    *hot_keys,
                    bucketed=bool(clean.buckets),
                    stored=bool(clean.folders),
                )
            case tables.DATE_DIMENSION:
                return dimensions.date_dimension(clean.table("orders"), self._run_date)
            case tables.SALE_FACT:
                return product_sale_fact(clean)
        raise ValueError(f"{table.name} is not built from the clean layer")
