"""The clean layer: the twelve tables that the warehouse is loaded from."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import rank

from starmart.buckets import BucketSpec, read_buckets, read_bucket_spec
from starmart.cleaning import business, customer, enterprise, marketing, operations
from starmart.cleaning.job import TABLES_FOLDER, CleaningJob
from starmart.journal import Journal
from starmart.operators.columns import add_label_columns, union_shards, drop_qualifiers
from starmart.operators.skew import HotKeys, find_hot_join_keys, has_skewed_key
from starmart.session import map_concurrently
from starmart.sources.exports import RAW_TABLES, Exports, locate_export
from starmart.storage import SharedPath, fingerprint

CLEAN_LAYER: dict[str, CleaningJob] = {
    job.table: job
    for job in (
        business.PRODUCTS,
        customer.USER_PROFILES,
        customer.USER_CARDS,
        customer.USER_JOBS,
        enterprise.ORDER_LINKS,
        enterprise.MERCHANTS,
        enterprise.STAFF,
        marketing.CAMPAIGNS,
        marketing.CAMPAIGN_TRANSACTIONS,
        operations.ORDERS,
        operations.ORDER_DELAYS,
        operations.LINE_ITEMS,
    )
}

ORDER_JOBS = tuple(job for job in CLEAN_LAYER.values() if job.by_order)
USER_JOBS = tuple(job for job in CLEAN_LAYER.values() if job.by_user)

DEPARTMENTS = tuple(dict.fromkeys(job.department for job in CLEAN_LAYER.values()))


def _keep_first_delivery(key: str, tables: Sequence[DataFrame]) -> DataFrame:
    """Return each key's rows from the first table that contains that key."""
    union_df = union_shards(
        add_label_columns(df, _delivery=index) for index, df in enumerate(tables)
    )
    delivery_rank = rank().over(Window.partitionBy(key).orderBy("_delivery"))
    return (
        union_df.withColumn("_delivery", delivery_rank)
        .filter("_delivery = 1")
        .drop("_delivery")
    )


# How each table is merged across deliveries. Unlisted tables use only the latest delivery.
MERGE_STRATEGIES: dict[str, Callable[[Sequence[DataFrame]], DataFrame]] = {
    "orders": union_shards,
    "line_items": union_shards,
    "order_links": union_shards,
    "order_delays": lambda tables: union_shards(tables).distinct(),
    "campaign_transactions": partial(_keep_first_delivery, "order_id"),
    "merchants": partial(_keep_first_delivery, "merchant_id"),
}


class CleanLayer:
    """Reader for the clean tables of a data directory.

    For the output of a cleaning run, tables are read as stored. For a warehouse, they are merged
    across deliveries. For raw exports, they are cleaned lazily.

    Attributes:
        folders: Directories of the stored tables, oldest first; empty for raw exports.
        buckets: Bucket spec of the order tables, if any; see `by_order`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, buckets: BucketSpec | None = None
    ):
        self.spark = spark
        self.buckets = buckets
        self.data_dir = data_dir
        root = SharedPath(spark, data_dir)
        has_clean_tables = (root / TABLES_FOLDER).exists()
        self.folders = Journal(root).delivery_folders() or (
            [data_dir] if has_clean_tables else []
        )
        self._exports = Exports(spark, data_dir)
        self._tables: dict[str, DataFrame] = {}
        self._hot_orders: dict[tuple[str, ...], list[HotKeys]] = {}

    def by_order(self) -> CleanLayer:
        """Return a layer whose order tables are co-bucketed by order id, where possible.

        Stored tables keep their existing bucketing. Raw exports are bucketed during cleaning,
        unless the order id is skewed.
        """
        if self.folders:
            paths = [job.table_path(self.folders[0]) for job in ORDER_JOBS]
            buckets = (
                read_bucket_spec(self.spark, paths) if len(self.folders) == 1 else None
            )
            return CleanLayer(self.spark, self.data_dir, buckets)

        def is_skewed(job: CleaningJob) -> bool:
            return has_skewed_key(self._exports[job.inputs[-1]], "order_id")

        export_names = [name for job in ORDER_JOBS for name in job.inputs]
        paths = {
            name: locate_export(self.spark, self.data_dir, name)
            for name in export_names
        }
        existing_paths = {
            name: path
            for name, path in paths.items()
            if SharedPath(self.spark, path).exists()
        }
        jobs = [job for job in ORDER_JOBS if job.inputs[-1] in existing_paths]
        if any(map_concurrently(self.spark, is_skewed, jobs)):
            return self
        buckets = BucketSpec.for_files(
            self.spark, "order_id", list(existing_paths.values())
        )
        return CleanLayer(self.spark, self.data_dir, buckets)

    def user_buckets(self) -> BucketSpec | None:
        """Return the bucket spec for the raw user exports, or None if the user id is skewed."""

        def is_skewed(job: CleaningJob) -> bool:
            return has_skewed_key(
                customer.with_user_key(self._exports[job.inputs[0]]), "user_id"
            )

        if any(map_concurrently(self.spark, is_skewed, USER_JOBS)):
            return None
        path = locate_export(self.spark, self.data_dir, "user_exports")
        return BucketSpec.for_files(self.spark, "user_id", [path])

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(CLEAN_LAYER[name])
        return self._tables[name]

    def tables(self, *names: str) -> list[DataFrame]:
        return map_concurrently(self.spark, self.table, names)

    def tables_by_user(self, *names: str) -> list[DataFrame]:
        """Like `tables`, but use bucketed reads if the stored user tables share a bucket spec."""
        tables = self.tables(*names)
        if not self.folders:
            return tables
        paths = {name: CLEAN_LAYER[name].table_path(self.folders[-1]) for name in names}
        if not read_bucket_spec(self.spark, list(paths.values())):
            return tables
        return [
            drop_qualifiers(
                read_buckets(self.spark, [paths[name]], CLEAN_LAYER[name].schema)
            )
            for name in names
        ]

    def hot_orders(self, *names: str) -> list[HotKeys]:
        """Return each table's hot keys for a skew join on the order id.

        Raw exports are profiled directly, since cleaning preserves order ids and adds no rows.
        """

        def get_rows_with_order_id(name: str) -> DataFrame:
            export_name = CLEAN_LAYER[name].inputs[-1]
            source_df = self.table(name) if self.folders else self._exports[export_name]
            return source_df.filter("order_id IS NOT NULL")

        if names not in self._hot_orders:
            tables = map_concurrently(self.spark, get_rows_with_order_id, names)
            is_bucketed = bool(self.folders and self.buckets)
            self._hot_orders[names] = find_hot_join_keys(
                tables, "order_id", bucketed=is_bucketed
            )
        return self._hot_orders[names]

    def fingerprint(self) -> str:
        """Return a fingerprint of the current state of the underlying files."""
        clean_paths = [f"{folder}/{TABLES_FOLDER}" for folder in self.folders]
        raw_paths = [
            locate_export(self.spark, self.data_dir, table) for table in RAW_TABLES
        ]
        return fingerprint(self.spark, clean_paths or raw_paths)

    def _read(self, job: CleaningJob) -> DataFrame:
        buckets = self.buckets if job.by_order else None
        if not self.folders:
            return job.rows(self._exports, buckets)
        if buckets:
            return read_buckets(
                self.spark, [job.table_path(self.folders[0])], job.schema
            )
        if len(self.folders) == 1 or job.table not in MERGE_STRATEGIES:
            return job.read(self.spark, self.folders[-1])
        return MERGE_STRATEGIES[job.table](
            [job.read(self.spark, folder) for folder in self.folders]
        )
