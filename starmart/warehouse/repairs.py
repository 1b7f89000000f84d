"""Warehouse repair jobs: roll back a load and backfill late-arriving sellers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from starmart.buckets import BucketSpec, repartition_by_bucket, write_buckets
from starmart.cleaning.layer import CleanLayer
from starmart.operators.columns import add_label_columns, union_shards
from starmart.operators.joins import (
    COPIES_PER_RUN,
    expand_copies,
    lookup_join,
    salted_join,
)
from starmart.operators.skew import find_hot_join_keys, has_skewed_key
from starmart.session import map_concurrently, using_settings
from starmart.sinks.files import write_parquet
from starmart.storage import ScratchDir
from starmart.warehouse.fact import counting_links
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import PLACEHOLDERS, SALE_FACT, STAR_SCHEMA_TABLES, Table

SELLER_KEYS = ["merchant_id", "staff_id"]
LINK_KEYS = ["order_id", *SELLER_KEYS]


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the current ``row_count`` and ``distinct_keys`` of every star schema table."""

    def compute_counts(table: Table) -> DataFrame:
        counts = count("*").alias("row_count"), count_distinct(table.key).alias(
            "distinct_keys"
        )
        return add_label_columns(
            warehouse.read_by_key(table).agg(*counts), table_name=table.name
        )

    return union_shards(
        map_concurrently(warehouse.spark, compute_counts, STAR_SCHEMA_TABLES)
    )


def roll_back_load(spark: SparkSession, warehouse_dir: str, load_id: str) -> DataFrame:
    """Roll back a batch or repair load and return the resulting table sizes.

    A batch's load id is its run date. A batch rebuilt after a rollback gets the suffix ``_2``,
    and so on, so rerunning this command never rolls back the corrected batch.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.roll_back(load_id)
    return table_sizes(warehouse)


def repair_sales(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Backfill stored sales for order links whose merchant and staff member are now both known.

    These links replace their order's placeholder rows, or add rows alongside its other links' rows.
    Only the affected orders are written, as a single correction load. They are reported under
    ``reports/repaired_orders`` and returned; rerunning the repair finds none.
    """
    clean = CleanLayer(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fact = warehouse.read_by_key(SALE_FACT)
    load_id = f"repair-{uuid.uuid4().hex}"
    links = clean.table("order_links")
    buckets = warehouse.buckets(SALE_FACT)
    if buckets and has_skewed_key(links, "order_id"):
        buckets = None
    with ScratchDir(spark) as scratch, using_settings(
        spark, _BUCKETED_JOIN_SETTINGS if buckets else {}
    ):
        eligible_links = _write_scratch_buckets(
            _count_links(counting_links(clean), buckets), scratch, buckets
        )
        loaded_links = _write_scratch_buckets(
            fact.select(*LINK_KEYS).distinct(), scratch, buckets
        )
        links_with_sales = eligible_links.join(
            loaded_links.select("order_id").distinct(), "order_id", "left_semi"
        )
        missing_links = _write_scratch_buckets(
            links_with_sales.join(loaded_links, LINK_KEYS, "left_anti"),
            scratch,
            buckets,
        )
        affected_orders = missing_links.groupBy("order_id").agg(
            F.sum("links").alias("links_added")
        )
        report = write_parquet(
            affected_orders,
            f"{warehouse_dir}/reports/repaired_orders/load_id={load_id}",
        )
        if not report.isEmpty():
            existing_sales = lookup_join(
                fact, affected_orders, ["order_id"], "left_semi", bucketed=bool(buckets)
            )
            # Placeholder rows represent a link only if an eligible link has the placeholder ids.
            non_placeholder_links = _count_links(
                links.filter(f"NOT {_IS_PLACEHOLDER}"), buckets
            )
            source_links = non_placeholder_links, eligible_links.filter(_IS_PLACEHOLDER)
            repaired_sales, buckets = _with_missing_links(
                existing_sales, source_links, missing_links, scratch, buckets
            )
            warehouse.load(
                SALE_FACT, repaired_sales, load_id, mode="correct", buckets=buckets
            )
    return report


_IS_PLACEHOLDER = "({})".format(
    " AND ".join(f"{key} = '{PLACEHOLDERS[key]}'" for key in SELLER_KEYS)
)

# Lets a join on order, merchant and staff ids use tables bucketed by order id alone.
_BUCKETED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _write_scratch_buckets(
    df: DataFrame, scratch: ScratchDir, buckets: BucketSpec | None
) -> DataFrame:
    return write_buckets(df, scratch.new_path(), buckets)


def _count_links(links: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    return (
        repartition_by_bucket(links, buckets)
        .groupBy(*LINK_KEYS)
        .agg(count("*").alias("links"))
    )


def _with_missing_links(
    existing_sales: DataFrame,
    source_links: Sequence[DataFrame],
    missing_links: DataFrame,
    scratch: ScratchDir,
    buckets: BucketSpec | None,
) -> tuple[DataFrame, BucketSpec | None]:
    """Return all rows of the repaired orders and their bucket spec (None if an order is too large).

    ``source_links`` holds disjoint tables of link counts, used to derive the original sale counts.
    """
    bucketed = bool(buckets)
    row_counts = existing_sales.groupBy(*existing_sales.columns).agg(
        count("*").alias("copies")
    )
    row_counts = _write_scratch_buckets(row_counts, scratch, buckets)
    with_link_counts = row_counts.withColumn("links", lit(None).cast("bigint"))
    for links in source_links:
        link_counts = links.withColumnRenamed("links", "found")
        with_link_counts = lookup_join(
            with_link_counts, link_counts, LINK_KEYS, "left", row_counts, bucketed
        )
        with_link_counts = with_link_counts.withColumn(
            "links", coalesce("links", "found")
        ).drop("found")
    with_link_counts = _write_scratch_buckets(with_link_counts, scratch, buckets)
    sale_cols = [name for name in existing_sales.columns if name not in SELLER_KEYS]
    sale_counts = with_link_counts.groupBy(*sale_cols).agg(
        expr("max(ceil(copies / coalesce(links, 1))) AS sales")
    )
    hot_keys = find_hot_join_keys(
        [sale_counts, missing_links], "order_id", bucketed=bucketed
    )
    new_rows = salted_join(sale_counts, missing_links, ["order_id"], "inner", *hot_keys)
    retained_rows = with_link_counts.filter(
        f"links IS NOT NULL OR NOT {_IS_PLACEHOLDER}"
    )
    new_rows = new_rows.withColumn("copies", expr("sales * links"))
    added_per_order = new_rows.groupBy("order_id").agg(F.sum("copies").alias("gain"))
    keep_buckets = (
        bucketed
        and not any(hot_keys)
        and added_per_order.filter(f"gain > {COPIES_PER_RUN}").isEmpty()
    )
    combined = union_shards([retained_rows, new_rows]).select(
        *existing_sales.columns, "copies"
    )
    return expand_copies(combined, spread=not keep_buckets), (
        buckets if keep_buckets else None
    )
