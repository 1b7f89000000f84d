"""End-to-end pipeline from the departments' source files to the star schema."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.sales import sales_wide_table
from starmart.plans.warehouse_build import BuildRun
from starmart.sources.deliveries import (
    MANIFEST,
    land_deliveries,
    land_department_files,
    read_manifest,
)
from starmart.sources.exports import locate_export
from starmart.storage import fingerprint
from starmart.warehouse.loads import open_warehouse
from starmart.warehouse.repairs import table_sizes
from starmart.warehouse.star import DEFAULT_RUN_DATE
from starmart.warehouse.store import Warehouse


def build_from_files(
    spark: SparkSession,
    manifest: str,
    warehouse_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    trusted: bool = False,
) -> DataFrame:
    """Ingest the files in a JSON manifest, load them as one delivery, and return table sizes.

    The raw tables and the file list, including why any file was skipped, are kept under ``raw``.
    Rerunning with the same files is a no-op; changed files are rejected for the same run date.
    """
    deliveries = read_manifest(spark, manifest)
    version = fingerprint(
        spark, [delivery.path for delivery in deliveries], deliveries, trusted
    )
    ingest = partial(
        land_deliveries, spark, deliveries, trusted=trusted, skip_unreadable=True
    )
    warehouse = Warehouse(spark, warehouse_dir)
    _land_and_build(warehouse, ingest, version, run_date)
    return table_sizes(warehouse)


def run_from_department_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    trusted: bool = False,
) -> DataFrame:
    """Like `build_from_files`, but ingest the ``department_files`` table and return the sales.

    Without ``warehouse_dir``, submit the files twice to a new warehouse to exercise idempotency.
    """
    version = fingerprint(
        spark, [locate_export(spark, data_dir, "department_files")], trusted
    )
    ingest = partial(land_department_files, spark, data_dir, trusted=trusted)
    warehouse = open_warehouse(spark, warehouse_dir)
    for _ in range(1 if warehouse_dir else 2):
        _land_and_build(warehouse, ingest, version, run_date)
    return sales_wide_table(spark, warehouse.folder.uri)


def _land_and_build(
    warehouse: Warehouse, ingest: Callable[[str], object], version: str, run_date: date
) -> None:
    raw_dir = warehouse.folder / f"raw/{version}"
    if not (raw_dir / MANIFEST).is_complete():
        ingest(raw_dir.uri)
    BuildRun(warehouse, raw_dir.uri, run_date).finish()
