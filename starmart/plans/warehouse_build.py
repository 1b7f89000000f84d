"""End-to-end warehouse build, from raw exports through the clean layer to the star schema."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from starmart.buckets import BucketSpec
from starmart.cleaning.job import CleaningJob
from starmart.cleaning.layer import CLEAN_LAYER, ORDER_JOBS, USER_JOBS, CleanLayer
from starmart.cleaning.operations import ORDERS
from starmart.journal import DELIVERIES, LoadRecord
from starmart.operators.columns import add_label_columns, union_shards
from starmart.quality.constraints import (
    check_primary_keys,
    required_column_nulls_from_journal,
)
from starmart.session import map_concurrently, run_concurrently
from starmart.sinks.files import write_parquet
from starmart.sources.exports import read_exports
from starmart.storage import SharedPath
from starmart.warehouse.dimensions import date_dimension
from starmart.warehouse.loads import load_table, open_warehouse
from starmart.warehouse.star import DEFAULT_RUN_DATE, StarSchemaSource
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import (
    DATE_DIMENSION,
    DIMENSIONS,
    SALE_FACT,
    STAR_SCHEMA_TABLES,
    Table,
)

log = logging.getLogger(__name__)


class BuildRun:
    """A single attempt to load the delivery for a run date.

    The run date identifies the delivery. Completed steps are checkpointed in the warehouse journal,
    so a retry with the same date runs only the remaining steps. The exports' file names, sizes and
    timestamps are also recorded, and a retry with different files is rejected.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str, run_date: date):
        inputs = (name for job in CLEAN_LAYER.values() for name in job.inputs)
        self._exports = read_exports(warehouse.spark, data_dir, inputs)
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._run_date = run_date
        self._stars: dict[Table, StarSchemaSource] = {}
        load_ids = chain(
            [f"{run_date}"], (f"{run_date}_{suffix}" for suffix in count(2))
        )
        self.load_id = next(
            name for name in load_ids if not warehouse.journal.is_taken_back(name)
        )
        self._steps = warehouse.journal.folder / f"builds/{self.load_id}"
        self._clean_dir = warehouse.journal.delivery_folder(self.load_id)
        self.run_no = self._sign_in(data_dir)

    def finish(self) -> None:
        """Run all remaining steps."""
        self.store_clean_layer()
        self.load(*DIMENSIONS)
        self.load(SALE_FACT)
        journal = self._warehouse.journal
        if not journal.has_entry(DELIVERIES, self.load_id):
            journal.enter(LoadRecord(DELIVERIES, self.load_id, self.run_no))
        self._once("violations", self._report_violations)

    def store_clean_layer(self) -> None:
        order_spec, user_spec = run_concurrently(
            self._spark, [self._order_buckets, self._user_buckets]
        )

        def run_job(job: CleaningJob) -> None:
            buckets = order_spec if job.by_order else user_spec if job.by_user else None
            self._once(
                job.name, partial(job.store, self._exports, self._clean_dir, buckets)
            )

        map_concurrently(self._spark, run_job, CLEAN_LAYER.values())

    def load(self, *tables: Table) -> None:
        def load_if_needed(table: Table) -> None:
            if self._warehouse.is_loaded(table, self.load_id):
                log.info("%s is already loaded for %s", table.name, self.load_id)
                self._warehouse.ensure_table(table)
            else:
                df = self.rows(table)
                buckets = self.buckets(table)
                load_table(
                    self._warehouse, table, df, self.load_id, self.run_no, buckets
                )

        map_concurrently(self._spark, load_if_needed, tables)

    def rows(self, table: Table) -> DataFrame:
        """Return the rows to load into a table, built from this delivery's stored clean layer."""
        if table is not DATE_DIMENSION:
            return self._star(table).rows_to_load(table)
        folders = [*self._warehouse.journal.delivery_folders(), self._clean_dir]
        all_orders = union_shards(
            ORDERS.read(self._spark, folder) for folder in folders
        )
        return date_dimension(all_orders, self._run_date)

    def buckets(self, table: Table) -> BucketSpec | None:
        """Return the bucket spec of the DataFrame that `rows` returns for a table."""
        return self._star(table).buckets(table)

    def _star(self, table: Table) -> StarSchemaSource:
        if table not in self._stars:
            self._stars[table] = StarSchemaSource(
                self._spark, self._clean_dir
            ).prepared_for(table)
        return self._stars[table]

    def _order_buckets(self) -> BucketSpec | None:
        """Reuse the existing spec unless this delivery needs more buckets or cannot be bucketed."""
        if self._are_stored(ORDER_JOBS):
            return None
        required = CleanLayer(self._spark, self._data_dir).by_order().buckets
        existing = self._warehouse.buckets(SALE_FACT)
        return (
            existing
            if required and existing and existing.count > required.count
            else required
        )

    def _user_buckets(self) -> BucketSpec | None:
        if self._are_stored(USER_JOBS):
            return None
        return CleanLayer(self._spark, self._data_dir).user_buckets()

    def _are_stored(self, jobs: Sequence[CleaningJob]) -> bool:
        return all(self._mark(job.name).exists() for job in jobs)

    def _sign_in(self, data_dir: str) -> int:
        """Register this attempt and return its run number."""
        fingerprint = CleanLayer(self._spark, data_dir).fingerprint()
        source = {"data_dir": str(data_dir), "files": fingerprint}
        runs_dir = self._steps / "runs"
        prior_runs = runs_dir.names()
        if (
            prior_runs
            and json.loads((runs_dir / prior_runs[0]).read_text())["files"]
            != source["files"]
        ):
            raise ValueError(
                f"the build of {self.load_id} read other exports; give a new run date to add these,"
                " or take that load back to replace it"
            )
        (runs_dir / f"{len(prior_runs) + 1}.json").create_text(json.dumps(source))
        return len(prior_runs) + 1

    def _report_violations(self) -> None:
        warehouse_dir = self._warehouse.folder.uri
        reports = {
            "primary_keys": check_primary_keys(self._spark, warehouse_dir),
            "required_columns": required_column_nulls_from_journal(self._warehouse),
        }
        paths = {name: f"{warehouse_dir}/reports/violations/{name}" for name in reports}
        run_concurrently(
            self._spark, [partial(write_parquet, reports[n], paths[n]) for n in reports]
        )

    def _mark(self, step: str) -> SharedPath:
        return self._steps / f"steps/{step}.json"

    def _once(self, step: str, action: Callable[[], object]) -> None:
        marker = self._mark(step)
        if not marker.exists():
            action()
            marker.create_text(json.dumps({"run_no": self.run_no}))


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Clean all exports, load the dimensions and then the fact table, and return table statistics.

    Rows that violate a primary key or not-null constraint are still loaded, and are reported under
    ``reports/violations``. To resume after a failure, rerun with the same run date. A new run date
    starts a new delivery, which appends its orders, sales and any new merchants and dates.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    BuildRun(warehouse, data_dir, run_date).finish()

    def compute_table_stats(table: Table) -> DataFrame:
        stats = warehouse.read_by_key(table).agg(
            F.count("*").alias("row_count"),
            count_distinct(table.key).alias("distinct_keys"),
        )
        backup_rows = warehouse.read_backup(table).agg(F.count("*")).scalar()
        return add_label_columns(
            stats.withColumn("backup_rows", backup_rows), table_name=table.name
        )

    return union_shards(
        map_concurrently(spark, compute_table_stats, STAR_SCHEMA_TABLES)
    )


def resume_warehouse_build(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Simulate recovery in a new warehouse; return each table's size and the run that loaded it.

    The first run stops at the worst-case point: the fact rows are written but not yet committed to
    the journal. The second run must complete the build and the third must be a no-op.
    """
    warehouse = open_warehouse(spark, None)
    first_run = BuildRun(warehouse, data_dir, run_date)
    first_run.store_clean_layer()
    first_run.load(*DIMENSIONS)
    sales = first_run.rows(SALE_FACT)
    buckets = first_run.buckets(SALE_FACT)
    warehouse.write(
        SALE_FACT, sales, first_run.load_id, first_run.run_no, buckets=buckets
    )
    for _ in range(2):
        BuildRun(warehouse, data_dir, run_date).finish()

    def summarize_load(table: Table) -> DataFrame:
        [record] = warehouse.finished_loads(table)
        return warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            lit(record.run_no).alias("finished_in_run"),
        )

    return union_shards(map_concurrently(spark, summarize_load, STAR_SCHEMA_TABLES))
