"""A warehouse on shared storage: catalog tables, their CSV backups and a journal of loads."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.buckets import (
    BucketSpec,
    quoted,
    read_buckets,
    read_bucket_spec,
    write_buckets,
)
from starmart.journal import Journal, LoadRecord, validate_name
from starmart.operators.columns import as_ddl, conform_to_schema
from starmart.operators.joins import lookup_join
from starmart.session import run_concurrently
from starmart.sinks.files import read_written_csv, write_csv
from starmart.storage import SharedPath
from starmart.warehouse.tables import ALL_TABLES, Table

log = logging.getLogger(__name__)


class Warehouse:
    """Manages the tables under ``<folder>/star``, along with their ``backups`` and the `Journal`.

    Each load writes its own partition and is audited and backed up before being committed to the
    journal. Stored rows are never overwritten, so a failed load leaves its table unchanged,
    retries create no duplicates, and a committed load can be rolled back.

    The catalog tables are external: `ensure_table` registers them in any session's catalog.
    """

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.journal = Journal(self.folder)
        digest = hashlib.sha256(self.folder.uri.encode()).hexdigest()
        self.namespace = validate_name(namespace or f"starmart_{digest[:16]}")

    def read(self, table: Table) -> DataFrame:
        """Read the rows of a table's current loads."""
        if any(load.mode == "correct" for load in self.journal.current(table.name)):
            return self.read_by_key(table)
        schema = as_ddl(table.schema)
        return self._replay(
            table, "star", lambda paths: self.spark.read.schema(schema).parquet(*paths)
        )

    def read_by_key(self, table: Table) -> DataFrame:
        """Like `read`, but use the table's `buckets` to join or group by key without a shuffle."""
        read_fn = partial(read_buckets, self.spark, schema=table.schema)
        return self._replay(table, "star", read_fn, bucketed=bool(self.buckets(table)))

    def buckets(self, table: Table) -> BucketSpec | None:
        """Return the bucket spec of a table's current loads, if they share one."""
        loads = self.journal.current(table.name)
        paths = [self._load_path("star", table, load.load_id) for load in loads]
        return read_bucket_spec(self.spark, paths)

    def read_backup(self, table: Table) -> DataFrame:
        """Read a table's current rows from the CSV backups alone, using its declared schema."""
        return self._replay(
            table,
            "backups",
            lambda paths: read_written_csv(self.spark, paths, table.schema),
        )

    def load(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None = None,
        run_no: int = 1,
        mode: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Write and commit a load, unless ``load_id`` has already been committed.

        Args:
            mode: See `LoadRecord`. Defaults to append or replace, as the table declares.
            buckets: The bucket spec of the input rows, preserved on write.
        """
        load_id = load_id or uuid.uuid4().hex
        if not self.is_loaded(table, load_id):
            self.mark_finished(
                table, self.write(table, df, load_id, run_no, mode, buckets)
            )

    def write(
        self,
        table: Table,
        df: DataFrame,
        load_id: str,
        run_no: int = 1,
        mode: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> LoadRecord:
        """Write, audit and back up the rows (the first phase of `load`)."""
        path, backup_path = (
            self._load_path(subdir, table, load_id) for subdir in ("star", "backups")
        )
        written_df = write_buckets(conform_to_schema(df, table.schema), path, buckets)
        # Observing the write would avoid this extra scan, but in Spark 4.1 a session that has used
        # an Observation can no longer apply newly fitted MLlib models.
        null_count_exprs = (
            f"count_if(`{name}` IS NULL) AS `{name}`" for name in table.schema
        )
        write_backup = partial(write_csv, written_df, backup_path, compression="gzip")
        audit_df = written_df.selectExpr("count(*) AS _rows", *null_count_exprs)
        counts = run_concurrently(self.spark, [audit_df.first, write_backup])[
            0
        ].asDict()
        mode = mode or ("append" if table.appended else "replace")
        record = LoadRecord(
            table.name, load_id, run_no, counts.pop("_rows"), counts, mode
        )
        log.info("loading %s", record)
        return record

    def mark_finished(self, table: Table, record: LoadRecord) -> None:
        """Commit the load to the journal and update the catalog (the second phase of `load`)."""
        self.journal.enter(record)
        self.ensure_table(table)

    def roll_back(self, load_id: str) -> None:
        """Roll back a load in every table, removing appended rows and restoring replaced ones.

        Later loads may depend on it, so they must be rolled back first. The call is idempotent;
        retry it to complete an interrupted rollback.
        """
        affected_tables = [
            table for table in ALL_TABLES if self.journal.has_entry(table.name, load_id)
        ]
        if (
            not affected_tables
            and not (self.journal.folder / f"builds/{load_id}").exists()
        ):
            raise ValueError(f"the warehouse has no load {load_id}")
        if not self.journal.is_taken_back(load_id):
            later_ids = {
                self.finished_loads(table)[-1].load_id for table in affected_tables
            } - {load_id}
            if later_ids:
                raise ValueError(
                    f"first take back the later loads {', '.join(sorted(later_ids))}"
                )
            self.journal.take_back(load_id)
        for table in affected_tables:
            self.ensure_table(table)

    def has_loads(self, table: Table) -> bool:
        return bool(self.finished_loads(table))

    def is_loaded(self, table: Table, load_id: str) -> bool:
        if self.journal.is_taken_back(load_id):
            raise ValueError(f"load {load_id} was taken back; use a new id")
        return self.journal.has_entry(table.name, load_id)

    def finished_loads(self, table: Table) -> list[LoadRecord]:
        return self.journal.finished(table.name)

    def ensure_table(self, table: Table) -> str:
        """Create the namespace and table if missing, refresh them, and return the qualified name.

        Each load is a partition of ``<table>_loads``. The table name itself is a view of the
        current rows, so that loads and rollbacks are also atomic for SQL readers.
        """
        view_name, loads_table = (
            f"`{self.namespace}`.`{table.name}{suffix}`" for suffix in ("", "_loads")
        )
        if not self.spark.catalog.tableExists(loads_table):
            star_uri = f"{self.folder.uri}/star"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {quoted(star_uri)}"
            )
            (self.folder / f"star/{table.name}").create_folder()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {loads_table} ({as_ddl(table.schema)}) USING parquet"
                f" PARTITIONED BY (load_id string) LOCATION {quoted(f'{star_uri}/{table.name}')}"
            )
        current_loads = self.journal.current(table.name)
        if current_loads:
            partitions = " ".join(
                f"PARTITION (load_id = '{load.load_id}')" for load in current_loads
            )
            self.spark.sql(f"ALTER TABLE {loads_table} ADD IF NOT EXISTS {partitions}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {_build_current_rows_sql(table, loads_table, current_loads)}"
        )
        return view_name

    def _replay(
        self,
        table: Table,
        subdir: str,
        read_fn: Callable[[list[str]], DataFrame],
        bucketed: bool = False,
    ) -> DataFrame:
        def read_loads(load_ids: Sequence[str]) -> DataFrame:
            paths = [self._load_path(subdir, table, load_id) for load_id in load_ids]
            return read_fn(paths).select(*table.schema)

        base_group, *correction_groups = _split_loads_at_corrections(
            self.journal.current(table.name)
        )
        df = base_df = read_loads(base_group)
        for group in correction_groups:
            corrected_keys = read_loads(group[:1]).select(table.key).distinct()
            unchanged_df = lookup_join(
                df, corrected_keys, [table.key], "left_anti", base_df, bucketed
            )
            df = unchanged_df.unionByName(read_loads(group))
        return df

    def _load_path(self, subdir: str, table: Table, load_id: str) -> str:
        return (
            f"{self.folder.uri}/{subdir}/{table.name}/load_id={validate_name(load_id)}"
        )


def _split_loads_at_corrections(loads: Sequence[LoadRecord]) -> list[list[str]]:
    """Split load ids into groups, starting a new group at each correction load."""
    groups: list[list[str]] = [[]]
    for load in loads:
        if load.mode == "correct":
            groups.append([])
        groups[-1].append(load.load_id)
    return groups


def _build_current_rows_sql(
    table: Table, loads_table: str, loads: Sequence[LoadRecord]
) -> str:
    def build_select(load_ids: Sequence[str]) -> str:
        quoted_ids = ", ".join(map(quoted, load_ids)) or "NULL"
        return f"SELECT {', '.join(table.schema)} FROM {loads_table} WHERE load_id IN ({quoted_ids})"

    base_group, *correction_groups = _split_loads_at_corrections(loads)
    query = build_select(base_group)
    for group in correction_groups:
        unchanged_sql = f"({query}) AS old ANTI JOIN ({build_select(group[:1])}) AS new USING ({table.key})"
        query = f"SELECT {', '.join(table.schema)} FROM {unchanged_sql} UNION ALL {build_select(group)}"
    return query
