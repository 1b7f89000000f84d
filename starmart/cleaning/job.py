"""Shared cleaning job workflow: read raw exports, clean them, and write outputs and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.buckets import BucketSpec, write_buckets
from starmart.operators.columns import Schema, as_ddl
from starmart.session import run_concurrently
from starmart.sinks.files import write_csv, write_parquet
from starmart.sinks.publication import Publication
from starmart.sources.exports import MissingInputError, read_exports
from starmart.storage import SharedPath, new_run_folder

log = logging.getLogger(__name__)

Reports = Mapping[str, DataFrame]

TABLES_FOLDER = "clean"


@dataclass(frozen=True)
class CleaningJob:
    """Definition of a job that builds one clean table.

    Under its output directory a job writes ``clean/<table>`` (typed Parquet, for the loaders),
    ``files/<table>`` (the department's own format) and ``reports/<table>/<report>``.

    Attributes:
        inputs: Names of the raw exports to read.
        tidy: Transform that takes those exports in order and returns the cleaned DataFrame.
        hand_over: Writes the cleaned DataFrame to a path in the department's format; None if
            only the Parquet table is needed.
        reports: Takes the cleaned DataFrame followed by the exports, and returns data quality
            reports by name.
        by_order: Whether the table is keyed by order id and ``tidy`` accepts ``buckets`` on it.
        by_user: Whether the table is keyed by user id and ``tidy`` accepts ``buckets`` on it.
    """

    table: str
    department: str
    inputs: tuple[str, ...]
    schema: Schema
    tidy: Callable[..., DataFrame]
    hand_over: Callable[[DataFrame, str], None] | None = write_csv
    reports: Callable[..., Reports] | None = None
    by_order: bool = False
    by_user: bool = False

    @property
    def name(self) -> str:
        return f"clean_{self.table}"

    def rows(
        self, exports: Mapping[str, DataFrame], buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Return the cleaned DataFrame without materialising it."""
        transform = partial(self.tidy, buckets=buckets) if buckets else self.tidy
        return transform(*(exports[name] for name in self.inputs)).select(*self.schema)

    def store(
        self,
        exports: Mapping[str, DataFrame],
        staging_dir: str,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Write only the clean table and return it. ``staging_dir`` must have no readers yet."""
        clean_df = write_buckets(
            self.rows(exports, buckets), self.table_path(staging_dir), buckets
        )
        log.info("%s stored its table under %s", self.name, staging_dir)
        return clean_df

    def publish(self, exports: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
        """Atomically replace the table, the department's files and the reports."""
        raw_dfs = [exports[name] for name in self.inputs]
        spark = raw_dfs[0].sparkSession
        with Publication(spark, output_dir, self.table).draft() as staging_dir:
            clean_df = self.store(exports, staging_dir)
            reports = self.reports(clean_df, *raw_dfs) if self.reports else {}
            write_tasks = [
                partial(
                    write_parquet, report, f"{staging_dir}/reports/{self.table}/{name}"
                )
                for name, report in reports.items()
            ]
            if self.hand_over:
                write_tasks.append(
                    partial(
                        self.hand_over, clean_df, f"{staging_dir}/files/{self.table}"
                    )
                )
            run_concurrently(spark, write_tasks)
        return spark.read.schema(clean_df.schema).parquet(self.table_path(output_dir))

    def run(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> DataFrame:
        """Run the job end to end on the exports in ``data_dir`` and return the published table."""
        exports = read_exports(spark, data_dir, self.inputs)
        return self.publish(exports, output_dir or new_run_folder(spark, self.name))

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table written by an earlier run, treating incomplete output as missing."""
        Publication(spark, base_dir, self.table).complete()
        path = self.table_path(base_dir)
        if not SharedPath(spark, path).is_complete():
            raise MissingInputError(
                f"clean table {self.table} is missing; run {self.name}: {path}"
            )
        return spark.read.schema(as_ddl(self.schema)).parquet(path)

    def table_path(self, base_dir: str) -> str:
        return f"{base_dir}/{TABLES_FOLDER}/{self.table}"
