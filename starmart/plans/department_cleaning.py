"""Run the departments' cleaning jobs and write the clean layer."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmart.cleaning.job import CleaningJob
from starmart.cleaning.layer import CLEAN_LAYER, DEPARTMENTS
from starmart.operators.columns import add_label_columns, union_shards
from starmart.session import map_concurrently
from starmart.sinks.files import write_parquet
from starmart.sources.exports import read_exports
from starmart.storage import new_run_folder


def run_department_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    departments: Collection[str] = DEPARTMENTS,
) -> DataFrame:
    """Run the given departments' jobs and return the row counts written to ``run_log``.

    All inputs are validated before anything is written. A failed job commits no rows and fails
    the run, in which case no run log is written.
    """
    unknown = sorted(set(departments) - set(DEPARTMENTS))
    if unknown or not departments:
        raise ValueError(
            f"choose departments among {', '.join(DEPARTMENTS)}; got {unknown}"
        )
    jobs = [job for job in CLEAN_LAYER.values() if job.department in departments]
    exports = read_exports(
        spark, data_dir, (name for job in jobs for name in job.inputs)
    )
    clean_dir = output_dir or new_run_folder(spark, "clean_layer")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"

    def run_job(job: CleaningJob) -> DataFrame:
        output_df = job.publish(exports, clean_dir)
        rows_in = exports[job.inputs[0]].agg(count("*").alias("rows_in"))
        counts = rows_in.withColumn("rows_out", output_df.agg(count("*")).scalar())
        return add_label_columns(counts, job_name=job.name, department=job.department)

    run_log = union_shards(map_concurrently(spark, run_job, jobs))
    return write_parquet(run_log, f"{clean_dir}/run_log/run_id={run_id}")
