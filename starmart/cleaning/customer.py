"""Cleaning jobs for the customer department's user profiles, cards and job records.

Each export is deduplicated by user, keeping the first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from starmart.buckets import BucketSpec, repartition_by_bucket
from starmart.cleaning.job import CleaningJob, Reports
from starmart.functions.contacts import person_name
from starmart.functions.dates import iso_timestamp_lenient
from starmart.functions.identifiers import customer_user_id, hash_card
from starmart.functions.text import title_case
from starmart.operators.columns import Rules, apply_rules, text_columns
from starmart.operators.dedup import dedup_keep_first, dedup_metrics
from starmart.sources.exports import USER_EXPORTS

DEFAULT_JOB_LEVEL = "N/A"

PROFILE_RULES: Rules = {
    "name": person_name,
    "creation_date": iso_timestamp_lenient,
    "birthdate": iso_timestamp_lenient,
    "street": title_case,
    "country": upper,
}
CARD_RULES: Rules = {"name": person_name, "issuing_bank": upper}
JOB_RULES: Rules = {"name": person_name}


def with_user_key(raw: DataFrame) -> DataFrame:
    """Standardise ``user_id`` in a customer export, keeping all rows."""
    return raw.withColumn("user_id", customer_user_id("user_id"))


def tidy_user_profiles(raw: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Deduplicate profiles by user, convert dates to ISO format and standardise addresses."""
    return apply_rules(_dedup_by_user(raw, buckets), PROFILE_RULES)


def tidy_user_cards(raw: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Deduplicate cards by user, hashing numbers first to keep plaintext out of shuffle files."""
    hashed = raw.withColumn("credit_card_number", hash_card("credit_card_number"))
    return apply_rules(_dedup_by_user(hashed, buckets), CARD_RULES)


def tidy_user_jobs(raw: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Deduplicate job records by user and fill null job levels with ``N/A``."""
    return apply_rules(_dedup_by_user(raw, buckets), JOB_RULES).fillna(
        {"job_level": DEFAULT_JOB_LEVEL}
    )


def _dedup_by_user(raw: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    return dedup_keep_first(
        repartition_by_bucket(with_user_key(raw), buckets), ["user_id"]
    )


def _duplicate_counts(clean: DataFrame, raw: DataFrame) -> Reports:
    return {"duplicate_counts": dedup_metrics(with_user_key(raw), ["user_id"])}


USER_PROFILES = CleaningJob(
    table="user_profiles",
    department="customer",
    inputs=("user_data",),
    schema=text_columns(*USER_EXPORTS["user_data"]),
    tidy=tidy_user_profiles,
    reports=_duplicate_counts,
    by_user=True,
)

USER_CARDS = CleaningJob(
    table="user_cards",
    department="customer",
    inputs=("user_credit_card",),
    schema=text_columns(*USER_EXPORTS["user_credit_card"]),
    tidy=tidy_user_cards,
    reports=_duplicate_counts,
    by_user=True,
)

USER_JOBS = CleaningJob(
    table="user_jobs",
    department="customer",
    inputs=("user_job",),
    schema=text_columns(*USER_EXPORTS["user_job"]),
    tidy=tidy_user_jobs,
    reports=_duplicate_counts,
    by_user=True,
)


def clean_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's first profile as CSV and report duplicate counts."""
    return USER_PROFILES.run(spark, data_dir, output_dir)


def clean_user_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's first card as CSV with its number hashed, and report duplicate counts."""
    return USER_CARDS.run(spark, data_dir, output_dir)


def clean_user_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's first job record as CSV and report duplicate counts."""
    return USER_JOBS.run(spark, data_dir, output_dir)
