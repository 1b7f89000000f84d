"""Cleaning jobs for enterprise data: merchants, staff and the links that map orders to them."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from starmart.buckets import BucketSpec, repartition_by_bucket
from starmart.cleaning.job import CleaningJob, Reports
from starmart.functions.contacts import canonical_country, phone_number, street_name
from starmart.functions.dates import iso_timestamp, iso_timestamp_strict
from starmart.functions.identifiers import merchant_key, staff_key
from starmart.functions.text import first_word_case
from starmart.operators.columns import Rules, apply_rules, text_columns
from starmart.operators.dedup import (
    dedup_cascade,
    dedup_keep_first,
    duplicate_groups,
    duplicate_report,
)
from starmart.operators.profiling import null_counts
from starmart.sinks.html import export_html, read_exported_html
from starmart.sources.exports import (
    EXPORT_SCHEMAS,
    MERCHANT_COLUMNS,
    STAFF_COLUMNS,
    read_export,
)
from starmart.storage import new_run_folder

LINK_RULES: Rules = {"merchant_id": merchant_key, "staff_id": staff_key}
_DIRECTORY_RULES: Rules = {
    "street": street_name,
    "country": canonical_country,
    "contact_number": phone_number,
    "creation_date": iso_timestamp,
}
MERCHANT_RULES: Rules = {"merchant_id": merchant_key, **_DIRECTORY_RULES}
STAFF_RULES: Rules = {
    "staff_id": staff_key,
    "job_level": first_word_case,
    **_DIRECTORY_RULES,
}


def tidy_order_links(raw: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Normalise the merchant and staff ids of order links to short form, keeping duplicates."""
    return repartition_by_bucket(apply_rules(raw, LINK_RULES), buckets)


def tidy_merchants(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate merchants by raw id, then raw name, keeping the first row, and standardise."""
    return _clean_directory(raw, "merchant_id", MERCHANT_RULES, strict)


def tidy_staff(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate staff by raw id, then raw name, keeping the first row, and standardise."""
    return _clean_directory(raw, "staff_id", STAFF_RULES, strict)


def _clean_directory(raw: DataFrame, key: str, rules: Rules, strict: bool) -> DataFrame:
    if strict:
        rules = {**rules, "creation_date": iso_timestamp_strict}
    return apply_rules(dedup_cascade(raw, [key, "name"]), rules)


def find_duplicate_entries(raw: DataFrame, key: str) -> dict[str, DataFrame]:
    """Return the duplicate rows at each merchant or staff deduplication step, keyed by column."""
    return {
        key: duplicate_report(raw, [key]),
        "name": duplicate_report(dedup_keep_first(raw, [key]), ["name"]),
    }


def columns_with_nulls(raw: DataFrame) -> DataFrame:
    """Return the non-zero null counts by column, per source file if ``file_no`` is present."""
    group_cols = [name for name in raw.columns if name == "file_no"]
    return null_counts(raw.drop("row_no"), group_cols).filter("null_count > 0")


def _directory_reports(key: str, clean: DataFrame, raw: DataFrame) -> Reports:
    duplicates = {
        f"repeated_{column}s": df
        for column, df in find_duplicate_entries(raw, key).items()
    }
    return {**duplicates, "null_counts": columns_with_nulls(raw)}


def _link_reports(clean: DataFrame, raw: DataFrame) -> Reports:
    return {
        "repeated_links": duplicate_groups(raw, raw.columns),
        "null_counts": columns_with_nulls(raw),
    }


def _export_html_by_creation_date(title: str, rows: DataFrame, path: str) -> None:
    # Names are unique after deduplication, so ties on creation date can be split across pages.
    export_html(rows, path, [asc_nulls_last("creation_date"), "name"], title)


ORDER_LINKS = CleaningJob(
    table="order_links",
    department="enterprise",
    inputs=("order_links",),
    schema=EXPORT_SCHEMAS["order_links"],
    tidy=tidy_order_links,
    by_order=True,
    hand_over=None,
    reports=_link_reports,
)

MERCHANTS = CleaningJob(
    table="merchants",
    department="enterprise",
    inputs=("merchant_data",),
    schema=text_columns(*MERCHANT_COLUMNS),
    tidy=tidy_merchants,
    hand_over=partial(_export_html_by_creation_date, "Merchants"),
    reports=partial(_directory_reports, "merchant_id"),
)

STAFF = CleaningJob(
    table="staff",
    department="enterprise",
    inputs=("staff_data",),
    schema=text_columns(*STAFF_COLUMNS),
    tidy=tidy_staff,
    hand_over=partial(_export_html_by_creation_date, "Staff"),
    reports=partial(_directory_reports, "staff_id"),
)


def clean_order_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order links as Parquet and report duplicates and nulls per source file."""
    return ORDER_LINKS.run(spark, data_dir, output_dir)


def clean_merchants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the merchants as HTML, oldest first, and report duplicates and nulls.

    In ``strict`` mode an unparseable creation date fails the job instead of becoming null.
    """
    job = replace(MERCHANTS, tidy=partial(tidy_merchants, strict=strict))
    return job.run(spark, data_dir, output_dir)


def clean_staff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the staff records as HTML, oldest first, and report duplicates and nulls.

    In ``strict`` mode an unparseable creation date fails the job instead of becoming null.
    """
    job = replace(STAFF, tidy=partial(tidy_staff, strict=strict))
    return job.run(spark, data_dir, output_dir)


def export_staff_html(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staff directory as HTML pages and read the rows back in page order."""
    staff_df = tidy_staff(read_export(spark, data_dir, "staff_data"))
    path = f"{output_dir or new_run_folder(spark, 'export')}/staff_pages"
    export_html(
        staff_df,
        path,
        [asc_nulls_last("creation_date"), "row_no"],
        "Staff",
        STAFF_COLUMNS,
    )
    return read_exported_html(spark, path, STAFF_COLUMNS)
