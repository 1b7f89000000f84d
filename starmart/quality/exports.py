"""Profile the raw exports for duplicates, nulls, date formats and country names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size, struct

from starmart.cleaning.customer import with_user_key
from starmart.cleaning.enterprise import columns_with_nulls, find_duplicate_entries
from starmart.cleaning.layer import CleanLayer
from starmart.cleaning.marketing import (
    CAMPAIGN_TRANSACTIONS,
    dedup_campaigns_by_name,
    null_counts_if_any,
)
from starmart.functions.contacts import canonical_country
from starmart.functions.dates import coerce_date, date_form
from starmart.operators.columns import add_label_columns, union_shards
from starmart.operators.date_guessing import guess_dates
from starmart.operators.dedup import dedup_metrics, duplicate_groups, duplicate_report
from starmart.session import ensure_parallelism
from starmart.sources.exports import read_export, read_exports, stored_table
from starmart.warehouse.star import DEFAULT_RUN_DATE

DIRECTORY_KEYS = {"merchant_data": "merchant_id", "staff_data": "staff_id"}
MARKETING_KEYS = {"campaign_data": "campaign_name", "campaign_transactions": "order_id"}

DATE_COLUMNS = {
    "order_data": ["transaction_date"],
    "campaign_transactions": ["transaction_date"],
    "merchant_data": ["creation_date"],
    "staff_data": ["creation_date"],
    "user_data": ["creation_date", "birthdate"],
}


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every merchant, staff, campaign and campaign transaction row with a duplicate key."""
    raw = read_exports(spark, data_dir, [*DIRECTORY_KEYS, *MARKETING_KEYS])
    reports = {
        name: find_duplicate_entries(raw[name], key)
        for name, key in DIRECTORY_KEYS.items()
    }
    for name, key in MARKETING_KEYS.items():
        reports[name] = {key: duplicate_report(raw[name], [key])}
    return union_shards(
        add_label_columns(
            df.select("row_no", col(key).alias("key_value"), "group_size", "is_first"),
            table_name=name,
            key_column=key,
        )
        for name, duplicates_by_key in reports.items()
        for key, df in duplicates_by_key.items()
    )


def duplicate_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report links duplicated within a file. Duplicates fan out their order's fact rows."""
    links = read_export(spark, data_dir, "order_links")
    return duplicate_groups(links, links.columns)


def user_dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows sharing a user id and rows removed by deduplication, per customer export."""
    users = with_user_key(read_export(spark, data_dir, "user_exports"))
    return dedup_metrics(users, ["user_id"], by=["export_name"])


def user_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose name differs across customer exports, causing multiple dimension rows."""
    sources = {
        "profile_name": "user_profiles",
        "card_name": "user_cards",
        "job_name": "user_jobs",
    }
    tables = CleanLayer(spark, data_dir).tables(*sources.values())
    names = union_shards(
        df.select("user_id", "name", col("name").alias(source))
        for source, df in zip(sources, tables, strict=True)
    )
    name_count = size(collect_set(struct("name"))).alias("dimension_rows")
    users = names.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in sources), name_count
    )
    return users.filter("user_id IS NOT NULL AND dimension_rows > 1")


def null_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the null counts reported by the enterprise and marketing jobs into one table."""
    enterprise_exports = ["order_links", *DIRECTORY_KEYS]
    raw = read_exports(spark, data_dir, [*enterprise_exports, *MARKETING_KEYS])
    reports = {name: columns_with_nulls(raw[name]) for name in enterprise_exports}
    reports["campaign_data"] = null_counts_if_any(
        dedup_campaigns_by_name(raw["campaign_data"])
    )
    reports["campaign_transactions"] = null_counts_if_any(
        CAMPAIGN_TRANSACTIONS.rows(raw)
    )
    return union_shards(
        add_label_columns(df, table_name=name) for name, df in reports.items()
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the earliest and latest date for each date column and format."""
    raw = read_exports(spark, data_dir, DATE_COLUMNS)
    raw_dates = union_shards(
        add_label_columns(
            raw[name].unpivot([], columns, "column_name", "text"),
            table_name=stored_table(name),
        )
        for name, columns in DATE_COLUMNS.items()
    )
    return (
        raw_dates.withColumns(
            {"date_form": date_form("text"), "day": coerce_date("text")}
        )
        .groupBy("table_name", "column_name", "date_form")
        .agg(
            count("*").alias("row_count"),
            F.min("day").alias("earliest_day"),
            F.max("day").alias("latest_day"),
        )
    )


def guess_free_form_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Parse all sign-up and birth dates, including formats that cleaning marks as invalid.

    Returns one row per profile row and date column, with the raw text and the inferred date.
    """
    profiles = with_user_key(
        ensure_parallelism(read_export(spark, data_dir, "user_data"))
    )
    raw_dates = profiles.unpivot(
        ["row_no", "user_id"], DATE_COLUMNS["user_data"], "column_name", "raw_text"
    )
    return guess_dates(
        raw_dates, "raw_text", source="column_name", latest_year=run_date.year
    )


def standardize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw merchant or staff country with its canonical name and row count."""
    exports = read_exports(spark, data_dir, DIRECTORY_KEYS).values()
    countries = union_shards(df.selectExpr("country AS raw_country") for df in exports)
    counts = (
        countries.dropna().groupBy("raw_country").agg(count("*").alias("row_count"))
    )
    clean_country = canonical_country("raw_country").alias("clean_country")
    return counts.select("raw_country", clean_country, "row_count")
