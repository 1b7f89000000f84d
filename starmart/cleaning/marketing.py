"""Cleaning jobs for marketing data: campaigns and campaign transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct

from starmart.buckets import BucketSpec, repartition_by_bucket
from starmart.cleaning.job import CleaningJob, Reports
from starmart.functions.dates import coerce_date
from starmart.functions.identifiers import campaign_key
from starmart.functions.numbers import parse_days_digits, parse_percent, to_flag
from starmart.functions.text import remove_quotes, sentence_case
from starmart.operators.columns import Rules, apply_rules, text_columns
from starmart.operators.dedup import dedup_keep_first, duplicate_report
from starmart.operators.profiling import null_counts

CAMPAIGN_RULES: Rules = {
    "campaign_id": campaign_key,
    "campaign_name": sentence_case,
    "campaign_description": remove_quotes,
    "discount": parse_percent,
}
TRANSACTION_RULES: Rules = {
    "transaction_date": coerce_date,
    "campaign_id": campaign_key,
    "estimated_arrival": parse_days_digits,
    "availed": to_flag,
}


def tidy_campaigns(raw: DataFrame) -> DataFrame:
    """Keep the first campaign per raw name and standardise it, parsing the discount to a fraction."""
    return apply_rules(dedup_campaigns_by_name(raw), CAMPAIGN_RULES)


def tidy_campaign_transactions(
    raw: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Keep the first record per order and parse its values. A null ``availed`` defaults to true."""
    typed_df = apply_rules(
        dedup_keep_first(repartition_by_bucket(raw, buckets), ["order_id"]),
        TRANSACTION_RULES,
    )
    return typed_df.withColumnRenamed("estimated_arrival", "estimated_arrival_in_days")


def dedup_campaigns_by_name(raw: DataFrame) -> DataFrame:
    """Deduplicate raw campaigns by name, keeping the first row."""
    return dedup_keep_first(raw, ["campaign_name"]).drop("row_no")


def null_counts_if_any(df: DataFrame) -> DataFrame:
    """Return null counts for all columns, or an empty DataFrame if there are no nulls."""
    summary_df = null_counts(df).agg(
        F.max("null_count").alias("most"), collect_list(struct("*")).alias("counts")
    )
    return summary_df.filter("most > 0").select(inline("counts"))


def _campaign_reports(clean: DataFrame, raw: DataFrame) -> Reports:
    return {
        "repeated_names": duplicate_report(raw, ["campaign_name"]),
        "null_counts": null_counts_if_any(dedup_campaigns_by_name(raw)),
    }


def _transaction_reports(clean: DataFrame, raw: DataFrame) -> Reports:
    return {
        "repeated_order_ids": duplicate_report(raw, ["order_id"]),
        "null_counts": null_counts_if_any(clean),
    }


CAMPAIGNS = CleaningJob(
    table="campaigns",
    department="marketing",
    inputs=("campaign_data",),
    schema={
        **text_columns("campaign_id", "campaign_name", "campaign_description"),
        "discount": "double",
    },
    tidy=tidy_campaigns,
    reports=_campaign_reports,
)

CAMPAIGN_TRANSACTIONS = CleaningJob(
    table="campaign_transactions",
    department="marketing",
    inputs=("campaign_transactions",),
    schema={
        "order_id": "string",
        "transaction_date": "date",
        "campaign_id": "string",
        "estimated_arrival_in_days": "int",
        "availed": "boolean",
    },
    tidy=tidy_campaign_transactions,
    by_order=True,
    reports=_transaction_reports,
)


def clean_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one campaign per name as CSV and report duplicate names and nulls."""
    return CAMPAIGNS.run(spark, data_dir, output_dir)


def clean_campaign_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one campaign record per order as CSV and report duplicate order ids and nulls."""
    return CAMPAIGN_TRANSACTIONS.run(spark, data_dir, output_dir)
