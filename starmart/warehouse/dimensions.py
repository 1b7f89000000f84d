"""Dimension tables built from the clean layer.

Columns keep their clean-layer types here. They are cast to the declared types at load time, so
that validation can first detect values that would not fit.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from starmart.cleaning.customer import DEFAULT_JOB_LEVEL
from starmart.functions.calendar import HOLIDAYS, calendar_attributes, tag_holidays
from starmart.operators.columns import prefix_columns, union_shards
from starmart.operators.joins import full_join_in_buckets, salted_join
from starmart.operators.skew import NO_HOT_KEYS, HotKeys
from starmart.sources.exports import FILE_POSITION

CALENDAR_HORIZON = timedelta(days=1825)


def product_dimension(products: DataFrame) -> DataFrame:
    """Return one row per clean product."""
    return prefix_columns(products, "product_")


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    """Return one row per clean campaign. An id with two different names appears twice."""
    return prefix_columns(campaigns, "campaign_")


def merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Return one row per clean merchant. A country left empty by normalization becomes null."""
    return prefix_columns(merchants.replace("", None, ["country"]), "merchant_")


def staff_dimension(staff: DataFrame) -> DataFrame:
    """Return one row per clean staff member. An empty country or job level becomes null."""
    return prefix_columns(staff.replace("", None, ["country", "job_level"]), "staff_")


def user_dimension(profiles: DataFrame, cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per user id and name. Names that differ across exports yield partial rows."""
    merged = join_user_sources(
        profiles, cards, jobs.replace(DEFAULT_JOB_LEVEL, None, ["job_level"])
    )
    return prefix_columns(merged, "user_")


def join_user_sources(*sources: DataFrame) -> DataFrame:
    """Merge tables that have one row per user on id and name. Null ids never match.

    A union and aggregation is equivalent to chained full outer joins but needs only one shuffle,
    or none if the tables are bucketed identically by user id.
    """
    unioned = union_shards(
        source.withColumn("_apart", when(isnull("user_id"), index))
        for index, source in enumerate(sources)
    )
    keys = ["user_id", "name", "_apart"]
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs).drop("_apart")


def order_dimension(
    orders: DataFrame,
    transactions: DataFrame,
    delays: DataFrame,
    hot_orders: HotKeys = NO_HOT_KEYS,
    hot_delays: HotKeys = NO_HOT_KEYS,
    bucketed: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Return orders enriched with their discount flag and delay.

    A campaign record whose date or arrival estimate differs from its order's produces a separate
    row, as does each additional delay and any delay with no matching order. Tables ``bucketed``
    by order use a co-located join. If they are also ``stored``, there is no shuffle between the
    two joins either.
    """
    match_columns = ["estimated_arrival_in_days", "transaction_date"]
    order_records = orders.select("order_id", *match_columns, *FILE_POSITION)
    campaign_records = transactions.select("order_id", *match_columns, "availed")
    if bucketed and stored and not (hot_orders or hot_delays):
        with_campaigns = full_join_in_buckets(
            order_records, campaign_records, ["order_id"], match_columns
        )
    else:
        with_campaigns = salted_join(
            order_records,
            campaign_records,
            on=["order_id"],
            how="full",
            hot_left=hot_orders,
            null_safe=match_columns,
            bucketed=bucketed,
        )
    with_delays = salted_join(
        with_campaigns, delays, ["order_id"], "full", hot_orders, hot_delays
    ).select(
        "order_id",
        "estimated_arrival_in_days",
        coalesce("availed", lit(False)).alias("is_discount_availed"),
        zeroifnull("delay_in_days").alias("delay_in_days"),
    )
    return prefix_columns(with_delays, "order_")


def date_dimension(
    orders: DataFrame, run_date: date, holidays: Mapping[str, str] = HOLIDAYS
) -> DataFrame:
    """Return one row per day from the earliest order to five years after the run date."""
    bounds = orders.agg(
        F.min("transaction_date").alias("first_day"),
        lit(run_date + CALENDAR_HORIZON).alias("last_day"),
    )
    attributes = {**calendar_attributes("date_id"), **tag_holidays("date_id", holidays)}
    return prefix_columns(date_spine(bounds).withColumns(attributes), "date_")


def date_spine(bounds: DataFrame) -> DataFrame:
    """Return one ``date_id`` per day of each valid, inclusive ``first_day``-``last_day`` range."""
    valid_ranges = bounds.filter("first_day <= last_day")
    return valid_ranges.select(
        explode(sequence("first_day", "last_day")).alias("date_id")
    )


def time_dimension(
    spark: SparkSession,
    start: time = time.min,
    end: time = time.max,
    step: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return one row per interval of the day. ``time_id`` is its start in seconds from midnight."""
    start_second, end_second = (
        t.hour * 3600 + t.minute * 60 + t.second for t in (start, end)
    )
    seconds = spark.range(
        start_second, end_second + 1, int(step.total_seconds()), numPartitions=1
    )
    return seconds.selectExpr(
        "int(id) AS time_id",
        "int(id DIV 3600) AS time_hour",
        "int(id DIV 60 % 60) AS time_minute",
        "int(id % 60) AS time_second",
    )
