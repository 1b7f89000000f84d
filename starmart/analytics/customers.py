"""Customer analytics: segmentation, RFM scores, cohort retention and orders by time of day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    hour,
    map_from_entries,
    minute,
    struct,
    unix_date,
)

from starmart.analytics.revenue import MONEY_TYPE, money_sum, get_sales_with_revenue
from starmart.cleaning.layer import CleanLayer
from starmart.cleaning.operations import filter_valid_orders
from starmart.functions.calendar import month_start, months_apart
from starmart.functions.dates import TIMESTAMP_FORMATS, parse_timestamp
from starmart.functions.identifiers import order_user_id
from starmart.operators.ordering import cumulative_counts, percentile
from starmart.sources.exports import read_export
from starmart.storage import materialize
from starmart.warehouse.dimensions import time_dimension
from starmart.warehouse.star import StarSchemaSource

UNKNOWN_SEGMENT = "Unknown"
QUINTILE_BOUNDARIES = (20, 40, 60, 80)


def user_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of buyers, units and revenue by user tier, country and product type.

    Each user has one tier and one country, so buyer counts are additive across those dimensions.
    Only product type is rolled up per user, which avoids a distinct count in the cube.
    """
    star = StarSchemaSource(spark, data_dir)
    sales = get_sales_with_revenue(star)
    profiles = star.clean.table("user_profiles")
    segment_cols = ["user_type", "user_country"]
    user_totals = sales.groupingSets(
        [["user_id", "product_type"], ["user_id"]], "user_id", "product_type"
    ).agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    segments = profiles.select(
        "user_id", "user_type", col("country").alias("user_country")
    )
    enriched = user_totals.join(segments, "user_id", "left").fillna(
        UNKNOWN_SEGMENT, segment_cols
    )
    grouping_sets = [
        [*cols, "product_type"]
        for cols in (segment_cols, segment_cols[:1], segment_cols[1:], [])
    ]
    return enriched.groupingSets(grouping_sets, *segment_cols, "product_type").agg(
        count("*").alias("buyer_count"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    The score is 1 plus the number of exact quintile boundaries the value exceeds, so ties get the
    same score.
    """
    sales = get_sales_with_revenue(StarSchemaSource(spark, data_dir))
    buyers = materialize(
        sales.filter("date_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            unix_date(F.max("date_id")).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
    measures = {
        "recency_score": "last_day",
        "frequency_score": "order_count",
        "monetary_score": "revenue",
    }
    measure_cols = [
        col(name).cast(MONEY_TYPE).alias(name) for name in measures.values()
    ]
    quintiles = (
        cumulative_counts(
            buyers.unpivot([], measure_cols, "measure", "value"), "measure", "value"
        )
        .groupBy("measure")
        .agg(
            array(
                *(percentile("value", percent) for percent in QUINTILE_BOUNDARIES)
            ).alias("at")
        )
    )
    boundaries = quintiles.agg(
        map_from_entries(collect_list(struct("measure", "at")))
    ).scalar()
    latest_day = buyers.agg(F.max("last_day")).scalar()
    return buyers.withColumns(
        {"borders": boundaries, "latest_day": latest_day}
    ).selectExpr(
        "user_id",
        "latest_day - last_day AS recency_days",
        "order_count",
        "revenue",
        *(
            f"1 + size(filter(borders['{name}'], border -> {name} > border)) AS {score}"
            for score, name in measures.items()
        ),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first order month."""
    orders = CleanLayer(spark, data_dir).table("orders")
    # The set holds one entry per month, so it stays small even for users with many orders.
    months = collect_set(month_start("transaction_date"))
    users = orders.groupBy("user_id").agg(months.alias("months"))
    activity = users.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    active_counts = activity.groupBy(
        "cohort_month", months_apart("cohort_month", "month").alias("months_since")
    ).agg(count("*").alias("active_users"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohorts = active_counts.withColumn(
        "cohort_users", first("active_users").over(cohort_window)
    )
    return cohorts.withColumn("retention", expr("active_users / cohort_users"))


def orders_by_time_of_day(
    spark: SparkSession, data_dir: str, minutes: int = 1
) -> DataFrame:
    """Count orders and buyers per time-of-day interval, excluding orders with no time component.

    Reads the raw exports because cleaning truncates timestamps to dates.
    """
    step = timedelta(minutes=minutes)
    orders = filter_valid_orders(read_export(spark, data_dir, "order_data"))
    parsed = orders.withColumn(
        "placed_at", parse_timestamp("transaction_date", TIMESTAMP_FORMATS)
    )
    minute_of_day = hour("placed_at") * 60 + minute("placed_at")
    counts = (
        parsed.filter("placed_at IS NOT NULL")
        .groupBy(((minute_of_day - minute_of_day % minutes) * 60).alias("time_id"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct(order_user_id("user_id")).alias("buyer_count"),
        )
    )
    return time_dimension(spark, step=step).join(counts, "time_id", "left").fillna(0)
