"""Forecast daily unit sales per product type."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    explode,
    expr,
    least,
    lit,
    log,
    nullifzero,
    percentile,
    sequence,
    try_divide,
    zeroifnull,
)

from starmart.analytics.revenue import get_sales_with_revenue
from starmart.storage import materialize
from starmart.warehouse.dimensions import date_spine
from starmart.warehouse.star import StarSchemaSource

DEFAULT_LAST_KNOWN_DAY = date(2023, 12, 3)

# Weights decay exponentially: slowly for weekly and yearly seasonality, quickly for the level.
SEASONALITY_HALF_LIFE_DAYS = 730
LEVEL_HALF_LIFE_DAYS = 60

# The trend saturates this far back, so a sale dated centuries ago cannot overflow the baseline.
TREND_YEARS = 10

# Fraction of the 95th-percentile daily total added to each day to avoid log(0) on zero-sales days.
LOW_DEMAND_DAY_SHARE = 0.05


def forecast_daily_demand(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = DEFAULT_LAST_KNOWN_DAY,
    horizon_days: int = 28,
    max_day_factor: float = math.inf,
) -> DataFrame:
    """Return forecast and actual units per product type for the days after ``cutoff_date``.

    Sales are too sparse to estimate seasonality per type, so one regression fits trend, weekday
    and month effects to total sales. Fitting the log of the total stops any single day from making
    it diverge. This baseline is then scaled to each type's recent sales.

    Outliers are not capped by default. To limit the influence of one, such as a bulk order, set
    ``max_day_factor`` to cap daily totals at that multiple of the 95th percentile.
    """
    sales = get_sales_with_revenue(StarSchemaSource(spark, data_dir))
    daily_sales = materialize(
        sales.filter("date_id IS NOT NULL")
        .groupBy("product_type", "date_id")
        .agg(F.sum("quantity").alias("actual_units"))
    )
    train_df = daily_sales.filter(col("date_id") <= cutoff_date)
    end_date = cutoff_date + timedelta(days=horizon_days)
    baseline = materialize(
        _fit_baseline_demand(train_df, cutoff_date, end_date, max_day_factor)
    )

    decay = F.pow(0.5, col("age") / LEVEL_HALF_LIFE_DAYS)
    weighted_baseline = (
        baseline.filter("age >= 0").agg(F.sum(decay * col("expected"))).scalar()
    )
    forecast_dates = sequence(lit(cutoff_date + timedelta(days=1)), lit(end_date))
    levels = (
        train_df.join(baseline, "date_id")
        .groupBy("product_type")
        .agg(F.sum(decay * expr("actual_units * credence")).alias("sold_lately"))
        .withColumn("level", try_divide("sold_lately", weighted_baseline))
        .withColumn("date_id", explode(forecast_dates))
    )
    return (
        levels.join(baseline, "date_id")
        .join(daily_sales, ["product_type", "date_id"], "left")
        .selectExpr(
            "product_type",
            "date_id",
            "zeroifnull(actual_units) AS actual_units",
            "zeroifnull(level * expected) AS forecast_units",
        )
    )


def _fit_baseline_demand(
    train_df: DataFrame, cutoff_date: date, end_date: date, max_day_factor: float
) -> DataFrame:
    """Fit baseline demand and return one row per day from the first sale to ``end_date``.

    Each row has ``age`` (days before the cutoff), ``expected`` (relative baseline demand) and
    ``credence`` (the fraction of the day's units retained after outlier capping).
    """
    totals = train_df.groupBy("date_id").agg(F.sum("actual_units").alias("total"))
    [p95_total] = totals.agg(percentile(nullifzero("total"), 0.95)).first()
    bounds = totals.agg(
        F.min("date_id").alias("first_day"), lit(end_date).alias("last_day")
    )
    days = date_spine(bounds).withColumn("age", datediff(lit(cutoff_date), "date_id"))
    if p95_total is None:
        return days.withColumns({"expected": lit(0.0), "credence": lit(1.0)})

    weekdays = [f"double(weekday(date_id) = {weekday})" for weekday in range(7)]
    months = [f"double(month(date_id) = {month})" for month in range(1, 13)]
    trend = f"{TREND_YEARS} * tanh(age / {365 * TREND_YEARS})"
    features = expr(f"array({trend}, {', '.join(weekdays + months)})")
    capped_total = least(zeroifnull("total"), lit(max_day_factor * p95_total))
    features_df = materialize(
        days.join(totals, "date_id", "left").withColumns(
            {
                "features": array_to_vector(features),
                "label": log(capped_total / p95_total + LOW_DEMAND_DAY_SHARE),
                "credence": try_divide(capped_total, "total"),
                "weight": F.pow(0.5, col("age") / SEASONALITY_HALF_LIFE_DAYS),
            }
        )
    )
    regression = LinearRegression(solver="normal", weightCol="weight", regParam=0.01)
    # Very old days can have identical features, so aggregate each such group into one weighted row.
    label = expr("try_divide(sum(weight * label), sum(weight)) AS label")
    pooled = (
        features_df.filter("age >= 0")
        .groupBy("features")
        .agg(expr("sum(weight) weight"), label)
    )
    model = regression.fit(materialize(pooled.filter("weight > 0")))
    expected = exp("prediction").alias("expected")
    return model.transform(features_df).select("date_id", "age", expected, "credence")
