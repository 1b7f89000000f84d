"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from starmart.analytics.revenue import money_sum, get_sales_with_revenue
from starmart.functions.calendar import month_start
from starmart.operators.columns import add_label_columns, union_shards
from starmart.operators.skew import frequent_values
from starmart.sinks.files import write_parquet
from starmart.sources.exports import read_exports
from starmart.storage import materialize, new_run_folder
from starmart.warehouse.star import StarSchemaSource

# 2^14 registers give a distinct count a standard error of about 0.8%.
BUYER_SKETCH_BITS = 14

ORDER_VALUE_PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The key column in each export whose most frequent values can skew joins and aggregations.
HOT_KEY_COLUMNS = {
    "line_item_products": "product_id",
    "order_data": "user_id",
    "order_links": "merchant_id",
    "campaign_transactions": "campaign_id",
}
# Counts are accurate to 0.1%, so this threshold finds every value above 1% and none below 0.5%.
HOT_KEY_SHARE = 0.0075


def approx_monthly_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per product type and month; a null month marks the all-months total.

    Writes one HyperLogLog sketch per type and month to ``buyer_sketches``. The sketches can be
    merged for any range of months without rescanning the fact table, as is done for the totals.
    """
    sales = get_sales_with_revenue(StarSchemaSource(spark, data_dir))
    sketches = (
        sales.filter("date_id IS NOT NULL")
        .groupBy("product_type", month_start("date_id").alias("month_start"))
        .agg(
            count("*").alias("fact_rows"),
            hll_sketch_agg("user_id", BUYER_SKETCH_BITS).alias("sketch"),
        )
    )
    target_dir = output_dir or new_run_folder(spark, "buyer_sketches")
    stored_sketches = write_parquet(sketches, f"{target_dir}/buyer_sketches")
    keys = ["product_type", "month_start"]
    return stored_sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("fact_rows").alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month.

    The sketch stores doubles, so estimates are joined back to the orders to recover exact decimals.
    """
    sales = get_sales_with_revenue(StarSchemaSource(spark, data_dir))
    orders = materialize(
        sales.filter("date_id IS NOT NULL")
        .groupBy(month_start("date_id").alias("month_start"), "order_id")
        .agg(money_sum("revenue").alias("value"))
    )
    fractions = [percent / 100 for percent in ORDER_VALUE_PERCENTILES]
    double_value = col("value").cast("double")
    monthly = orders.groupBy("month_start").agg(
        count("*").alias("order_count"),
        percentile_approx(double_value, fractions, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_map = map_from_arrays(lit(list(ORDER_VALUE_PERCENTILES)), "quantiles")
    # Years have four digits, so there are fewer than 120,000 months to broadcast.
    estimates = broadcast(
        monthly.select("*", explode(quantile_map).alias("percent", "estimate"))
    )
    matched = orders.withColumn("estimate", double_value).join(
        estimates, ["month_start", "estimate"]
    )
    by_estimate = matched.groupBy("month_start", "percent", "order_count")
    return by_estimate.agg(F.min("value").alias("order_value"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, user, merchant and campaign keys in about 1% or more of an export's rows."""
    exports = read_exports(spark, data_dir, HOT_KEY_COLUMNS)
    hot_keys = union_shards(
        add_label_columns(
            frequent_values(
                exports[name].dropna(subset=column), col(column), HOT_KEY_SHARE
            ),
            table_name=name,
        )
        for name, column in HOT_KEY_COLUMNS.items()
    )
    return hot_keys.selectExpr(
        "table_name", "value AS key_value", "total_rows", "estimated_rows"
    )
