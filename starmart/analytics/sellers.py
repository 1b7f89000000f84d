"""Merchant and staff performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    year,
    zeroifnull,
)

from starmart.analytics.revenue import MONEY_TYPE, money_sum, get_sales_with_revenue
from starmart.cleaning.layer import CleanLayer
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import cumulative_counts, percentile, top_n_per_key
from starmart.storage import materialize
from starmart.warehouse.star import StarSchemaSource
from starmart.warehouse.tables import STAFF_DIMENSION


def top_products_per_merchant(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each merchant's top products by revenue, with their share of the merchant's total.

    Sales are aggregated per product once. Both the ranking and the merchant totals are reduced
    map-side, so each task shuffles few rows even for a merchant with a very large catalogue.
    """
    by_product = get_sales_with_revenue(StarSchemaSource(spark, data_dir)).groupBy(
        "merchant_id", "product_id"
    )
    product_sales = materialize(
        by_product.agg(
            F.sum("quantity").alias("units"), money_sum("revenue").alias("revenue")
        )
    )
    top_products = top_n_per_key(
        product_sales,
        ["merchant_id"],
        [desc("revenue"), "product_id"],
        count,
        "product_rank",
    )
    totals = product_sales.groupBy("merchant_id").agg(F.sum("revenue").alias("total"))
    share = expr("try_divide(double(revenue), double(total)) AS revenue_share")
    return top_products.join(totals, "merchant_id").select(
        "merchant_id", "product_rank", "product_id", "units", "revenue", share
    )


def merchant_delay_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order delay statistics per merchant. Orders with no delay record count as on time."""
    links, merchants, orders, delays = CleanLayer(spark, data_dir).tables(
        "order_links", "merchants", "orders", "order_delays"
    )
    merchant_orders = links.select("merchant_id", "order_id").dropna().distinct()
    order_delays = (
        orders.select("order_id", lit(True).alias("is_order"))
        .unionByName(delays, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.max("is_order").alias("is_order"),
            zeroifnull(F.max("delay_in_days")).alias("delay"),
        )
        .filter("is_order")
    )
    counts = cumulative_counts(
        merchant_orders.join(order_delays, "order_id"), "merchant_id", "delay"
    )
    scorecard = counts.groupBy("merchant_id").agg(
        F.sum("row_count").alias("order_count"),
        expr("sum(if(delay > 0, row_count, 0))").alias("delayed_orders"),
        expr("sum(double(delay) * row_count) / sum(row_count)").alias("mean_delay"),
        percentile("delay", 50).alias("median_delay"),
        percentile("delay", 90).alias("p90_delay"),
    )
    return scorecard.join(merchants, "merchant_id", "left_semi")


def staff_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staff by revenue within each year and compute the year-over-year revenue change."""
    sales = get_sales_with_revenue(StarSchemaSource(spark, data_dir))
    yearly = materialize(
        sales.filter(
            isnotnull("date_id") & (col("staff_id") != STAFF_DIMENSION.placeholder)
        )
        .groupBy("staff_id", year("date_id").alias("sale_year"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
    prior_year_window = (
        Window.partitionBy("staff_id").orderBy("sale_year").rangeBetween(-1, -1)
    )
    yoy_change = (col("revenue") - F.max("revenue").over(prior_year_window)).cast(
        MONEY_TYPE
    )
    ranks = cumulative_counts(yearly, "sale_year", "revenue").selectExpr(
        "sale_year", "revenue", "group_rows - rows_through + 1 AS year_rank"
    )
    with_change = yearly.withColumn("revenue_change", yoy_change)
    ranked = lookup_join(
        with_change, ranks, ["sale_year", "revenue"], "inner", like=yearly
    )
    return ranked.select(*yearly.columns, "year_rank", "revenue_change")
