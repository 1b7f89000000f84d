"""Product analytics on line items, including charged prices that the fact table does not store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.analytics.revenue import money_sum
from starmart.cleaning.layer import CleanLayer
from starmart.operators.cooccurrence import frequent_item_pairs
from starmart.operators.ordering import cumulative_counts, percentile
from starmart.warehouse.fact import product_lookup
from starmart.warehouse.star import StarSchemaSource
from starmart.warehouse.tables import PRODUCT_DIMENSION


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Compute support, confidence and lift for product pairs that are bought together."""
    line_items = CleanLayer(spark, data_dir).table("line_items")
    basket_items = line_items.filter("order_id IS NOT NULL")
    pairs = frequent_item_pairs(basket_items, "order_id", "product_id", min_orders)
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "together / baskets_a AS confidence",
        "double(together) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def line_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices charged for each product with its list price."""
    star = StarSchemaSource(spark, data_dir)
    line_items = star.clean.table("line_items")
    products = star.table(PRODUCT_DIMENSION)
    list_prices = products.selectExpr(
        "product_id", "product_price AS list_price"
    ).dropna()
    price_counts = cumulative_counts(
        line_items.filter("price IS NOT NULL"),
        "product_id",
        "price",
        F.sum("quantity").alias("units"),
    )
    return (
        price_counts.join(product_lookup(list_prices, "list_price"), "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("row_count").alias("line_count"),
            expr("sum(if(price < list_price, row_count, 0))").alias("lines_below"),
            expr("sum(if(price > list_price, row_count, 0))").alias("lines_above"),
            percentile("price", 50).alias("median_price"),
            money_sum(expr("units * (price - list_price)")).alias("price_gap"),
        )
    )
