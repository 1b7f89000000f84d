"""Detect misaligned product and price rows in the line item exports.

Product and price files are joined by row position only, so one missing row silently gives every
later line in that file another line's order, price and quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, struct, when

from starmart.cleaning.operations import LINE_ITEMS
from starmart.operators.joins import zip_join
from starmart.operators.ordering import number_within_groups
from starmart.session import map_concurrently
from starmart.sources.exports import FILE_POSITION, read_exports


def line_pair_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product file aligns with its price file, and the first mismatched row."""
    products, prices = read_exports(spark, data_dir, LINE_ITEMS.inputs).values()
    joined = zip_join(
        products.select(*FILE_POSITION, struct("order_id").alias("product")),
        prices.select(*FILE_POSITION, struct("order_id").alias("price")),
        "full",
    )
    is_paired = isnotnull("product") & isnotnull("price")
    is_mismatch = col("product.order_id") != col("price.order_id")
    counts = joined.groupBy("file_no").agg(
        count("product").alias("product_rows"),
        count("price").alias("price_rows"),
        count_if(is_paired).alias("paired_rows"),
        count_if(is_mismatch).alias("mismatched_rows"),
        F.min(when(is_mismatch, col("row_no"))).alias("first_mismatch_row_no"),
        count_if(is_paired & is_mismatch.isNull()).alias("unchecked_rows"),
    )
    return counts.withColumn(
        "is_aligned",
        expr(
            "paired_rows = greatest(product_rows, price_rows) AND mismatched_rows = 0"
        ),
    )


def line_pair_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the correct price row for each product row that the positional join mismatches.

    Within a file, an order's n-th product row matches its n-th price row. This is only reliable
    when the order has the same number of product and price rows, so other orders are skipped.
    """
    keys = ["file_no", "order_id"]

    def add_line_numbers(df: DataFrame) -> DataFrame:
        return number_within_groups(
            df.select(*keys, "row_no").dropna(), keys, "row_no", "line_no"
        )

    exports = read_exports(spark, data_dir, LINE_ITEMS.inputs).values()
    products, prices = map_concurrently(spark, add_line_numbers, exports)
    pairs = products.withColumnRenamed("row_no", "product_row_no").join(
        prices.withColumnRenamed("row_no", "price_row_no"),
        [*keys, "line_no", "group_rows"],
    )
    misaligned = pairs.filter("product_row_no <> price_row_no")
    return misaligned.select(*keys, "product_row_no", "price_row_no")
