"""Cleaning job for the business department's product list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from starmart.cleaning.job import CleaningJob
from starmart.functions.categories import product_category
from starmart.functions.identifiers import catalog_product_id
from starmart.functions.numbers import round_price
from starmart.functions.text import upper_text
from starmart.operators.columns import Rules, apply_rules, text_columns
from starmart.operators.dedup import dedup_keep_last

DEFAULT_PRODUCT_TYPE = "OTHERS"

PRODUCT_RULES: Rules = {
    "product_name": upper_text,
    "product_type": product_category,
    "price": round_price,
}


def tidy_products(raw: DataFrame) -> DataFrame:
    """Return the latest record per product, excluding products whose latest type is ``others``."""
    products = raw.withColumn("product_id", catalog_product_id("product_id"))
    latest = dedup_keep_last(products, ["product_id"])
    filtered = latest.filter(~upper("product_type").eqNullSafe(DEFAULT_PRODUCT_TYPE))
    return apply_rules(filtered, PRODUCT_RULES)


PRODUCTS = CleaningJob(
    table="products",
    department="business",
    inputs=("product_list",),
    schema={
        **text_columns("product_id", "product_name", "product_type"),
        "price": "double",
    },
    tidy=tidy_products,
)


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and standardise the product list and write it as CSV."""
    return PRODUCTS.run(spark, data_dir, output_dir)
