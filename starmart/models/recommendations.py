"""Recommend products that a user has not purchased yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    row_number,
    size,
)

from starmart.analytics.revenue import get_sales_with_revenue
from starmart.operators.joins import broadcast_if_small
from starmart.operators.ordering import top_n_per_key
from starmart.storage import materialize
from starmart.warehouse.star import StarSchemaSource

DEFAULT_HOLDOUT_START_DAY = date(2023, 7, 1)

# Smoothing prior: pseudo-purchases per user, distributed like the overall product type mix.
PRIOR_PURCHASES = 10


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    holdout_start_day: date = DEFAULT_HOLDOUT_START_DAY,
    count: int = 10,
) -> DataFrame:
    """Return each user's top unpurchased products, based on sales before ``holdout_start_day``."""
    sales = get_sales_with_revenue(StarSchemaSource(spark, data_dir))
    return recommend(sales.filter(col("date_id") < holdout_start_day), count)


def recommend(sales: DataFrame, count: int) -> DataFrame:
    """Rank products by buyer count multiplied by the user's affinity for the product type.

    To avoid scoring each user against the full catalogue, products are ranked by popularity both
    per type and overall (``shelf`` identifies the ranking). Affinity never lowers a score, so a
    user's top products are always among the highest-ranked unpurchased products, either overall or
    within a type they have purchased.
    """
    purchases = materialize(
        sales.select("user_id", "product_id", "product_type").distinct()
    )
    # Two rows per sellable product: at most 200,000.
    rankings = broadcast_if_small(
        materialize(_rank_products_by_popularity(purchases)), "product_type"
    )
    user_history = (
        purchases.drop("product_type")
        .join(rankings, "product_id")
        .groupBy("user_id", "shelf")
        .agg(
            collect_list("place").alias("bought"),
            collect_set("product_type").alias("types"),
        )
    )
    top_ranks_sql = f"sequence(1, size(bought) + {count})"
    candidate_ranks = expr(f"slice(array_except({top_ranks_sql}, bought), 1, {count})")
    affinity = expr(
        f"if(shelf.is_general, 1, 1 + purchases / ({PRIOR_PURCHASES} * shelf_share))"
    )
    scores = (
        user_history.withColumn("purchases", size("bought"))
        .withColumn("place", explode(candidate_ranks))
        .join(rankings, ["shelf", "place"])
        # Types the user has purchased are scored only through their per-type ranking.
        .filter("NOT (shelf.is_general AND array_contains(types, product_type))")
        .select("user_id", "product_id", (col("buyers") * affinity).alias("score"))
    )
    top_n = top_n_per_key(
        scores, ["user_id"], [desc("score"), "product_id"], count, "product_rank"
    )
    return top_n.select("user_id", "product_rank", "product_id")


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return overall and per-type ranks (``place``), with each ranking's share of all purchases."""
    ranking_keys = array(
        expr("struct(true AS is_general, '' AS product_type)"),
        expr("struct(false AS is_general, product_type)"),
    )
    buyer_counts = (
        purchases.groupBy("product_id", "product_type")
        .agg(F.count("*").alias("buyers"))
        .withColumn("shelf", explode(ranking_keys))
    )
    window = Window.partitionBy("shelf")
    ranked = buyer_counts.select(
        "*",
        row_number().over(window.orderBy(desc("buyers"), "product_id")).alias("place"),
        F.sum("buyers").over(window).alias("shelf_purchases"),
    )
    total_purchases = purchases.agg(F.count("*")).scalar()
    return ranked.withColumn("shelf_share", col("shelf_purchases") / total_purchases)
