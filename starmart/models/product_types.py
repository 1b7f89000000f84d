"""Infer product types from product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from starmart.cleaning.layer import CleanLayer
from starmart.functions.categories import UNKNOWN_CATEGORY
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import top_n_per_key
from starmart.storage import materialize

# Pseudo-count of negative examples per feature, so one seen once cannot outrank a frequent one.
CONFIDENCE_SMOOTHING = 3


def infer_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a leave-one-out type prediction for every named product.

    For unlabelled products the prediction is a suggested type. For labelled products, a mismatch
    flags a possible labelling error.
    """
    products = CleanLayer(spark, data_dir).table("products")
    return predict_types(products.dropna(subset=["product_id", "product_name"]))


def predict_types(products: DataFrame) -> DataFrame:
    """Predict types with a decision list, using the highest-confidence feature in each name.

    Features are unigrams, bigrams, and an empty fallback feature shared by all products. The model
    is a table of counts, so leave-one-out prediction only subtracts the product's own label, and
    only the two most frequent types per feature need to be kept.
    """
    is_labelled = ~col("product_type").isin(UNKNOWN_CATEGORY, "")
    tokenized = products.select(
        "product_id",
        "product_type",
        is_labelled.alias("is_labelled"),
        regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{N}]+"), 0).alias(
            "words"
        ),
    )
    bigrams = expr(
        "transform(words, (word, at) -> concat_ws(' ', word, get(words, at + 1)))"
    )
    ngrams = array_append(array_union("words", bigrams), "")
    features = materialize(tokenized.withColumn("clue", explode(ngrams)).drop("words"))

    labelled = features.filter("is_labelled").withColumnRenamed(
        "product_type", "candidate"
    )
    votes = labelled.groupBy("clue", "candidate").agg(count("*").alias("votes"))
    totals = labelled.groupBy("clue").agg(count("*").alias("seen"))
    rules = top_n_per_key(
        votes, ["clue"], [desc("votes"), "candidate"], 2, "rank"
    ).join(totals, "clue")

    other_votes = expr("votes - int(candidate = product_type)")
    confidence = other_votes / expr(f"seen - int(is_labelled) + {CONFIDENCE_SMOOTHING}")
    best_rule = F.min(when(other_votes > 0, struct(-confidence, "candidate")))
    return (
        lookup_join(features, rules, ["clue"], "left")
        .groupBy("product_id", "product_type")
        .agg(best_rule["candidate"].alias("predicted_type"))
    )
