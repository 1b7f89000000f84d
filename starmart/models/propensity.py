"""Propensity models for order delays and campaign discount uptake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, zeroifnull

from starmart.cleaning.layer import CleanLayer
from starmart.operators.joins import lookup_join
from starmart.storage import materialize
from starmart.warehouse.increments import current_orders

DEFAULT_FIRST_PREDICTED_DAY = date(2023, 1, 1)

# Feature hashing keeps the model size fixed regardless of feature cardinality.
HASHED_FEATURES = 2**15
# Prior standard deviation of each coefficient, in log-odds. It shrinks the coefficients of rare
# categories, such as small merchants, towards zero.
COEFFICIENT_PRIOR_STDDEV = 0.7
MAX_ITERATIONS = 25


def predict_order_delay(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the delay probability of each order placed on or after ``first_day``.

    The model is trained on earlier orders, using estimated days to arrival, month and merchant.
    """
    orders, links, delays = CleanLayer(spark, data_dir).tables(
        "orders", "order_links", "order_delays"
    )
    merchants = links.groupBy("order_id").agg(F.min("merchant_id").alias("merchant_id"))
    max_delays = delays.groupBy("order_id").agg(F.max("delay_in_days").alias("delay"))
    examples = (
        current_orders(orders)
        .join(merchants, "order_id", "left")
        .join(max_delays, "order_id", "left")
        .withColumn("is_delayed", zeroifnull("delay") > 0)
        .withColumn("month", month("transaction_date"))
    )
    feature_cols = ["estimated_arrival_in_days", "month", "merchant_id"]
    return predict_later_orders(
        examples, feature_cols, "is_delayed", "delay_probability", first_day
    )


def predict_discount_uptake(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the discount uptake probability of each campaign order on or after ``first_day``.

    The model is trained on earlier orders, using discount size and buyer tier.
    """
    transactions, campaigns, orders, profiles = CleanLayer(spark, data_dir).tables(
        "campaign_transactions", "campaigns", "orders", "user_profiles"
    )
    discounts = campaigns.groupBy("campaign_id").agg(
        F.max("discount").alias("discount")
    )
    buyers = current_orders(orders).select("order_id", "user_id")
    with_user = materialize(transactions.join(buyers, "order_id", "left"))
    with_tier = lookup_join(
        with_user, profiles.select("user_id", "user_type"), ["user_id"], "left"
    )
    examples = lookup_join(
        with_tier, discounts, ["campaign_id"], "left", like=with_user
    )
    feature_cols = ["discount", "user_type"]
    return predict_later_orders(
        examples, feature_cols, "availed", "uptake_probability", first_day
    )


def predict_later_orders(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
    first_day: date,
) -> DataFrame:
    """Fit a logistic regression on orders before ``first_day`` and score those on or after it.

    All features are categorical, with null as a category. Orders with the same features and label
    are aggregated into one weighted row, so training iterates over distinct combinations rather
    than individual orders.
    """
    categoricals = {
        name: coalesce(col(name).cast("string"), lit("")) for name in feature_cols
    }
    prepared_df = materialize(
        df.dropna(subset=["order_id", "transaction_date"])
        .withColumns({**categoricals, "is_past": col("transaction_date") < first_day})
        .select("order_id", "is_past", label_col, *feature_cols)
    )
    train_df = materialize(
        prepared_df.filter("is_past")
        .groupBy(*feature_cols, col(label_col).cast("double").alias("label"))
        .agg(count("*").alias("orders"))
    )
    scoring_df = prepared_df.filter("NOT is_past")
    train_count, positive_rate = train_df.selectExpr(
        "sum(orders)", "coalesce(sum(orders * label) / sum(orders), 0.5)"
    ).first()
    if not train_count or positive_rate in (0, 1):
        # Training requires examples of both classes, so fall back to a constant prediction.
        return scoring_df.select(
            "order_id", label_col, lit(positive_rate).alias(output_col)
        )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = LogisticRegression(
        weightCol="orders",
        regParam=1 / (COEFFICIENT_PRIOR_STDDEV**2 * train_count),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        family="binomial",
    ).fit(hasher.transform(train_df))
    predictions = model.transform(hasher.transform(scoring_df))
    probability = vector_to_array(col("probability"))[1]
    return predictions.select("order_id", label_col, probability.alias(output_col))
