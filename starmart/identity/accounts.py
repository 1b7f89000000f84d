"""Link accounts by shared cards and devices, and identify duplicate users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower, nullif

from starmart.cleaning.customer import with_user_key
from starmart.cleaning.layer import CleanLayer
from starmart.functions.dates import coerce_date
from starmart.functions.identifiers import hash_card
from starmart.functions.text import digits
from starmart.operators.components import connected_components, link_by_shared_values
from starmart.operators.similarity import link_similar_texts
from starmart.sources.exports import read_export


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by a shared card or device, directly or transitively.

    Uses every export row, not just each user's first. Cards are compared by the hash of their
    digits, so no raw card number is shuffled or stored.
    """
    users_df = with_user_key(read_export(spark, data_dir, "user_exports")).filter(
        "user_id IS NOT NULL"
    )
    identifier_cols = [
        nullif("device_address", lit("")).alias("device"),
        hash_card(nullif(digits("credit_card_number"), lit(""))).alias("card"),
    ]
    identifiers_df = (
        users_df.unpivot("user_id", identifier_cols, "kind", "trace")
        .dropna()
        .distinct()
    )
    edges_df = link_by_shared_values(identifiers_df, "user_id", ["kind", "trace"])
    return connected_components(
        users_df.select("user_id").distinct(), edges_df, "group_id"
    )


def merge_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user to a master ID shared by all of their likely duplicates.

    Two users match if they have the same birth date and city, and the case-insensitive edit
    distance between their names is at most two. Matches are applied transitively.
    """
    profiles_df = CleanLayer(spark, data_dir).table("user_profiles")
    users_df = profiles_df.filter("user_id IS NOT NULL")
    candidates_df = users_df.select(
        "user_id",
        lower("name").alias("name"),
        coerce_date("birthdate").alias("born"),
        "city",
    ).dropna()
    edges_df = link_similar_texts(
        candidates_df, "user_id", "name", block=["born", "city"]
    )
    return connected_components(users_df.select("user_id"), edges_df, "master_user_id")
