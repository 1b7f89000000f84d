"""SCD Type 2 history of each user's address and tier, which keep-first deduplication discards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from starmart.cleaning.customer import with_user_key
from starmart.operators.ordering import BLOCK, sort_into_blocks
from starmart.sources.exports import read_export
from starmart.storage import materialize

TRACKED_PROFILE_COLUMNS = ("street", "city", "state", "country", "user_type")


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's raw address and tier with its export row range."""
    profiles = with_user_key(read_export(spark, data_dir, "user_data"))
    return version_history(profiles, "user_id", TRACKED_PROFILE_COLUMNS)


def version_history(
    df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse a key's consecutive rows (by ``row_no``) with equal tracked values into versions.

    A hot key spans several sorted blocks. Row-level windows are partitioned by block, and values
    needed from adjacent blocks come from one summary row per key and block.
    """
    states = df.filter(isnotnull(key)).select(
        key, "row_no", struct(*tracked_columns).alias("state")
    )
    blocks = sort_into_blocks(states, [key, "row_no"])
    block_keys = [key, BLOCK]
    row_window = Window.partitionBy(*block_keys).orderBy("row_no")
    block_window = Window.partitionBy(key).orderBy(BLOCK)

    previous_block_states = (
        blocks.groupBy(*block_keys)
        .agg(max_by("state", "row_no").alias("last_state"))
        .select(
            *block_keys, lag("last_state").over(block_window).alias("carried_state")
        )
    )
    version_starts = materialize(
        blocks.join(previous_block_states, block_keys)
        .withColumn(
            "previous", coalesce(lag("state").over(row_window), "carried_state")
        )
        .filter("state IS DISTINCT FROM previous")
        .select(*block_keys, "row_no", "state")
    )

    block_summaries = (
        version_starts.groupBy(*block_keys)
        .agg(count("*").alias("versions"), F.min("row_no").alias("first_start"))
        .select(
            *block_keys,
            (F.sum("versions").over(block_window) - col("versions")).alias(
                "earlier_versions"
            ),
            lead("first_start").over(block_window).alias("next_start"),
        )
    )
    versions = version_starts.join(block_summaries, block_keys).select(
        key,
        (col("earlier_versions") + row_number().over(row_window))
        .cast("int")
        .alias("version_no"),
        "state.*",
        col("row_no").alias("from_row_no"),
        coalesce(lead("row_no").over(row_window), "next_start").alias("until_row_no"),
    )
    return versions.withColumn("is_current", isnull("until_row_no"))
