"""Link strings within an edit distance of two, without comparing all pairs.

Two edits leave one of a string's three segments intact and at nearly the same offset (Li et al.,
"Pass-Join", 2011), so only strings that share a segment are compared. If too many share a segment,
they are linked by wildcard patterns instead, with no pairwise comparison. Both methods are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    length,
    levenshtein,
    struct,
    substr,
    xxhash64,
)

from starmart.operators.columns import union_shards
from starmart.operators.components import link_by_shared_values
from starmart.operators.joins import lookup_join, with_group_aggregates
from starmart.session import get_shuffle_partitions
from starmart.storage import materialize

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1
# Approximate point at which pairwise comparison costs more than generating wildcard patterns.
MAX_COMPARED_PER_SEGMENT = 512

# Possible shifts of each segment of a match that is `length_diff` characters shorter. A shift is
# bounded by what the edits before the segment can cause and the edits after it can offset.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(shift - length_diff) <= MAX_EDITS - segment
]


def link_similar_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    block: Sequence[str],
    max_compared: int = MAX_COMPARED_PER_SEGMENT,
) -> DataFrame:
    """Build edges between records with similar text and the same blocking key, ``block``.

    Records are connected if and only if a chain of matches, each within two edits, links them.
    No column may be null. ``max_compared`` only shifts work between the two methods; it does not
    change the connected components.
    """
    records = df.select(id_col, struct(*block), text_col).toDF("id", "block", "text")
    block_aggs = [count("*").alias("block_size")]
    members = materialize(
        with_group_aggregates(records, ["block"], block_aggs, "id", "block_size > 1")
    )
    texts = members.groupBy("block", "text").agg(F.min("id").alias("id"))
    segment_aggs = [count_if("is_own").alias("owners"), count("*").alias("entries")]
    candidates = materialize(
        with_group_aggregates(
            _hash_segments(texts),
            ["segment"],
            segment_aggs,
            "id",
            "owners > 0 AND entries > 1",
        )
    )
    is_hot_segment = col("owners") > max_compared
    return union_shards(
        [
            link_by_shared_values(members, "id", ["block", "text"]),
            _link_by_edit_distance(candidates.filter(~is_hot_segment)),
            _link_by_wildcards(candidates.filter(is_hot_segment)),
        ]
    )


def _hash_segments(texts: DataFrame) -> DataFrame:
    """Hash each string's own segments and the substrings that could match another's segments.

    A hash collision only adds a candidate, since blocks and strings are compared in full later.
    """
    probes_sql = ", ".join(
        f"{length_diff}, {segment}, {shift}" for length_diff, segment, shift in _PROBES
    )
    probes = texts.selectExpr(
        "*", f"stack({len(_PROBES)}, {probes_sql}) AS (slack, number, shift)"
    )
    match_length = length("text") - col("slack")
    segment_index = col("number")
    shift = col("shift")
    start, end = (
        floor(match_length * (segment_index + step) / SEGMENTS).cast("int")
        for step in (0, 1)
    )
    substring = substr("text", start + shift + 1, end - start)
    return probes.filter(match_length >= 0).select(
        *texts.columns,
        xxhash64("block", match_length, segment_index, substring).alias("segment"),
        expr("slack = 0 AND shift = 0").alias("is_own"),
    )


def _link_by_edit_distance(candidates: DataFrame) -> DataFrame:
    keys = ["segment", "block"]
    lookup = candidates.filter("is_own").selectExpr(
        *keys, "id AS parent", "text AS other"
    )
    pairs = lookup_join(
        candidates.selectExpr(*keys, "id AS node", "text"), lookup, keys, "inner"
    )
    is_match = levenshtein("text", "other", MAX_EDITS) >= 0
    return pairs.filter("node <> parent").filter(is_match).select("node", "parent")


def _link_by_wildcards(candidates: DataFrame) -> DataFrame:
    """Link strings that share a pattern with two wildcards, each matching zero or one character.

    Strings are within two edits if and only if they share such a pattern. Each wildcard occupies a
    slot: even slots lie between characters and odd slots replace a character.
    """
    # A small input explodes into many patterns, so AQE must not coalesce these partitions by size.
    repartitioned = candidates.repartition(
        get_shuffle_partitions(candidates.sparkSession), "id"
    )
    patterns = (
        repartitioned.select("id", "block", "text")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 2 * length(text))) AS one")
        .selectExpr("*", "explode(sequence(one + one % 2, 2 * length(text))) AS two")
        .selectExpr(
            "id",
            "block",
            "left(text, one DIV 2) AS head",
            "substr(left(text, two DIV 2), (one + 1) DIV 2 + 1) AS middle",
            "substr(text, (two + 1) DIV 2 + 1) AS tail",
        )
    )
    return link_by_shared_values(patterns, "id", ["block", "head", "middle", "tail"])
