"""Jaccard self-join on document feature sets, without exploding groups into one row per pair.

1. Summarize every text in one pass and deduplicate identical sets into a single *member*.
2. Use an index to generate *neighbourhoods*: candidate buckets that cover all links (matches).
3. Partition members into blocks of bounded size, colocating candidates. Two blocks form a *tile*
   only if a bucket spans both, so a very large bucket is split across many tiles and tasks, and
   each candidate pair is compared in exactly one tile.
4. Compare the members of each tile exactly, and emit their link counts and a spanning forest of
   the links. The connected components of these forests are the duplicate classes.

Texts are read twice, and only the sets of members that have candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from starmart.llm.overlaps import (
    label_connected_components,
    min_required_overlap,
    overlap_counts,
)
from starmart.llm.tables import (
    broadcast_if_few_rows,
    join_materialized,
    small_arrow_batches,
    text_hash,
)
from starmart.llm.words import Ragged, text_slices
from starmart.operators.components import collapse_to_stars
from starmart.storage import ScratchDir, materialize

# Upper bounds on the average number of members and total features per block.
MAX_BLOCK_MEMBERS = 512
MAX_BLOCK_FEATURES = 1 << 19


class SetIndex(Protocol):
    """Executor-side interface for extracting feature sets and selecting candidate pairs."""

    threshold: float

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted distinct features of each text. Sets are never empty."""

    def sketches(self, sets: Ragged) -> Ragged:
        """Return the sketch used to index each set, as 64-bit integers."""

    def candidates(
        self, left: Ragged, right: Ragged, min_similarity: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate pairs to verify, given the sketches of two blocks."""


def link_documents(
    docs: DataFrame,
    index: SetIndex,
    assign_buckets: Callable[[DataFrame], DataFrame],
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Link documents whose similarity meets the index threshold and group them into classes.

    Args:
        assign_buckets: Maps rows of ``member`` and ``sketch`` to rows of ``member`` and
            ``neighbourhood`` (the candidate bucket).

    Returns:
        One row per input row, with ``doc_id``, ``text_hash``, ``class_id`` (the smallest id in the
        connected component), ``class_size``, ``n_links`` (other rows at or above the threshold,
        including exact duplicates) and ``is_representative`` (true for exactly one row per class).
    """
    docs = docs.select("doc_id", col("text").cast("string"), text_hash())
    with ScratchDir(docs.sparkSession) as scratch, small_arrow_batches(
        docs.sparkSession
    ):
        summaries = scratch.store(_summarize_documents(docs, index))
        members = scratch.store(_dedup_sets(summaries))
        bucket_entries = scratch.store(
            assign_buckets(members.select("member", "sketch"))
        )
        tile_plan = scratch.store(
            _plan_tiles(members, bucket_entries, block_members, scratch)
        )
        tile_results = scratch.store(_compare_tiles(docs, tile_plan, index))
        classes = scratch.store(_duplicate_class_stats(members, tile_results, scratch))
        labelled = join_materialized(
            summaries.drop("sketch"), classes, "digest", "left"
        ).selectExpr(
            "doc_id",
            "text_hash",
            "coalesce(first.doc_id, doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(n_links, 0) AS n_links",
            "row = coalesce(first.member, row) AS is_representative",
        )
        return materialize(labelled)


def _summarize_documents(docs: DataFrame, index: SetIndex) -> DataFrame:
    @arrow_udf("digest binary, size long, sketch array<long>")
    def summarize_texts(texts: pa.Array) -> pa.Array:
        parts = []
        for text_slice in text_slices(texts):
            sets = index.sets(texts[text_slice])
            digests = [xxhash.xxh3_128_digest(sets[i]) for i in range(len(sets))]
            fields = [
                pa.array(digests),
                pa.array(sets.sizes),
                index.sketches(sets).to_arrow(),
            ]
            parts.append(
                pa.StructArray.from_arrays(fields, ["digest", "size", "sketch"])
            )
        return pa.concat_arrays(parts)

    summaries = docs.select("doc_id", "text_hash", summarize_texts("text").alias("set"))
    row_id = monotonically_increasing_id().alias("row")
    return summaries.select("doc_id", "text_hash", "set.*", row_id)


def _dedup_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct set. ``member`` is the row id of its smallest ``doc_id``."""
    rank = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", col("row").alias("member")
    )
    representative = min_by(struct("text_hash", "size", "sketch"), rank).alias("first")
    copies = count("*").alias("copies")
    sets = summaries.groupBy("digest").agg(
        copies, F.min(rank).alias("rank"), representative
    )
    return sets.select(
        "digest", "copies", "rank", "rank.doc_id", "rank.member", "first.*"
    )


def _plan_tiles(
    members: DataFrame,
    bucket_entries: DataFrame,
    block_members: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Assign each member with candidates a ``block`` and the ``partner_blocks`` to compare with."""
    # Label members by hash so that id ordering cannot scatter a group over many ``home`` buckets.
    labelled = bucket_entries.withColumn("name", xxhash64("member"))
    merged_buckets = scratch.store(_merge_neighbourhoods(labelled, scratch))
    # A second merge consolidates a dense group into one bucket, and therefore into few blocks.
    labelled = merged_buckets.selectExpr(
        "member", "home AS name", "explode(circles) AS neighbourhood"
    )
    member_buckets = scratch.store(
        _merge_neighbourhoods(labelled, scratch).join(members, "member")
    )

    weight = greatest(lit(MAX_BLOCK_FEATURES // block_members), "size")
    block_counts = member_buckets.groupBy("home").agg(
        ceil(F.sum(weight) / MAX_BLOCK_FEATURES).alias("blocks")
    )
    block = xxhash64("home", pmod(xxhash64("member"), "blocks")).alias("block")
    with_block_counts = join_materialized(
        member_buckets, scratch.store(block_counts), "home"
    )
    assignments = with_block_counts.select(
        "member", block, explode("circles").alias("circle")
    )

    bucket_blocks = scratch.store(
        assignments.select("circle", col("block").alias("partner")).distinct()
    )
    by_member = join_materialized(assignments, bucket_blocks, "circle").groupBy(
        "member"
    )
    partner_blocks = collect_set("partner").alias("partner_blocks")
    return by_member.agg(F.min("block").alias("block"), partner_blocks).join(
        member_buckets, "member"
    )


def _merge_neighbourhoods(bucket_entries: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Merge candidate buckets that have the same minimum ``name``.

    Buckets overlap heavily, and merging removes redundancy without separating any candidate pair.
    Returns one row per ``member`` that has candidates, with its merged bucket ids (``circles``)
    and the smallest of them (``home``).
    """
    bucket_stats = bucket_entries.groupBy("neighbourhood").agg(
        expr("min(name) circle"), expr("count(*) n")
    )
    shared_buckets = scratch.store(bucket_stats.filter("n > 1").drop("n"))
    by_member = join_materialized(
        bucket_entries, shared_buckets, "neighbourhood"
    ).groupBy("member")
    return by_member.agg(
        collect_set("circle").alias("circles"), F.min("circle").alias("home")
    )


def _compare_tiles(docs: DataFrame, tile_plan: DataFrame, index: SetIndex) -> DataFrame:
    """Return the ``links`` count and spanning-forest ``parent`` per tile and linked ``member``."""

    @arrow_udf("array<long>")
    def extract_features(texts: pa.Array) -> pa.Array:
        parts = (index.sets(texts[text_slice]) for text_slice in text_slices(texts))
        signed_parts = (
            Ragged(sets.values.astype(np.int64), sets.offsets) for sets in parts
        )
        return pa.concat_arrays([sets.to_arrow() for sets in signed_parts])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _compare_tile(pa.Table.from_batches(batches).sort_by("member"), index)

    doc_keys = broadcast_if_few_rows(
        materialize(tile_plan.select("doc_id", "text_hash", "member"))
    )
    join_condition = docs["doc_id"].eqNullSafe(doc_keys["doc_id"]) & (
        docs.text_hash == doc_keys.text_hash
    )
    # Deduplicate because identical input rows would match the same member more than once.
    texts = (
        docs.join(doc_keys, join_condition)
        .select("member", "text")
        .dropDuplicates(["member"])
    )
    with_features = texts.join(tile_plan, "member").withColumn(
        "features", extract_features("text")
    )
    partner = explode("partner_blocks").alias("partner")
    replicated = with_features.select(
        "member", "copies", "sketch", "features", "block", partner
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    output_schema = "member long, links long, parent long"
    return tiles.groupBy("low", "high").applyInArrow(compare, output_schema)


def _compare_tile(tile: pa.Table, index: SetIndex) -> pa.RecordBatch:
    member, copies, block = (
        tile[name].to_numpy() for name in ("member", "copies", "block")
    )
    features = Ragged.from_arrow(tile["features"])
    sketches = Ragged.from_arrow(tile["sketch"])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    left_sizes = features.sizes[left, None]
    right_sizes = features.sizes[right]
    min_overlap = min_required_overlap(left_sizes, right_sizes, index.threshold)
    is_unique_pair = (left[:, None] < right) | (low < high)
    is_linked = is_unique_pair & (min_overlap <= np.minimum(left_sizes, right_sizes))
    if is_linked.any():
        min_similarity = np.where(
            is_linked, min_overlap / (left_sizes + right_sizes - min_overlap), 1
        )
        is_linked &= index.candidates(
            sketches.take(left), sketches.take(right), min_similarity
        )
        is_linked &= (
            overlap_counts(features.take(left), features.take(right)) >= min_overlap
        )

    link_counts = np.zeros(len(member), np.int64)
    link_counts[left] += is_linked @ copies[right]
    link_counts[right] += copies[left] @ is_linked
    rows, columns = np.nonzero(is_linked)
    parent = member[label_connected_components(len(member), left[rows], right[columns])]
    result = pa.record_batch({"member": member, "links": link_counts, "parent": parent})
    return result.filter(pa.array(link_counts > 0))


def _duplicate_class_stats(
    members: DataFrame, tile_results: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return class statistics and the link count for each ``digest`` with links or duplicates."""
    link_counts = tile_results.groupBy("member").agg(F.sum("links").alias("links"))
    forest = tile_results.selectExpr("member AS node", "parent")
    components = collapse_to_stars(forest).toDF("member", "root")
    sets = members.join(link_counts, "member", "left").join(
        components, "member", "left"
    )
    linked = scratch.store(
        sets.filter("links > 0 OR copies > 1").selectExpr(
            "digest",
            "copies",
            "rank",
            "coalesce(root, member) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    aggregates = F.min("rank").alias("first"), F.sum("copies").alias("class_size")
    classes = scratch.store(linked.groupBy("root").agg(*aggregates))
    return join_materialized(linked, classes, "root").select(
        "digest", "first", "class_size", "n_links"
    )
