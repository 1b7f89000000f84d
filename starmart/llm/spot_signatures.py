"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stopwords such as articles are common in prose but rare in boilerplate like menus and ads. Each one
anchors a signature made of the stopword and a short chain of the following content words. A
fingerprint is the set of a text's signatures. Similar sets must have similar sizes, so fingerprints
are partitioned by length and only compared within the same or an adjacent partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from starmart.llm.set_join import link_documents
from starmart.llm.tables import null_to_empty
from starmart.llm.words import Ragged, combine_hashes, split_on_punctuation, text_slices
from starmart.operators.joins import with_group_aggregates

# Articles, forms of "to be" and other common stopwords in English, German, French and Spanish.
ANTECEDENTS = tuple("""
    a an the is are was were be been has have had and of to in that it for with
    der die das den dem des ein eine ist sind war und zu von mit nicht
    le la les un une du est sont et de en que qui dans pour
    el los las una es son y del por con se
    """.split())

SIGNATURE_BITS = 48


@dataclass(frozen=True)
class SpotIndex:
    """Spot signature extraction and candidate selection.

    Attributes:
        anchors: Words that start a signature. They are skipped when building chains.
        chain_length: Number of content words per signature; fewer at the end of a text.
        spot_distance: Stride between the content words in a chain.
        threshold: Minimum Jaccard similarity for two fingerprints to match.
    """

    anchors: Sequence[str] = ANTECEDENTS
    chain_length: int = 3
    spot_distance: int = 1
    threshold: float = 0.5

    def sets(self, texts: pa.Array) -> Ragged:
        words = split_on_punctuation(texts).hashes()
        # Pad texts that have no words with a placeholder so that no fingerprint is empty.
        padded = np.insert(words.values, words.offsets[:-1][words.sizes == 0], 0)
        words = Ragged.of_sizes(padded, np.maximum(words.sizes, 1))
        anchors = (
            split_on_punctuation(pa.array(self.anchors, pa.string())).hashes().values
        )
        is_anchor = np.asarray(pc.is_in(words.values, pa.array(anchors)))

        text_idx = words.owners
        has_spot = np.zeros(len(words), bool)
        has_spot[
            text_idx[1:][
                is_anchor[:-1] & ~is_anchor[1:] & (text_idx[:-1] == text_idx[1:])
            ]
        ] = True
        spot_positions = np.flatnonzero(is_anchor | ~has_spot[text_idx])
        content_positions = np.append(
            np.flatnonzero(~is_anchor | ~has_spot[text_idx]), len(padded)
        )

        chain_start = np.searchsorted(content_positions, spot_positions, "right")
        text_end = words.offsets[text_idx[spot_positions] + 1]
        signatures = padded[spot_positions]
        for step in range(1, self.chain_length + 1):
            position = content_positions.take(
                chain_start + step * self.spot_distance - 1, mode="clip"
            )
            signatures = combine_hashes(
                signatures, padded.take(position, mode="clip") * (position < text_end)
            )
        truncated = (signatures >> np.uint64(64 - SIGNATURE_BITS)).astype(np.int64)
        return Ragged(
            truncated, np.searchsorted(spot_positions, words.offsets)
        ).as_sets()

    def length_partition(self, fingerprint: Column | str) -> Column:
        """Return the length partition of a fingerprint.

        Partition bounds grow by the inverse threshold, so matches are at most one partition apart.
        """
        growth_factor = 1.001 / self.threshold
        return floor(log(size(fingerprint)) / math.log(growth_factor)).cast("int")

    def sketches(self, sets: Ragged) -> Ragged:
        return sets

    def candidates(
        self, left: Ragged, right: Ragged, min_similarity: np.ndarray
    ) -> np.ndarray:
        return np.ones(min_similarity.shape, bool)


def fingerprint(text: Column | str, index: SpotIndex = SpotIndex()) -> Column:
    """Return the sorted distinct spot signatures of a text.

    Case and punctuation are ignored. If no anchor is followed by a content word, every word is
    treated as an anchor. Null, empty and wordless texts share the same one-signature fingerprint.
    """

    @arrow_udf("array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                index.sets(texts[text_slice]).to_arrow()
                for text_slice in text_slices(texts)
            ]
        )

    return compute_signatures(null_to_empty(text))


def fingerprint_to_hex(signatures: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    The intersection is skipped when the set sizes alone rule out reaching the threshold.
    """
    min_size, max_size = (func(size(left), size(right)) for func in (least, greatest))
    overlap = array(size(array_intersect(left, right)))
    jaccard = transform(overlap, lambda count: count / (min_size + max_size - count))
    thresholded = array_max(F.filter(jaccard, lambda value: value >= threshold))
    return coalesce(when(min_size / max_size >= threshold, thresholded), lit(0.0))


def compare_fingerprints(
    left: Column | str, right: Column | str, index: SpotIndex = SpotIndex()
) -> Column:
    """Return whether two fingerprints are at most one partition apart and meet the threshold."""
    partition_distance = F.abs(
        index.length_partition(left) - index.length_partition(right)
    )
    return (partition_distance <= 1) & (
        jaccard_similarity(left, right, index.threshold) > 0
    )


def match_fingerprints(docs: DataFrame, index: SpotIndex = SpotIndex()) -> DataFrame:
    """Group documents by matching fingerprint. No match is missed; the threshold is inclusive.

    Duplicate rows and rows with a null id are treated as regular documents. Columns other than
    ``doc_id`` and ``text`` are ignored. Returns one row per input row; see `link_documents`.
    """
    return link_documents(docs, index, partial(_build_inverted_index, index))


def _build_inverted_index(index: SpotIndex, members: DataFrame) -> DataFrame:
    """Build an inverted index per length partition using prefix filtering.

    Only a set's rarest signatures are indexed: just enough that any match must share one.
    """
    postings = members.select(
        "member",
        size("sketch").alias("size"),
        index.length_partition("sketch").alias("partition"),
        explode("sketch").alias("signature"),
    )
    with_frequency = with_group_aggregates(
        postings, ["signature"], [F.count("*").alias("sets")], "member"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("member").orderBy("sets", "signature")
    )
    max_unmatched = col("size") - ceil(col("size") * index.threshold - 1e-7)
    prefix_postings = with_frequency.withColumn("rarity", rarity_rank).filter(
        col("rarity") <= max_unmatched + 1
    )
    bucket_keys = [
        xxhash64("signature", col("partition") + offset) for offset in (0, 1)
    ]
    shared_postings = prefix_postings.filter("sets > 1")
    return shared_postings.select(
        "member", explode(array(*bucket_keys)).alias("neighbourhood")
    )
