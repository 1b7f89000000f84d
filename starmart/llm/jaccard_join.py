"""N-gram Jaccard join: near-duplicate detection using word shingles and a MinHash LSH forest.

The forest is partitioned by subtree, using the shortest prefix a search can need as the
neighbourhood key. Within a tile, each query ascends the sorted tries only as far as needed to meet
its recall target. Every candidate is verified on the full shingle sets; candidates are not capped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    lit,
    nullif,
    posexplode,
    struct,
)

from starmart.llm.lsh_forest import LshForest
from starmart.llm.set_join import MAX_BLOCK_MEMBERS, link_documents
from starmart.llm.tables import keep_documents, exclude_documents
from starmart.llm.words import Ragged, combine_hashes, concat_ranges, split_on_space
from starmart.storage import materialize


@dataclass(frozen=True)
class ShingleIndex:
    """LSH forest index over sets of word shingles, each ``shingle_words`` words long."""

    shingle_words: int = 5
    threshold: float = 0.8
    forest: LshForest = LshForest()

    def sets(self, texts: pa.Array) -> Ragged:
        words = split_on_space(texts).hashes()
        sizes = np.maximum(words.sizes, self.shingle_words)
        padded = Ragged.of_sizes(np.zeros(sizes.sum(), np.uint64), sizes)
        padded.values[concat_ranges(padded.offsets[:-1], words.sizes)] = words.values
        shingles = padded.values
        for offset in range(1, self.shingle_words):
            shingles = combine_hashes(shingles[:-1], padded.values[offset:])
        counts = sizes - self.shingle_words + 1
        return Ragged.of_sizes(
            shingles[concat_ranges(padded.offsets[:-1], counts)], counts
        ).as_sets()

    def sketches(self, sets: Ragged) -> Ragged:
        labels = self.forest.labels(sets)
        return Ragged.of_sizes(labels.ravel(), np.full(len(sets), self.forest.trees))

    def candidates(
        self, left: Ragged, right: Ragged, min_similarity: np.ndarray
    ) -> np.ndarray:
        queries, indexed = (
            side.values.reshape(len(side), -1) for side in (left, right)
        )
        return self.forest.search(queries, indexed, min_similarity)


def jaccard_join(
    docs: DataFrame,
    index: ShingleIndex = ShingleIndex(),
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Self-join documents on the Jaccard similarity of their word shingles.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size
    forms a single shingle, so it only matches equal texts; null and blank texts are duplicates of
    each other. The threshold is inclusive. Duplicate rows and rows with a null id are treated as
    ordinary documents. Columns other than ``doc_id`` and ``text`` are ignored.

    Returns:
        One row per input row, as described in `link_documents`.
    """

    def assign_subtrees(members: DataFrame) -> DataFrame:
        labels = members.select("member", posexplode("sketch").alias("tree", "label"))
        subtree = index.forest.subtree(col("tree"), col("label"), index.threshold)
        return labels.select("member", subtree.alias("neighbourhood"))

    return link_documents(docs, index, assign_subtrees, block_members)


def drop_near_duplicates(
    docs: DataFrame, index: ShingleIndex = ShingleIndex()
) -> DataFrame:
    """Keep only the row with the lowest id in each `jaccard_join` cluster, with all its columns."""
    by_document = jaccard_join(docs, index).groupBy("doc_id", "text_hash")
    counts = by_document.agg(
        count("*").alias("rows"), count_if("is_representative").alias("kept")
    )
    duplicate_keys = materialize(counts.filter("kept < rows"))
    unique_docs = exclude_documents(docs, duplicate_keys)
    # Representatives sharing an id and text with a duplicate were excluded too; restore one of each.
    duplicated_representatives = duplicate_keys.filter("kept > 0")
    if duplicated_representatives.isEmpty():
        return unique_docs
    grouped = keep_documents(docs, duplicated_representatives).groupBy(
        "doc_id", nullif("text", lit(""))
    )
    return unique_docs.union(
        grouped.agg(first(struct("*")).alias("row")).select("row.*")
    )
