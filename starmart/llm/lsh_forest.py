"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

In each tree a set's label is eight one-byte MinHash digits, packed big-endian into one 64-bit key.
The sorted keys then form the tree's prefix trie, in which every node is a contiguous range.
Two sets with Jaccard similarity ``s`` share a prefix of ``k`` digits with probability at least
``s ** k``, independently in every tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from starmart.llm.words import Ragged, mix64, concat_ranges

DEPTH = 8
DIGIT_BITS = 8


@dataclass(frozen=True)
class LshForest:
    """Finds each pair meeting a similarity threshold with probability at least ``target_recall``."""

    trees: int = 48
    target_recall: float = 0.999999
    seed: int = 0

    def labels(self, sets: Ragged) -> np.ndarray:
        """Compute one key per set (row) and tree (column). All sets must be non-empty."""
        values = (sets.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        hash_indices = np.arange(1, self.trees * DEPTH + 1, dtype=np.uint64)
        multipliers = mix64(hash_indices + np.uint64(self.seed << 32)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.empty((len(multipliers), len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, min_hashes):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, sets.offsets[:-1], out=row)
        digits = mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8, order="C")
        return digits.view(">i8").astype(np.int64)

    def recall(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two sets share a ``depth``-digit prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def shortest_prefix(self, threshold: float) -> int:
        """The depth at which even a pair right at the threshold has reached the target recall."""
        for depth in range(DEPTH, 0, -1):
            if self.recall(threshold, depth) >= self.target_recall:
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach the target recall at {threshold}"
        )

    def subtree(self, tree: Column, label: Column, threshold: float) -> Column:
        """Return the bucket key of the subtree that bounds a search from ``label``."""
        dropped_bits = DIGIT_BITS * (DEPTH - self.shortest_prefix(threshold))
        return xxhash64(tree, shiftrightunsigned(label, dropped_bits))

    def search(
        self, queries: np.ndarray, indexed: np.ndarray, min_similarity: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate pairs between queries (rows) and indexed sets (columns).

        All queries start at the leaves and ascend all trees synchronously. Each stops as soon as
        any match it could still be missing would have been found with the target recall.

        Args:
            queries: The `labels` of the query sets.
            indexed: The `labels` of the indexed sets.
            min_similarity: Per pair, a lower bound on its similarity if it is a match, or 1 for a
                pair that can be ignored.
        """
        trie_order = np.argsort(indexed, axis=0).T
        is_candidate = np.zeros(min_similarity.shape, bool)
        active_rows = np.arange(len(queries))
        for depth in range(DEPTH, -1, -1):
            self._mark_subtrees(
                queries, active_rows, indexed, trie_order, depth, is_candidate
            )
            min_unseen_similarity = np.where(
                is_candidate[active_rows], 1, min_similarity[active_rows]
            ).min(axis=1)
            active_rows = active_rows[
                self.recall(min_unseen_similarity, depth) < self.target_recall
            ]
            if not len(active_rows):
                break
        return is_candidate

    def _mark_subtrees(
        self,
        queries: np.ndarray,
        active_rows: np.ndarray,
        indexed: np.ndarray,
        trie_order: np.ndarray,
        depth: int,
        is_candidate: np.ndarray,
    ) -> None:
        """Mark the leaves under each active query's ``depth``-digit prefix, in every tree."""
        dropped_bits = min(DIGIT_BITS * (DEPTH - depth), 63)
        prefixes = (queries[active_rows].T >> dropped_bits) * (depth > 0)
        tries = (np.take_along_axis(indexed.T, trie_order, axis=1) >> dropped_bits) * (
            depth > 0
        )
        for prefix, trie, leaves in zip(prefixes, tries, trie_order):
            starts = trie.searchsorted(prefix)
            sizes = trie.searchsorted(prefix, side="right") - starts
            is_candidate[
                active_rows.repeat(sizes), leaves[concat_ranges(starts, sizes)]
            ] = True
