"""Exact pairwise comparison of two bounded blocks of sets within a single task."""

from __future__ import annotations

import numpy as np

from starmart.llm.words import Ragged, find_sorted, concat_ranges

# Matrix multiplication is faster for features shared by more than this fraction of the pairs.
DENSITY_THRESHOLD = 1 / 256
FEATURE_BATCH_SIZE = 1024


def min_required_overlap(
    left_size: np.ndarray, right_size: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the minimum overlap for two sets of these sizes to meet the Jaccard threshold."""
    return np.ceil((left_size + right_size) * threshold / (1 + threshold) - 1e-7)


def overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the features that each left set (row) shares with each right set (column)."""
    (left_features, left_postings), (right_features, right_postings) = map(
        _build_inverted_index, (left, right)
    )
    right_indices = find_sorted(right_features, left_features)
    left_indices = np.flatnonzero(right_indices >= 0)
    left_postings = left_postings.take(left_indices)
    right_postings = right_postings.take(right_indices[left_indices])

    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = (
        left_postings.sizes * right_postings.sizes > DENSITY_THRESHOLD * counts.size
    )
    for mask, count_overlaps in (
        (is_dense, _count_overlaps_dense),
        (~is_dense, _count_overlaps_sparse),
    ):
        features = np.flatnonzero(mask)
        for start in range(0, len(features), FEATURE_BATCH_SIZE):
            batch = features[start : start + FEATURE_BATCH_SIZE]
            counts += count_overlaps(
                left_postings.take(batch), right_postings.take(batch), counts.shape
            )
    return counts


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node (numbered from 0) with the smallest node id in its connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def _build_inverted_index(sets: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the sorted distinct features and, for each, a posting list of sets containing it."""
    order = np.argsort(sets.values)
    features = sets.values[order]
    starts = np.flatnonzero(np.concatenate([[True], features[1:] != features[:-1]]))
    return features[starts], Ragged(sets.owners[order], np.append(starts, len(order)))


def _count_overlaps_dense(
    left: Ragged, right: Ragged, shape: tuple[int, int]
) -> np.ndarray:
    left_matrix, right_matrix = (
        np.zeros((len(left), num_sets), np.float32) for num_sets in shape
    )
    left_matrix[left.owners, left.values] = right_matrix[right.owners, right.values] = 1
    return (left_matrix.T @ right_matrix).astype(np.int64)


def _count_overlaps_sparse(
    left: Ragged, right: Ragged, shape: tuple[int, int]
) -> np.ndarray:
    match_counts = right.sizes[left.owners]
    columns = right.values[concat_ranges(right.offsets[left.owners], match_counts)]
    flat_indices = np.repeat(left.values, match_counts) * shape[1] + columns
    return np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)
