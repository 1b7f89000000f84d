"""Tests for the shingle Jaccard join and spot signatures against brute-force comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm import spot_signatures as spots
from starmart.llm.jaccard_join import ShingleIndex, drop_near_duplicates, jaccard_join
from starmart.llm.lsh_forest import LshForest
from starmart.llm.overlaps import overlap_counts
from starmart.llm.tables import read_table
from starmart.llm.words import Ragged
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, create_df, sample_dir, collect_tuples


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}


def signatures(text):
    tokens = (text or "").split() or [""]
    is_antecedent = [token in spots.ANTECEDENTS for token in tokens]
    has_signature = any(
        current and not following
        for current, following in zip(is_antecedent, is_antecedent[1:])
    )
    if not has_signature:
        return {tuple(tokens[i : i + 4]) for i in range(len(tokens))}
    return {
        (
            token,
            *[word for word in tokens[i + 1 :] if word not in spots.ANTECEDENTS][:3],
        )
        for i, token in enumerate(tokens)
        if is_antecedent[i]
    }


def cluster_by_brute_force(rows, extract_features, threshold):
    """Return each row's ID, the minimum ID in its cluster and its number of direct matches."""
    feature_sets = [extract_features(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, features in enumerate(feature_sets):
        for j in range(i):
            overlap = len(features & feature_sets[j])
            if overlap and overlap >= threshold * (
                len(features) + len(feature_sets[j]) - overlap
            ):
                link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
    member_ids = [
        {rows[member][0] for member in members} - {None} for members in clusters
    ]
    return [
        (row[0], min(ids, default=None), n)
        for row, ids, n in zip(rows, member_ids, link_counts)
    ]


def generate_near_duplicates(count, length):
    """Generate edited copies of a text, a sliding-window chain and texts with a shared prefix."""
    rng = random.Random(1)
    base, window = (
        [word if i % 3 else "the" for i, word in enumerate(words(seed, length))]
        for seed in "ab"
    )
    token_lists = []
    for step in range(count):
        variant = base[: length - rng.randrange(4)]
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(len(variant))] = rng.choice("xyz")
        window = [*window[6:], "the", *words(step, 5)]
        token_lists += [
            variant,
            window,
            base[: length // 2] + words(-step, rng.randrange(1, 30)),
        ]
    return [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_lists)]


def test_jaccard_join_matches_brute_force_across_many_blocks(as_if_large, spark):
    boundary_rows = [
        (800, generate_text("tie", 44)),
        (801, generate_text("tie", 54)),
        (802, generate_text("tie", 35)),
    ]
    rows = (
        generate_near_duplicates(80, 100)
        + boundary_rows
        + EDGE_CASE_DOCUMENTS
        + [(907, LONG_TEXT.upper() + " more")]
    )
    clusters_df = jaccard_join(create_documents_df(spark, rows), block_members=16)
    expected = cluster_by_brute_force(rows, shingles, Fraction(4, 5))
    assert {(800, 800, 1), (802, 802, 0), (903, 901, 2), (907, 906, 1)} <= set(expected)
    assert_rows_equal(clusters_df.select("doc_id", "class_id", "n_links"), expected)


def test_sample_clusters_match_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    rows = collect_tuples(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = cluster_by_brute_force(rows, shingles, Fraction(4, 5))
    assert_rows_equal(queries.near_duplicate_classes(spark, data_dir), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    extra_rows = [
        (2, generate_text(1, 99)),
        (1, generate_text(1, 100)),
        (None, generate_text(1, 100)),
        (None, "another"),
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS[:-1] + extra_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 4, 6)] + [
        extra_rows[1],
        extra_rows[3],
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()
    assert spots.match_fingerprints(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("target", [0.5, 0.9, 0.99])
def test_lsh_search_reaches_target_recall(target):
    forest = LshForest(trees=6, target_recall=target)
    short_doc_labels, long_doc_labels = (
        forest.labels(
            ShingleIndex().sets(
                pa.array([generate_text(seed, length) for seed in range(600)])
            )
        )
        for length in (44, 54)
    )
    candidates = forest.search(
        short_doc_labels, long_doc_labels, np.full((600, 600), 0.8)
    )
    expected_recall = forest.recall(0.8, forest.shortest_prefix(0.8))
    assert expected_recall >= target and candidates.diagonal().mean() == pytest.approx(
        expected_recall, abs=0.06
    )
    assert candidates.mean() < 0.01
    # Queries with a higher minimum similarity stop deeper in the trees, at a longer prefix.
    assert (
        forest.search(
            short_doc_labels, long_doc_labels, np.full((600, 600), 0.99)
        ).sum()
        <= candidates.sum()
    )


def test_rejects_too_few_trees_for_target_recall():
    with pytest.raises(ValueError, match="target recall"):
        LshForest(trees=2).shortest_prefix(0.8)


def test_overlap_counts_are_exact_for_rare_and_common_features():
    rng = random.Random(2)
    left, right = (
        [{int(rng.paretovariate(0.3)) % 5000 for _ in range(60)} for _ in range(count)]
        for count in (70, 50)
    )
    blocks = (
        Ragged.of_sizes(
            np.array([x for features in sets for x in features]),
            [len(features) for features in sets],
        )
        for sets in (left, right)
    )
    assert overlap_counts(*blocks).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_fingerprint_clusters_match_brute_force(spark):
    rows = generate_near_duplicates(40, 45) + EDGE_CASE_DOCUMENTS
    clusters_df = spots.match_fingerprints(create_documents_df(spark, rows))
    expected = cluster_by_brute_force(rows, signatures, Fraction(1, 2))
    assert_rows_equal(clusters_df.select("doc_id", "class_id", "n_links"), expected)


def test_fingerprints_ignore_surrounding_boilerplate(spark):
    article = "The cat sat down quietly. A dog came by later."
    pairs = [
        (article, f"Home | News | Sport {article.upper()} Imprint | Jobs"),
        (article, "The cat sat down quietly. A bird flew off."),
        (article, "The cat sat down"),
        (None, "?!"),
        ("red | green", "red | blue"),
    ]
    pairs_df = create_df(spark, "a string, b string", pairs)
    fingerprints_df = pairs_df.select(
        *(spots.fingerprint(name).alias(name) for name in "ab")
    )
    similarities = [
        spots.jaccard_similarity("a", "b", threshold) for threshold in (0.0, 0.4)
    ]
    assert collect_tuples(
        fingerprints_df.select(*similarities, spots.compare_fingerprints("a", "b"))
    ) == [
        (1.0, 1.0, True),
        (1 / 3, 0.0, False),
        (0.5, 0.5, True),
        (1.0, 1.0, True),
        (0.0, 0.0, False),
    ]
