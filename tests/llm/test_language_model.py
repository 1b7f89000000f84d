"""Tests for Pitman-Yor language model sampling, normalisation and scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm import sql as expected
from starmart.llm.bigram_grid import Grid
from starmart.llm.language_model import (
    INITIAL_PRIOR,
    fit_language_model,
    score_documents,
)
from starmart.llm.seating import Prior
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import assert_rows_equal, run_sql, sample_dir, collect_tuples


def compute_table_count_probabilities(customers, discount, weight):
    """Return the exact table count distribution under the Chinese restaurant process.

    Sums over seating arrangements, adding one customer at a time.
    """
    probs = np.array([0.0, 1.0])
    for n_seated in range(1, customers):
        existing_table_weights = probs * (n_seated - discount * np.arange(len(probs)))
        probs = np.append(existing_table_weights, 0) + np.append(0, probs * weight)
        probs /= probs.sum()
    return probs


@pytest.mark.parametrize(
    ("customers", "weight"), [(1, 5.0), (2, 0.1), (9, 1.5), (64, 4.0)]
)
def test_sampled_table_counts_match_exact_conditional(customers, weight):
    samples = Prior(0.7, 1.0).draw_tables(
        np.random.default_rng(0), np.full(40_000, customers), np.full(40_000, weight)
    )
    frequencies = np.bincount(samples, minlength=customers + 1) / len(samples)
    assert frequencies == pytest.approx(
        compute_table_count_probabilities(customers, 0.7, weight), abs=0.01
    )


@pytest.mark.parametrize(
    ("customers", "weight"), [(65, 0.01), (100, 20), (900, 3), (900, 300)]
)
@pytest.mark.parametrize("discount", [0.3, 0.8])
def test_table_counts_approximate_exact_mean_for_many_customers(
    customers, weight, discount
):
    samples = Prior(discount, 1.0).draw_tables(
        np.random.default_rng(0), np.full(4000, customers), np.full(4000, weight)
    )
    expected_mean = compute_table_count_probabilities(
        customers, discount, weight
    ) @ np.arange(customers + 1)
    assert samples.mean() == pytest.approx(expected_mean, rel=0.06)


def test_singleton_bigrams_match_closed_form_probabilities(spark):
    model = fit_language_model(
        create_documents_df(spark, [(1, "A b")]), burn_in=0, samples=1
    )
    scores_df = score_documents(
        create_documents_df(spark, [(1, "a\tB"), (2, "b new")]), model
    )

    # Three tokens with one table each, plus a fourth vocabulary entry for the unknown token.
    p_unknown = (1 + 0.5 * 3) / (1 + 3) / 4
    p_known = (1 - 0.5) / (1 + 3) + p_unknown
    discount = INITIAL_PRIOR.discount
    strength = INITIAL_PRIOR.strength
    backoff = (strength + discount) / (strength + 1)
    p_seen_bigram = (1 - discount) / (strength + 1) + backoff * p_known
    assert_rows_equal(
        scores_df.drop("perplexity"),
        [
            (1, 3, 3, math.log10(8 / 343), math.log10(p_seen_bigram**3)),
            (
                2,
                3,
                2,
                math.log10(4 / 343),
                math.log10(backoff * p_known * backoff * p_unknown * p_known),
            ),
        ],
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    rng = random.Random(7)
    train_texts = [
        " ".join(rng.choices("aaaab", k=rng.randrange(4))) for _ in range(3000)
    ]
    model = fit_language_model(
        create_documents_df(spark, enumerate(train_texts)), 2, 2, grid=Grid(3)
    )
    eval_texts = [
        "",
        *"abz",
        *(f"{first} {second}" for first in "abz" for second in "abz"),
    ]
    scores_df = score_documents(
        create_documents_df(spark, enumerate(eval_texts)), model, waves=2
    ).orderBy("doc_id")
    p_empty, p_one_word, p_two_words = np.split(
        10 ** np.array(collect_tuples(scores_df.select("score"))).ravel(), [1, 4]
    )
    # Appending a word multiplies a text's probability by a factor that depends on its last word.
    transitions = p_two_words.reshape(3, 3) / p_one_word[:, None]
    assert p_empty[0] + (
        p_one_word @ np.linalg.inv(np.eye(3) - transitions)
    ).sum() == pytest.approx(1)


def test_counts_and_scores_edge_case_documents(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = fit_language_model(docs_df, burn_in=0, samples=1, grid=Grid(2))
    token_counts = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        token_counts[doc_id] += len((text or "").split()) + 1
    assert model.train_tokens == token_counts.total()
    scores_df = score_documents(docs_df, model).selectExpr(
        "doc_id", "n_known", "abs(score) < 1e7"
    )
    assert_rows_equal(
        scores_df, [(*id_and_count, True) for id_and_count in token_counts.items()]
    )
    assert score_documents(create_documents_df(spark, []), model).isEmpty()


def test_model_fit_on_empty_corpus_has_only_unknown_token(spark):
    model = fit_language_model(create_documents_df(spark, []), burn_in=2, samples=1)
    assert_rows_equal(
        score_documents(create_documents_df(spark, [(1, "a")]), model),
        [(1, 2, 0, 0.0, 0.0, 1.0)],
    )


def test_sample_counts_match_sql_and_held_out_scores_beat_baseline(spark):
    data_dir = sample_dir("sf0.01")
    actual_pdf = (
        queries.language_model_scores(spark, data_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    expected_pdf = (
        run_sql(expected.ADD_ONE_SCORES, data_dir).sort_by("doc_id").to_pandas()
    )
    assert np.allclose(
        actual_pdf[expected_pdf.columns].to_numpy(float),
        expected_pdf.to_numpy(float),
        rtol=1e-9,
    )
    held_out_pdf = actual_pdf[actual_pdf.held_out]
    assert held_out_pdf.score.sum() > 0.95 * held_out_pdf.base_score.sum()
