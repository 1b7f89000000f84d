"""Tests for the toxicity classifier. Toxic tokens are synthetic nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries, toxicity
from starmart.llm.tables import read_table
from starmart.llm.text_cnn import CnnSettings, TextCnn
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, create_df, sample_dir, collect_tuples

SMALL_CNN_SETTINGS = CnnSettings(buckets=1 << 16, steps=200)
LABEL_SCHEMA = "doc_id long, toxic int"


def train_model(texts, labels, settings=SMALL_CNN_SETTINGS):
    labels = np.array(labels)
    return TextCnn(settings).fit(
        settings.embedding_rows(pa.array(texts)), labels, labels.mean()
    )


@pytest.fixture(scope="module")
def model():
    texts = [
        f"{generate_text(n, 9)} {'xxgrr' * (n % 2)} {generate_text(-n, 9)}"
        for n in range(300)
    ]
    return train_model(texts, [n % 2 for n in range(300)])


def test_holdout_has_high_recall_and_low_false_positive_rate(spark):
    data_dir = sample_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    assert scores_df.count() == read_table(spark, data_dir, "documents").count()
    holdout_df = scores_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_tuples(holdout_df.select("predicted", "toxic"))
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.02


def test_wide_filters_learn_word_order():
    def make_texts(seeds):
        return [
            f"{generate_text(n, 3)} {'go away' if n % 2 else 'away go'} {generate_text(-n, 3)}"
            for n in seeds
        ]

    word_order_model = train_model(
        make_texts(range(2000)), np.arange(2000) % 2, CnnSettings(buckets=1 << 16)
    )
    scores = word_order_model.probabilities(pa.array(make_texts(range(2000, 2100))))
    assert ((scores > 0.5) == np.arange(100) % 2).mean() > 0.95


def test_scores_cover_end_of_long_text_and_are_batch_independent(model):
    texts = ["kibola", f"{LONG_TEXT} XXGRR!", "", "kibola"]
    batch_scores = model.probabilities(pa.array(texts))
    assert batch_scores[1] > 0.9 and batch_scores[0] < 0.3
    individual_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
    assert batch_scores == pytest.approx(individual_scores, rel=1e-4)


def test_calibrates_threshold_per_language(spark):
    rows = [("en", 0.9, 1), ("en", 0.1, 0), ("de", 0.9, 1), ("de", 0.555, 0)] * 20
    rows += [(None, 0.125, 1), (None, 0.01, 0)] * 20 + [
        ("rare", 0.9, 1),
        ("rare", 0.8, 0),
    ]
    scored_df = create_df(spark, "lang string, score double, toxic int", rows)
    assert_rows_equal(
        toxicity.calibrate_thresholds(scored_df),
        [("en", 0.3), ("de", 0.56), (None, 0.12)],
    )


def test_scores_edge_case_rows_and_drops_only_toxic_ones(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS[:-1], (None, "xxgrr"), (7, "xxgrr"), (7, "xxgrr")]
    docs_df = create_documents_df(spark, rows)
    labels_df = with_clashing_columns(
        create_df(spark, LABEL_SCHEMA, [(7, 1), (7, 0), (None, 1), (901, None)])
    )
    scores = collect_tuples(
        toxicity.classify_toxicity(docs_df, labels_df, model).select("doc_id", "score")
    )
    assert len(scores) == len(rows) and dict(scores)[901] == dict(scores)[902]
    filtered_df = toxicity.drop_toxic(docs_df, labels_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS[:-1])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
def test_rejects_nothing_without_toxic_training_examples(spark, rows):
    docs_df = create_documents_df(spark, rows)
    labels_df = create_df(spark, LABEL_SCHEMA, [(905, 0), (906, None), (5, 1)])
    model = toxicity.fit_toxicity(docs_df, labels_df, settings=SMALL_CNN_SETTINGS)
    scored_df = toxicity.classify_toxicity(docs_df, labels_df, model)
    assert_rows_equal(scored_df.select("score", "rejected"), [(0.0, False)] * len(rows))


def test_training_sample_respects_row_and_word_limits(spark, monkeypatch):
    monkeypatch.setattr(
        TextCnn,
        "fit",
        lambda self, texts, labels, positive_rate: (texts, labels, positive_rate),
    )
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 10)) for n in range(100)]
    )
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, int(n < 20)) for n in range(100)])
    _, sampled_labels, positive_rate = toxicity.fit_toxicity(
        docs_df, labels_df, max_rows_per_class=30
    )
    assert (len(sampled_labels), sampled_labels.sum(), positive_rate) == (50, 20, 0.2)
    assert (
        toxicity.fit_toxicity(docs_df, labels_df, max_words=255)[0].sizes.tolist()
        == [10] * 25
    )
