"""Toxicity filtering with a CNN classifier and per-language thresholds.

Only model training uses a sample. Scoring is a single pass that does not shuffle the text, and
thresholds are calibrated on a score histogram of all labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from starmart.llm.tables import (
    hash_sample,
    join_materialized,
    null_to_empty,
    small_arrow_batches,
    text_hash,
    exclude_documents,
)
from starmart.llm.text_cnn import CnnSettings, TextCnn
from starmart.llm.words import Ragged, text_slices
from starmart.operators.columns import union_shards
from starmart.storage import ScratchDir, materialize

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100
# Languages with fewer examples than this in either class use the default threshold.
MIN_EXAMPLES_PER_CLASS = 20


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn | None = None,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each document's full text and classify it using its language's threshold.

    Args:
        docs: ``doc_id``, ``text`` and ``lang``. Other columns are ignored.
        labels: ``doc_id`` and ``toxic`` (0 or 1), used for training and calibration.
        model: A fitted model. Defaults to calling `fit_toxicity` on ``docs`` and ``labels``.

    Returns:
        One row per input row, including duplicates: ``doc_id``, ``text_hash``, ``lang``, ``score``
        (0 to 1, based only on the text), ``threshold`` and ``rejected`` (``score >= threshold``).
        Null text is scored as empty, and a null language forms its own group. If there are no
        toxic examples, every score is 0.
    """
    model = model or fit_toxicity(docs, labels)
    score = toxicity_score(model, "text").alias("score")
    scores = docs.select("doc_id", text_hash(), col("lang").cast("string"), score)
    with small_arrow_batches(docs.sparkSession):
        scores = materialize(scores)
    labelled = scores.join(_deduplicate_labels(labels), "doc_id")
    thresholds = calibrate_thresholds(labelled, default_threshold)
    lang_hash = xxhash64("lang").alias("language")
    lookup = materialize(thresholds.select(lang_hash, "threshold"))
    threshold = coalesce("threshold", lit(default_threshold))
    rejected = (col("score") >= threshold).alias("rejected")
    joined = join_materialized(
        scores.withColumn("language", lang_hash), lookup, "language", "left"
    )
    return joined.select(*scores.columns, threshold.alias("threshold"), rejected)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Drop the rows rejected by `classify_toxicity`, preserving all input columns."""
    return exclude_documents(
        docs, classify_toxicity(docs, labels, model).filter("rejected")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 5_000,
    max_words: int = 6_000_000,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train the classifier on a bounded, hash-based sample of untruncated labelled texts.

    Texts are deduplicated, and null labels and ids are ignored. A text with conflicting labels is
    treated as toxic.

    Args:
        max_rows_per_class: Maximum number of documents sampled from each class (toxic and clean).
        max_words: Maximum total word count of the sampled texts, which are taken in hash order.
            This bounds training memory, at eight bytes per word.
    """
    doc_labels = _deduplicate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )

    @arrow_udf("array<long>")
    def embedding_rows(texts: pa.Array) -> pa.Array:
        parts = (settings.embedding_rows(texts[chunk]) for chunk in text_slices(texts))
        return pa.concat_arrays([part.to_arrow() for part in parts])

    with ScratchDir(docs.sparkSession) as scratch:
        doc_labels = scratch.store(doc_labels)
        toxic_rate = doc_labels.agg(avg("toxic")).first()[0]
        class_dfs = (doc_labels.filter(col("toxic") == label) for label in (0, 1))
        sample_ids = union_shards(
            hash_sample(df, max_rows_per_class, "doc_id") for df in class_dfs
        )
        texts = docs.select("doc_id", null_to_empty("text").alias("text"))
        by_text = texts.join(broadcast(sample_ids), "doc_id").groupBy("text")
        sample = by_text.agg(F.max("toxic").alias("toxic")).select(
            text_hash(), "toxic", embedding_rows("text").alias("words")
        )
        examples = _collect_within_word_limit(scratch.store(sample), max_words)
    words = Ragged.from_arrow(examples["words"])
    return TextCnn(settings).fit(words, examples["toxic"].to_numpy(), toxic_rate)


def toxicity_score(model: TextCnn, text: Column | str) -> Column:
    """Return a column of toxicity probabilities. Spark broadcasts the fixed-size model."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.probabilities(texts[chunk]) for chunk in text_slices(texts)]
        return pa.array(np.concatenate(parts))

    return score(null_to_empty(text))


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximises F1 against ``toxic`` for each ``lang``.

    Ties are broken by distance to the default. Languages with too few examples are omitted. Rows
    are pre-aggregated into a histogram before the shuffle.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", "toxic", score_bin).count()
    grid = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    counts = grid.groupBy("lang", "cut").agg(
        expr("sum(count * toxic) AS toxic_rows"),
        expr("sum(count * (1 - toxic)) AS clean_rows"),
        expr("sum(if(step >= cut, count, 0)) AS rejected_rows"),
        expr("sum(if(step >= cut, count * toxic, 0)) AS caught_rows"),
    )
    threshold = col("cut") / THRESHOLD_STEPS
    f1 = expr("2 * caught_rows / (toxic_rows + rejected_rows)")
    rank_window = Window.partitionBy("lang").orderBy(
        f1.desc(), F.abs(threshold - default), "cut"
    )
    return (
        counts.filter(least("toxic_rows", "clean_rows") >= MIN_EXAMPLES_PER_CLASS)
        .withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .select("lang", threshold.alias("threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _collect_within_word_limit(sample: DataFrame, max_words: int) -> pa.Table:
    """Collect sampled texts to the driver in hash order, up to ``max_words`` words in total."""
    eligible = sample.filter(size("words") <= max_words)
    sizes = eligible.select("text_hash", size("words").alias("size")).toArrow()
    sizes = sizes.sort_by("text_hash")
    cutoff = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_words, side="right")
    )
    if cutoff < len(sizes):
        eligible = eligible.filter(
            col("text_hash") < sizes["text_hash"][cutoff].as_py()
        )
    return eligible.toArrow().sort_by("text_hash")
