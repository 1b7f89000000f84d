"""Queries that run each operator with its default settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from starmart.llm.decontamination import contamination_report
from starmart.llm.html_extraction import extract_main_text
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.language_model import fit_language_model, score_documents
from starmart.llm.licenses import read_catalogue, scan_licenses
from starmart.llm.packing import chunk_documents, pack_chunks
from starmart.llm.spot_signatures import match_fingerprints
from starmart.llm.tables import in_fold, read_table
from starmart.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from starmart.llm.url_filter import classify_urls

# Default URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation.

    ``predicted`` uses the default threshold; ``rejected`` uses the per-language threshold.
    """
    held_out = in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = classify_toxicity(read_table(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    calibration_cols = ["lang", "threshold", "rejected"]
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *calibration_cols
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Classify each page URL as allowed or blocked. URLs that match no rule are allowed."""
    rules_table = pa.table(
        [list(column) for column in zip(*rules)], ["host", "path", "verdict"]
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), spark.createDataFrame(rules_table)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, even with different numbers, names or units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, ignoring boilerplate such as menus and ads."""
    classes = match_fingerprints(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def document_licenses(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Detect the known licenses that match all or part of each document.

    ``license_dir`` is an optional directory with the full texts of additional licenses.
    """
    catalogue = read_catalogue(spark, license_dir) if license_dir else None
    return scan_licenses(read_table(spark, data_dir, "documents"), catalogue)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class and link count of each document."""
    classes = jaccard_join(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's placement."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's placement, with its token ids replaced by a checksum."""
    chunks = chunk_documents(docs)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model with one of seven folds held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    score_cols = ["base_score", "score", "perplexity"]
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *count_cols, *score_cols)
