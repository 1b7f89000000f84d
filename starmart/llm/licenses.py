"""License detection by canonical digest: identical wording has the same hash in any layout.

Case, punctuation, whitespace, list numbers, copyright lines and spelling variants are normalized in
both documents and known licenses. Each full text is hashed and joined to the known digests, as is
each paragraph and line, to find embedded notices. Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    url_decode,
    when,
)

from starmart.llm.known_licenses import known_licenses
from starmart.llm.tables import join_materialized, null_to_empty, text_hash
from starmart.storage import materialize

# Maps spellings (or stems) that are equivalent in license text to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "https:": "http:",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# A copyright line with a symbol, year or placeholder, and any "all rights reserved" right after it.
COPYRIGHT_LINE = (
    r"(?:copyright\h*+(?:\(c\)|©|[0-9<\[{])|\(c\)\h*+[0-9]{4}|©).*+"
    r"(?:\n[^\p{L}\n]*+all rights reserved)?"
)
LIST_NUMBER = r"[0-9]{1,2}[.)](?=\h)"
LINE_PREFIX = r"[^\p{L}\p{N}(©\n]*+"
# A number after one of these words is part of the sentence, even if it wraps onto a new line.
CROSS_REFERENCE_WORD = r"(?:article|clause|paragraph|section|version)s?"
LIST_ITEM = rf"(?={LINE_PREFIX}[0-9])(?<!{CROSS_REFERENCE_WORD}[ \r]{{0,2}}\n){LINE_PREFIX}{LIST_NUMBER}"
LINE_NOISE = rf"\n(?:{LINE_PREFIX}{COPYRIGHT_LINE}|{LIST_ITEM})"


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect the known licenses that each document equals or contains. Wording must match exactly.

    Lines that start like a copyright notice are dropped, as are leading list numbers unless they
    follow a word such as "section". Otherwise layout does not affect matching.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        catalogue: ``license`` and ``text``; defaults to `default_catalogue`. Licenses with the same
            wording are deduplicated to the smallest identifier, and rows whose normalized text is
            empty are ignored.

    Returns:
        Per document: ``doc_id``, the ``digest`` (SHA-256) of its canonical text, the ``license``
        matching the full text (or null), and the sorted ``licenses`` matched at any level. Null
        text is treated as empty and has no matches. Rows are deduplicated, and null ids are kept.
    """
    if catalogue is None:
        catalogue = default_catalogue(docs.sparkSession)
    license_texts = catalogue.select(
        "license", _join_lines(_normalize_lines("text")).alias("wording")
    )
    by_digest = license_texts.filter("wording <> ''").groupBy(_digest("wording"))
    known_digests = materialize(by_digest.agg(F.min("license").alias("license")))

    normalized_docs = docs.select(
        "doc_id", text_hash(), _normalize_lines("text").alias("lines")
    )
    paragraphs = when(col("lines").contains("\n\n"), split("lines", "\n\n"))
    paragraphs_and_lines = concat(coalesce(paragraphs, array()), split("lines", "\n"))
    segments = posexplode(
        concat(array("lines"), array_remove(paragraphs_and_lines, ""))
    )
    segment_digests = normalized_docs.select(
        "doc_id", "text_hash", segments.alias("place", "unit")
    ).select("doc_id", "text_hash", "place", _digest(_join_lines(col("unit"))))
    is_full_text = col("place") == 0
    matches = join_materialized(
        segment_digests, known_digests, "digest", "left"
    ).filter(is_full_text | isnotnull("license"))
    return (
        matches.groupBy("doc_id", "text_hash")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            F.max(when(is_full_text, col("license"))).alias("license"),
            array_sort(collect_set("license")).alias("licenses"),
        )
        .drop("text_hash")
    )


def default_catalogue(spark: SparkSession) -> DataFrame:
    licenses, texts = zip(*known_licenses())
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read one full license text per file in ``directory`` and union with `default_catalogue`.

    The file name without ``.txt`` or ``.md`` is the identifier, as in the SPDX license list.
    """
    files = spark.read.text(directory, wholetext=True)
    # The file name is URI-encoded. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(_replace(col("_metadata.file_name"), "+", "%2B"))
    license_id = regexp_replace(file_name, r"\.(?:txt|md)\z", "").alias("license")
    license_texts = files.select(license_id, col("value").alias("text"))
    return default_catalogue(spark).unionByName(license_texts)


def _normalize_lines(text_col: str) -> Column:
    """Normalize case and spelling, keeping only significant letters, digits and line breaks."""
    lowercased = concat(lit("\n"), lower(null_to_empty(text_col)))
    cleaned = regexp_replace(lowercased, LINE_NOISE, "\n")
    normalized = reduce(
        lambda acc, pair: _replace(acc, *pair), SPELLING_VARIANTS.items(), cleaned
    )
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n]++", "")


def _join_lines(lines: Column) -> Column:
    return _replace(_replace(lines, "\n", ""), "copyrightowner", "copyrightholder")


def _digest(text: Column | str) -> Column:
    return sha2(text, 256).alias("digest")


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
