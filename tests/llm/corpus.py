"""Synthetic test documents: random text and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Column names that the operators use themselves, added to inputs to test for collisions.
CLASHING_NAMES = """
    score threshold rejected toxic text_hash class_id member row digest size tokens window start
    item_id piece length ids sequence_id offset key cell parcel n_tokens license host path rule
    verdict match part run event n_chars
""".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(count)]


def generate_text(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count))


LONG_TEXT = generate_text("long", 200_000)

EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "é 漢字 🙂\x00"),
    (905, "a repeated row"),
    (905, "a repeated row"),
    (None, "a row without an id"),
    (906, LONG_TEXT),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("x")))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = None
) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, plus columns with clashing names."""
    docs_df = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return with_clashing_columns(docs_df.withColumn("lang", lit(lang).cast("string")))


def is_jvm_only_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(
        marker in plan for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
