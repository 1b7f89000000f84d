"""Template-based benchmark decontamination that also detects questions with changed parameters.

Documents and benchmark items are normalised to templates, with typed placeholders (slots) for
numbers, names and units. Each sliding window of a template is hashed and joined to the benchmark's
windows. Hits with the same alignment are merged into a passage, whose slot values must map one to
one: values repeated in the item must be repeated in the document, and distinct values must stay
distinct. Uses only built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.tables import (
    join_materialized,
    null_to_empty,
    text_hash,
    exclude_documents,
)
from starmart.operators.joins import lookup_join
from starmart.storage import materialize

# Units of currency, length, mass, volume and time, plus percentages and degrees.
UNITS = tuple("""
    $ € £ ¥ dollar dollars cent cents euro euros pound pounds yen
    mm cm km meter meters metre metres centimeter centimeters kilometer kilometers
    inch inches foot feet ft yard yards mile miles mph
    mg kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    seconds minute minutes hour hours day days week weeks month months year years
    % percent ° degree degrees
    """.split())

# Numbers that are written as one word.
NUMBER_WORDS = tuple("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
    """.split())

# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_OPENERS = tuple("""
    after an and are as at before but by each every for from he her his how if in is it its of on
    she so that the their then there these they this to was we what when where which who why with
    das der die ein eine und wie de des en et la le les un une el las los que una
    """.split())

# Matches a number, a Chinese or Japanese character, a word, or a unit symbol.
TOKEN = r"[0-9]++(?:[.,][0-9]++)*+|[぀-鿿]|[\p{L}\p{M}&&[^぀-鿿]]++|[$€£¥%°]"
CAPITALISED = r"^\p{Lu}\p{M}*+\p{Ll}"


@dataclass(frozen=True)
class TemplateRules:
    """Slot vocabularies and thresholds for leak detection.

    Attributes:
        window: Tokens per hashed window. A shorter item forms a single window.
        min_tokens: Minimum item tokens a passage must cover. A shorter item must match in full.
        min_item_tokens: Minimum item length. Shorter items are skipped because they occur in
            clean text by chance.
        min_consistency: Minimum fraction of a passage's slot value pairs that map one to one.
        min_fixed_share: Minimum fraction of non-slot tokens in a passage with changed slots.
            Prevents unrelated tables of numbers from matching each other.
        copy_share: Fraction of unchanged tokens at which a passage is flagged as a leak
            regardless of the slot checks.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.8
    min_fixed_share: float = 0.4
    copy_share: float = 0.9
    number_words: Sequence[str] = NUMBER_WORDS
    units: Sequence[str] = UNITS
    sentence_openers: Sequence[str] = SENTENCE_OPENERS

    def template(self, tokens: Column, with_names: bool = True) -> Column:
        """Build a template by applying `shape` to every token."""
        return transform(tokens, lambda token: self.shape(token, with_names))

    def shape(self, token: Column, with_names: bool = True) -> Column:
        """Map a slot token to ``<number>``, ``<unit>`` or ``<name>``; lowercase any other token."""
        lower = F.lower(token)
        is_number = token.between("0", ":") | lower.isin(*self.number_words)
        slot = when(is_number, "<number>").when(lower.isin(*self.units), "<unit>")
        if with_names:
            is_name = token.rlike(CAPITALISED) & ~lower.isin(*self.sentence_openers)
            slot = slot.when(is_name, "<name>")
        return slot.otherwise(lower)


def tokenize(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(TOKEN), 0)


def find_leaked_passages(
    docs: DataFrame, benchmark: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Find passages that match benchmark items, either verbatim or with changed parameters.

    Punctuation and whitespace are ignored, and verbatim copies match case-insensitively. A slot is
    a single token, so replacing a name with one that has more tokens splits the passage in two.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        benchmark: ``item_id`` and ``text``; other columns are ignored.

    Returns:
        One row per passage: ``doc_id``, ``text_hash``, ``item_id``, ``first_token`` (zero-based
        offset in the document), ``matched_tokens``, ``item_tokens``, ``changed_slots`` and
        ``consistency``. Null and empty texts match nothing, null ids are preserved, and duplicate
        rows in either input do not produce duplicate passages.
    """
    index = materialize(_build_benchmark_windows(benchmark, rules))
    widths = sorted(row.width for row in index.select("width").distinct().collect())
    benchmark_hashes = materialize(index.select("window").distinct())

    tokenised = docs.select("doc_id", text_hash(), tokenize("text").alias("tokens"))
    width = explode(lit(widths or [rules.window]))
    templates = _build_template_variants(tokenised, rules).withColumn("width", width)
    offset = col("start").alias("at")
    doc_tokens = _slice_window("tokens").alias("found")
    windows = _explode_windows(templates, rules).select(
        "doc_id", "text_hash", "window", offset, doc_tokens
    )
    hits = materialize(join_materialized(windows, benchmark_hashes, "window"))
    return _merge_and_evaluate_hits(
        lookup_join(hits, index, ["window"], "inner"), rules
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Aggregate `find_leaked_passages` to one row per document, omitting clean documents.

    Returns:
        ``doc_id``, the sorted ``item_ids``, the number of ``passages``, their total
        ``matched_tokens``, and whether any of them is ``reparameterised``.
    """
    by_document = find_leaked_passages(docs, benchmark, rules).groupBy(
        "doc_id", "text_hash"
    )
    return by_document.agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        count("*").alias("passages"),
        F.sum("matched_tokens").alias("matched_tokens"),
        expr("bool_or(changed_slots > 0) AS reparameterised"),
    ).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Drop documents flagged by `find_leaked_passages`, preserving all columns."""
    leaks = find_leaked_passages(docs, benchmark, rules)
    return exclude_documents(docs, leaks.select("doc_id", "text_hash").distinct())


def _build_benchmark_windows(benchmark: DataFrame, rules: TemplateRules) -> DataFrame:
    """Build the hashed windows of each benchmark item, with and without name slots."""
    items = benchmark.select("item_id", tokenize("text").alias("tokens"))
    variants = (
        rules.template(col("tokens"), with_names) for with_names in (True, False)
    )
    templates = items.filter(size("tokens") >= rules.min_item_tokens).withColumns(
        {
            "width": least(size("tokens"), lit(rules.window)),
            "template": explode(array(*variants)),
        }
    )
    hashed = templates.withColumn(
        "shapes", transform("template", lambda shape: xxhash64(shape))
    )
    return (
        _explode_windows(hashed, rules)
        .select(
            "item_id",
            size("tokens").alias("item_tokens"),
            "width",
            "start",
            "window",
            _slice_window("tokens").alias("expected"),
            _slice_window("template").alias("template"),
        )
        .distinct()
    )


def _build_template_variants(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Emit two rows of hashed ``shapes`` per document, one with name slots and one without.

    Names are detected only by capitalisation, so a copy with different casing matches only the
    variant without name slots.
    """

    def hash_with_names(token: Column, hashed: Column) -> Column:
        # Most tokens start with a-z and are identical in both variants, so reuse their hash.
        return when(token.between("a", "{"), hashed).otherwise(
            xxhash64(rules.shape(token))
        )

    base_hashes = transform(
        "tokens", lambda token: xxhash64(rules.shape(token, with_names=False))
    )
    variants = array(zip_with("tokens", "nameless", hash_with_names), "nameless")
    return docs.withColumn("nameless", base_hashes).withColumn(
        "shapes", explode(variants)
    )


def _explode_windows(df: DataFrame, rules: TemplateRules) -> DataFrame:
    """Emit a row per sliding window of ``width`` shapes, with its ``start`` and ``window`` hash."""
    max_start = size("shapes") - col("width")
    exploded = df.withColumn(
        "start", explode(when(max_start >= 0, sequence(lit(0), max_start)))
    )
    shapes = [
        when(col("width") > offset, col("shapes")[col("start") + offset])
        for offset in range(rules.window)
    ]
    return exploded.withColumn("window", xxhash64(*shapes))


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("start") + 1, col("width"))


def _merge_and_evaluate_hits(hits: DataFrame, rules: TemplateRules) -> DataFrame:
    """Merge hits with the same alignment into passages and keep those that qualify as leaks.

    The number of hits per alignment is bounded by the item's length.
    """
    aligned_tokens = transform(
        "template",
        lambda shape, offset: struct(
            (col("start") + offset).alias("place"),
            F.lower(col("expected")[offset]).alias("expected"),
            F.lower(col("found")[offset]).alias("found"),
            shape.startswith("<").alias("is_slot"),
        ),
    )
    alignment = (col("at") - col("start")).alias("alignment")
    passages = hits.groupBy(
        "doc_id", "text_hash", "item_id", "item_tokens", alignment
    ).agg(
        F.min("at").alias("first_token"),
        array_distinct(flatten(collect_list(aligned_tokens))).alias("tokens"),
    )

    def count_distinct(value_expr: str, condition: str = "true") -> Column:
        filter_expr = f"filter(tokens, t -> {condition})"
        return expr(
            f"size(array_distinct(transform({filter_expr}, t -> {value_expr})))"
        )

    one_to_one = least(
        count_distinct("t.expected", "t.is_slot"),
        count_distinct("t.found", "t.is_slot"),
    )
    consistency = try_divide(
        one_to_one, count_distinct("(t.expected, t.found)", "t.is_slot")
    )
    scored = passages.withColumns(
        {
            "matched_tokens": count_distinct("t.place"),
            "slots": count_distinct("t.place", "t.is_slot"),
            "changed_slots": count_distinct("t.place", "t.expected <> t.found"),
            "consistency": coalesce(consistency, lit(1.0)),
        }
    )
    matched = col("matched_tokens")
    required = least("item_tokens", lit(rules.min_tokens))
    is_copy = matched - col("changed_slots") >= greatest(
        required, rules.copy_share * matched
    )
    is_variant = (
        (matched >= required)
        & (col("consistency") >= rules.min_consistency)
        & (matched - col("slots") >= rules.min_fixed_share * matched)
    )
    return scored.filter(is_copy | is_variant).drop("alignment", "tokens", "slots")
