"""The cleaning rules as DuckDB expressions.

Each ``sql`` module is a simple reference implementation of the jobs in its package and is not
meant to scale. The tests run both and compare results; the jobs never use these modules.
"""

from __future__ import annotations

from collections.abc import Mapping

from starmart.functions.contacts import COUNTRY_ALIASES, COUNTRY_STOP_WORDS

_SPACE = r"[\t-\r\x{85}\pZ]"
_WORD = r"[\pL\pN_]"

DATE_FORMATS = {
    "iso_date": (r"\d{4}-\d\d-\d\d", ["%Y-%m-%d"]),
    "iso_timestamp": (
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d",
        ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"],
    ),
    "year_first": (r"\d{4}/\d\d?/\d\d?", ["%Y/%m/%d"]),
    "month_first": (r"\d\d?/\d\d?/\d{4}", ["%m/%d/%Y"]),
}


def with_ctes(body: str, **inputs: str) -> str:
    """Build a query that exposes each of ``inputs`` to ``body`` as a named CTE."""
    ctes = ",\n".join(f"{name} AS ({query})" for name, query in inputs.items())
    return f"WITH {ctes}\nSELECT * FROM ({body})"


def string_literal_sql(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def map_values_sql(
    key: str, mapping: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    branches = " ".join(
        f"WHEN {string_literal_sql(old)} THEN {string_literal_sql(new)}"
        for old, new in mapping.items()
    )
    return f"CASE {key} {branches} ELSE {otherwise} END"


def trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def collapse_whitespace_sql(text: str) -> str:
    return trim_sql(f"regexp_replace({text}, '{_SPACE}+', ' ', 'g')")


def extract_digits_sql(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def capitalize_sql(text: str) -> str:
    return f"(upper(left({text}, 1)) || lower(substr({text}, 2)))"


def replace_tokens_sql(text: str, pattern: str, replacement: str) -> str:
    """Tokenize by ``pattern`` and replace each token, bound as ``part`` with 1-based index ``n``."""
    parts = f"list_transform(regexp_extract_all({text}, '{pattern}'), lambda part, n: {replacement})"
    return f"if({text} = '', '', array_to_string({parts}, ''))"


def title_case_sql(text: str) -> str:
    return replace_tokens_sql(text, r"\pL+|\PL+", capitalize_sql("part"))


def sentence_case_sql(text: str) -> str:
    return replace_tokens_sql(
        capitalize_sql(text), f"(?s){_WORD}+|.", "if(part = 'i', 'I', part)"
    )


def customer_id_sql(text: str) -> str:
    normalized = f"regexp_replace(upper(replace(replace({text}, ' ', ''), '-', '')), '^USER', 'U')"
    return f"if(starts_with({normalized}, 'U'), {normalized}, 'U' || {normalized})"


def parse_timestamp_sql(text: str) -> str:
    branches = " ".join(
        f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, {formats})"
        for pattern, formats in DATE_FORMATS.values()
    )
    return f"CASE WHEN contains({text}, '0000') THEN NULL {branches} END"


def normalize_country_sql(text: str) -> str:
    # DuckDB's regex word boundary is ASCII-only, so wrap words in marker brackets instead.
    stop_word_pattern = "|".join(
        " ".join(word if word == "," else f"⟦{word}⟧" for word in phrase.split())
        for phrase in COUNTRY_STOP_WORDS
    )
    without_parens = rf"regexp_replace({text}, '\([^)\n]*\)', '', 'g')"
    bracketed = rf"replace(regexp_replace({without_parens}, '{_WORD}+', '⟦\0⟧', 'g'), '⟧,', '⟧⟧,')"
    without_stop_words = f"regexp_replace({bracketed}, '{stop_word_pattern.replace(',', '⟧,')}', '', 'gi')"
    normalized = collapse_whitespace_sql(f"translate({without_stop_words}, '⟦⟧', '')")
    return f"[{map_values_sql('simple', COUNTRY_ALIASES, 'simple')} FOR simple IN [{normalized}]][1]"
