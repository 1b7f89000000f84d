"""Whitespace, casing and lookup functions for free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

# Unicode White_Space characters. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that is safe for initcap: case mappings are one-to-one and only spaces precede words.
_PLAIN_WORD = "[A-Za-zÀ-ÖØ-Þà-öø-ÿЀ-џ]*+"
_SPACED_WORDS = rf"{_PLAIN_WORD}(?: {_PLAIN_WORD}|[\p{{Punct}}\d\t\n\xa0]++)*+"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Strip the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def remove_quotes(text: Column | str) -> Column:
    """Remove all double quotes."""
    return replace(text, lit('"'))


def upper_text(text: Column | str) -> Column:
    """Strip the text and convert it to uppercase."""
    return upper(strip(text))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of letters: ``o'neil 3RD`` becomes ``O'Neil 3Rd``.

    ``initcap`` only splits words on spaces, so it is used as a fast path where that is enough.
    """
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    cased = transform(
        tokens,
        lambda token: when(matches(token, r"\p{L}+"), capitalize(token)).otherwise(
            token
        ),
    )
    return when(matches(text, _SPACED_WORDS), initcap(text)).otherwise(
        array_join(cased, "")
    )


def sentence_case(text: Column | str) -> Column:
    """Capitalize the text as one sentence, keeping the pronoun ``I`` uppercase."""
    return regexp_replace(
        capitalize(text), r"(?<![\p{L}\p{N}_])i(?![\p{L}\p{N}_])", "I"
    )


def first_word_case(text: Column | str) -> Column:
    """Normalize whitespace and capitalize the first word, leaving the others unchanged."""
    words = squeeze(text)
    return concat(
        capitalize(substring_index(words, " ", 1)), regexp_extract(words, " .*", 0)
    )


def header_name(header: Column | str) -> Column:
    """Normalize a file header to a column name: `` Order Id`` becomes ``order_id``."""
    return translate(lower(strip(header)), " ", "_")


def look_up(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small literal map, returning null if it is not found."""
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(lookup_map, key)


def recode(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches and leave all other values unchanged."""
    return coalesce(look_up(text, replacements), text)
