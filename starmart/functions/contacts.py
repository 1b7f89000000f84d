"""Normalisation rules for names, streets, phone numbers and countries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, regexp_replace, when

from starmart.functions.text import digits, matches, recode, squeeze, strip, title_case

INVALID_PHONE = "Invalid Number"

# Words and phrases removed to shorten official country names.
COUNTRY_STOP_WORDS = (
    "province",
    "republic",
    "democratic",
    "federal",
    "state",
    "united",
    "kingdom",
    "people",
    "of",
    "the",
    ", Republic of",
    ", Democratic Republic of the",
    ", State of",
    ", United Republic of",
)

# Maps simplified names with encoding errors or non-standard spellings to the warehouse's names.
COUNTRY_ALIASES = {
    "Ã land Islands": "Åland Islands",
    "Saint BarthÃ©lemy": "Saint Barthélemy",
    "Viet Nam": "Vietnam",
    "RÃ©union": "Réunion",
    "Lao 's": "Laos",
    "CuraÃ§ao": "Curaçao",
    "CÃ´te d'Ivoire": "Ivory Coast",
    "Taiwan, China": "China",
}

_PHONE_DIGITS = "1?([0-9]{3})([0-9]{3})([0-9]{4})"


def person_name(raw: Column | str) -> Column:
    """Trim and title-case a name, adding a space after each dot and hyphen."""
    return regexp_replace(title_case(strip(raw)), "[.-]", "$0 ")


def street_name(raw: Column | str) -> Column:
    """Title-case a street name and collapse whitespace."""
    return squeeze(title_case(raw))


def phone_number(raw: Column | str) -> Column:
    """Format a ten-digit phone number as ``ddd-ddd-dddd``, dropping an optional country code 1."""
    number = digits(raw)
    formatted = regexp_replace(number, _PHONE_DIGITS, "$1-$2-$3")
    return when(matches(number, _PHONE_DIGITS), formatted).when(
        isnotnull(raw), INVALID_PHONE
    )


def simplify_country(
    raw: Column | str, formalities: Sequence[str] = COUNTRY_STOP_WORDS
) -> Column:
    """Drop remarks in parentheses and formal words: ``Korea, Republic of`` gives ``Korea``.

    A name made of such words alone, like ``United Kingdom``, comes out empty. Pass a shorter
    list to keep it.
    """
    stop_word_pattern = "|".join(rf"\Q{phrase}\E" for phrase in formalities)
    without_parens = regexp_replace(raw, r"\([^)\n]*\)", "")
    return squeeze(
        regexp_replace(without_parens, rf"(?iU)\b(?:{stop_word_pattern})\b", "")
    )


def canonical_country(
    raw: Column | str,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
    formalities: Sequence[str] = COUNTRY_STOP_WORDS,
) -> Column:
    """Simplify a country name and resolve known aliases."""
    return recode(simplify_country(raw, formalities), aliases)
