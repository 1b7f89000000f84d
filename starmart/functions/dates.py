"""Parse and normalize dates in the formats the departments are known to use.

Timestamps are timezone-naive and are never converted through the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    translate,
    trim,
    when,
)

from starmart.functions.text import matches

INVALID_DATE = "Invalid Data"


class DateFormat(NamedTuple):
    """A named date regex, with an optional replacement that reorders it to year-month-day."""

    name: str
    pattern: str
    as_iso: str | None = None


_YEAR = "((?!0000)[0-9]{4})"
_ONE_OR_TWO_DIGITS = "([0-9]{1,2})"

SUPPORTED_DATE_FORMATS = (
    DateFormat("iso_date", rf"{_YEAR}-\d\d-\d\d"),
    DateFormat("iso_timestamp", rf"{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"),
    DateFormat(
        "year_first", f"{_YEAR}/{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}", "$1-$2-$3"
    ),
    DateFormat(
        "month_first", f"{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}/{_YEAR}", "$3-$1-$2"
    ),
)
TIMESTAMP_FORMATS = tuple(fmt for fmt in SUPPORTED_DATE_FORMATS if ":" in fmt.pattern)


def parse_timestamp(
    raw: Column | str, formats: Sequence[DateFormat] = SUPPORTED_DATE_FORMATS
) -> Column:
    """Parse a timestamp, defaulting to midnight; null if invalid or not in one of ``formats``."""
    iso_candidates = (
        when(
            matches(raw, fmt.pattern),
            regexp_replace(raw, fmt.pattern, fmt.as_iso) if fmt.as_iso else trim(raw),
        )
        for fmt in formats
    )
    return coalesce(*iso_candidates).try_cast("timestamp_ntz")


def coerce_date(
    raw: Column | str, formats: Sequence[DateFormat] = SUPPORTED_DATE_FORMATS
) -> Column:
    """Parse a string as a date, returning null on failure."""
    return parse_timestamp(raw, formats).cast("date")


def date_form(
    raw: Column | str, formats: Sequence[DateFormat] = SUPPORTED_DATE_FORMATS
) -> Column:
    """Return the format name of a valid date, otherwise ``missing`` or ``unreadable``."""
    format_name = coalesce(
        *(when(matches(raw, fmt.pattern), fmt.name) for fmt in formats)
    )
    return (
        when(isnull(raw), "missing")
        .when(isnull(parse_timestamp(raw, formats)), "unreadable")
        .otherwise(format_name)
    )


def iso_timestamp(raw: Column | str) -> Column:
    """Reformat a date as ``yyyy-MM-ddTHH:mm:ss``; null if it cannot be parsed."""
    return translate(parse_timestamp(raw).cast("string"), " ", "T")


def iso_timestamp_lenient(raw: Column | str) -> Column:
    """As `iso_timestamp`, but missing and unreadable dates are marked ``Invalid Data``."""
    return coalesce(iso_timestamp(raw), lit(INVALID_DATE))


def iso_timestamp_strict(raw: Column | str) -> Column:
    """As `iso_timestamp`, but an unreadable date fails the job. A missing one stays null."""
    parse_error = raise_error(concat(lit("unreadable date: "), raw))
    return coalesce(iso_timestamp(raw), when(isnotnull(raw), parse_error))
