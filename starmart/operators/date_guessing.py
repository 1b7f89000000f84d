"""Parse dates of unknown format by extracting their parts instead of trying fixed formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    try_make_timestamp_ntz,
    when,
)

from starmart.storage import materialize

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_MONTH = "|".join([*MONTH_NAMES, "sept", *(name[:3] for name in MONTH_NAMES)])
_WEEKDAY = "(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_FILLER = f"{_WEEKDAY}|st|nd|rd|th|of|the|at|on|t"
_COMPACT_DAY = r"\A\s*(\d{4})(\d\d)(\d\d)(?=\D|\d{6}|\z)"
_COMPACT_TIME = r"[ t](\d\d)(\d\d)(\d\d)z?\s*\z"
# Capture groups: hour, minute, second, AM/PM. A time zone is accepted but ignored.
_TIME_OF_DAY = (
    r"(?<!\d)(\d\d?)(?=:|\s*[ap]\.?m\b)(?::(\d\d)(?::(\d\d)(?:\.\d+)?)?)?"
    r"(?:\s*([ap])\.?m\b\.?)?(?:\s*(?:z|utc|gmt)\b)?(?:\s*[+-]\d\d:?\d\d)?"
)


def guess_dates(
    df: DataFrame, text_col: str, source: str, latest_year: int
) -> DataFrame:
    """Add ``guessed_at``, ``layout`` and ``is_ambiguous`` for a column of free-form dates.

    Supports English month names, ordinals, weekdays, any separators, compact digits and 12-hour
    times. Two-digit years resolve to ``latest_year`` or earlier. Ambiguous dates like ``3/4/2021``
    use the majority day/month order of unambiguous dates with the same ``source`` and separator,
    defaulting to month first. ``source`` must be a low-cardinality column, e.g. of column names.
    """
    # Materialize so the regexes run once for both the majority vote and the result.
    parts = materialize(_extract_date_parts(df, text_col))
    layout = col("layout")
    # Safe to broadcast: at most five separators per source.
    layout_votes = (
        parts.groupBy(source, "_separator")
        .agg(count_if(layout == "day_first") > count_if(layout == "month_first"))
        .toDF(source, "_separator", "_mostly_day_first")
    )
    majority_layout = when(col("_mostly_day_first"), "day_first").otherwise(
        "month_first"
    )
    resolved = parts.join(
        broadcast(layout_votes), [source, "_separator"], "left"
    ).withColumns(
        {
            "layout": when(layout == "either", majority_layout).otherwise(layout),
            "is_ambiguous": expr("layout <=> 'either' AND _first <> _second"),
        }
    )
    is_parsed = isnotnull("guessed_at")
    failure_reason = when(isnull(text_col), "missing").otherwise("unreadable")
    return resolved.withColumn("guessed_at", _build_timestamp(latest_year)).select(
        *df.columns,
        "guessed_at",
        when(is_parsed, layout).otherwise(failure_reason).alias("layout"),
        (is_parsed & col("is_ambiguous")).alias("is_ambiguous"),
    )


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<!\p{{L}})(?:{pattern})(?!\p{{L}})"


def _extract_date_parts(df: DataFrame, text_col: str) -> DataFrame:
    """Extract the time and month name, then classify the ``layout`` of the remaining numbers."""
    normalized_text = regexp_replace(
        regexp_replace(lower(text_col), _COMPACT_DAY, "$1-$2-$3 "),
        _COMPACT_TIME,
        " $1:$2:$3",
    )
    with_time = df.withColumn("_text", normalized_text).withColumns(
        {
            "_clock": regexp_extract("_text", _TIME_OF_DAY, 0),
            "_day": regexp_replace("_text", _TIME_OF_DAY, " "),
        }
    )
    month_prefix = substring(
        regexp_extract("_day", _whole_word_pattern(_MONTH), 0), 1, 3
    )
    tokenized = with_time.withColumns(
        {
            "_month": array_position(
                lit([name[:3] for name in MONTH_NAMES]), month_prefix
            ),
            "_numbers": regexp_extract_all("_day", lit(r"\d+"), 0),
            "_separator": regexp_extract("_day", r"\d([-/. ])", 1),
            "_has_junk": regexp_replace(
                "_day", _whole_word_pattern(f"{_MONTH}|{_FILLER}"), ""
            ).rlike(r"\p{L}"),
        }
    )
    numbers = {
        name: get("_numbers", index).try_cast("int")
        for index, name in enumerate(["_first", "_second", "_third"])
    }
    layout = expr("""CASE
            WHEN _has_junk THEN NULL
            WHEN _month > 0 AND size(_numbers) = 2 THEN 'month_name'
            WHEN _month > 0 AND size(_numbers) = 1 AND _first > 999 THEN 'month_and_year'
            WHEN _month > 0 OR size(_numbers) <> 3 THEN NULL
            WHEN _first > 31 THEN 'year_first'
            WHEN _first > 12 AND _second <= 12 THEN 'day_first'
            WHEN _first <= 12 AND _second > 12 THEN 'month_first'
            WHEN _first <= 12 THEN 'either'
        END""")
    parts = tokenized.withColumns(numbers).withColumn("layout", layout)
    return parts.drop("_text", "_day", "_numbers", "_has_junk")


def _build_timestamp(latest_year: int) -> Column:
    parts = expr("""CASE layout
            WHEN 'year_first' THEN array(_first, _second, _third)
            WHEN 'day_first' THEN array(_third, _second, _first)
            WHEN 'month_first' THEN array(_third, _first, _second)
            WHEN 'month_and_year' THEN array(_first, int(_month), 1)
            WHEN 'month_name' THEN if(
                _first > 31,
                array(_first, int(_month), _second),
                array(_second, int(_month), _first))
        END""")
    raw_year, month, day = (parts[index] for index in range(3))
    year = when(raw_year < 100, latest_year - pmod(latest_year - raw_year, 100)).when(
        raw_year.between(1000, 9999), raw_year
    )
    hour, minute, second = (
        concat(lit("0"), regexp_extract("_clock", _TIME_OF_DAY, group)).cast("int")
        for group in (1, 2, 3)
    )
    am_pm = regexp_extract("_clock", _TIME_OF_DAY, 4)
    pm_offset = when(am_pm == "p", 12).otherwise(0)
    hour_of_day = when(am_pm == "", hour).when(hour <= 12, hour % 12 + pm_offset)
    return try_make_timestamp_ntz(year, month, day, hour_of_day, minute, second)
