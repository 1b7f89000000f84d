"""Column expressions for calendar attributes, holidays and month arithmetic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    month,
    quarter,
    trunc,
    weekday,
    year,
)

from starmart.functions.text import look_up

# Fixed-date Philippine public holidays, keyed by MM-dd.
HOLIDAYS = {
    "01-01": "New Year's Day",
    "04-09": "Araw ng Kagitingan",
    "05-01": "Labor Day",
    "06-12": "Independence Day",
    "08-21": "Ninoy Aquino Day",
    "11-01": "All Saints' Day",
    "11-02": "All Souls' Day",
    "12-25": "Christmas Day",
    "12-30": "Rizal Day",
}

_SATURDAY = 5


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return columns for the date parts, English month and day names, and a weekend flag."""
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "day_in_month": dayofmonth(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "is_weekend": weekday(date_col) >= _SATURDAY,
    }


def tag_holidays(
    date_col: Column | str, holidays: Mapping[str, str] = HOLIDAYS
) -> dict[str, Column]:
    """Return the holiday flag and holiday name columns for a date."""
    holiday_name = look_up(date_format(date_col, "MM-dd"), holidays)
    return {"is_holiday": holiday_name.isNotNull(), "holiday_name": holiday_name}


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
