"""Parse numbers from strings with units, padding or stray characters. Bad input never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    rtrim,
    trim,
    try_multiply,
    when,
    zeroifnull,
)

from starmart.functions.text import digits, matches, strip

PRICE_TYPE = "decimal(10,2)"

_DECIMAL_NUMBER = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
_PLAIN_PRICE = r"[0-9]{1,8}(?:\.[0-9]*)?"
_PLAIN_INTEGER = "[+-]?[0-9]{1,9}"


def parse_percent(raw: Column | str) -> Column:
    """Parse ``12.5pct`` as 0.125; 0 if there are no digits or dots, null for e.g. ``1.2.3``."""
    number = coalesce(regexp_replace(raw, "[^0-9.]+", ""), lit(""))
    return when(number == "", 0.0).otherwise(number.try_cast("double") / 100)


def parse_quantity(raw: Column | str) -> Column:
    """Parse all digits as one integer (``4pcs`` gives 4); 0 for null, no digits or overflow."""
    return coalesce(_as_int(digits(raw)), lit(0))


def parse_days_digits(raw: Column | str) -> Column:
    """Parse Marketing's day count by concatenating all digits, so ``3-5 days`` gives 35."""
    return _as_int(digits(raw))


def parse_days_suffix(raw: Column | str) -> Column:
    """Parse Operations' day count as a signed integer after removing ``days``; null if invalid."""
    return parse_whole_number(strip(replace(raw, lit("days"))))


def parse_number(raw: Column | str) -> Column:
    """Parse a signed decimal with an optional exponent as a double; null if invalid."""
    return when(matches(raw, _DECIMAL_NUMBER), trim(raw)).try_cast("double")


def parse_whole_number(raw: Column | str) -> Column:
    """Like `parse_number`, but null unless the value is an int: ``5.0`` is 5, ``1e1`` is 10."""
    # A double would lose a tiny fractional part, so check for one using the digits instead.
    mantissa_digits = regexp_replace(raw, r"[eE].*|[^0-9]", "")
    precision = length(rtrim(mantissa_digits, lit("0")))
    scale = length(regexp_extract(raw, r"\.([0-9]*)", 1))
    exponent = zeroifnull(
        regexp_extract(raw, r"[eE]([+-]?[0-9]+)", 1).try_cast("double")
    )
    is_integer = (precision == 0) | (
        exponent + length(mantissa_digits) - precision >= scale
    )
    fast_path = when(matches(raw, _PLAIN_INTEGER), trim(raw).cast("int"))
    return fast_path.when(
        matches(raw, _DECIMAL_NUMBER) & is_integer, parse_number(raw).try_cast("int")
    )


def parse_money(raw: Column | str) -> Column:
    """Parse a price to two decimals, rounding half away from zero; null if invalid or too large."""
    price = trim(raw).try_cast(PRICE_TYPE)
    magnitude = F.abs(parse_number(raw))
    # Rescaling a decimal takes time proportional to its exponent, so extreme values skip the cast.
    return (
        when(matches(raw, _PLAIN_PRICE), price)
        .when(magnitude < 0.001, lit(0).cast(PRICE_TYPE))
        .when(magnitude < 1e9, price)
    )


def round_price(price: Column | str) -> Column:
    """Round a double to the cent, half to even on the scaled value, so 1.015 gives 1.01."""
    return rint(try_multiply(price, lit(100))) / 100


def to_flag(number: Column | str, if_missing: bool = True) -> Column:
    """Convert a number to a boolean: zero is false, nonzero is true and null is ``if_missing``."""
    return coalesce(number, lit(int(if_missing))) != 0


def _as_int(number: Column) -> Column:
    # Failed casts throw internally, which is slow, so null out the common empty string first.
    return nullif(number, lit("")).try_cast("int")
