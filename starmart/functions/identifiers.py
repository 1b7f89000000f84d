"""Normalize business IDs to a one-letter prefix followed by digits.

Departments format IDs differently and each tolerates different kinds of malformed input, so
similar-looking rules are deliberately kept separate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    sha2,
    substr,
    translate,
    upper,
)

from starmart.functions.text import strip

# Patterns a normalized ID must match for an order or an order line to be kept. The product
# pattern allows 100,000 IDs, which bounds every table that has one row per sold product.
PRODUCT_ID_PATTERN = "P[0-9]{5}"
USER_ID_PATTERN = "U[0-9]{5,9}"


def catalog_product_id(raw: Column | str) -> Column:
    """Normalize a catalog product ID, always replacing its first seven characters with ``P``."""
    return concat(lit("P"), substr(_normalize_id(raw), lit(len("PRODUCT") + 1)))


def line_product_id(raw: Column | str) -> Column:
    """Normalize an order line's product ID. Fixes padding and case, but not hyphens."""
    return replace(upper(strip(raw)), lit("PRODUCT"), lit("P"))


def customer_user_id(raw: Column | str) -> Column:
    """Normalize a customer export user ID: ``user-00042`` and ``00042`` both become ``U00042``."""
    return regexp_replace(_normalize_id(raw), r"\A(?:USER|U|)", "U")


def order_user_id(raw: Column | str) -> Column:
    """Normalize an order's user ID. Fixes padding and case, but not hyphens or a missing prefix."""
    return replace(upper(strip(raw)), lit("USER"), lit("U"))


def merchant_key(raw: Column | str) -> Column:
    """Shorten ``MERCHANT`` to ``M`` where a digit follows."""
    return regexp_replace(raw, "MERCHANT(?=[0-9])", "M")


def staff_key(raw: Column | str) -> Column:
    """Shorten ``STAFF`` to ``S`` where a digit follows."""
    return regexp_replace(raw, "STAFF(?=[0-9])", "S")


def campaign_key(raw: Column | str) -> Column:
    """Shorten every ``CAMPAIGN`` to ``C``."""
    return replace(raw, lit("CAMPAIGN"), lit("C"))


def hash_card(number: Column | str) -> Column:
    """Return the SHA-256 hash of a card number string.

    The hash is unsalted so that identical cards still match. Card numbers can be brute-forced,
    so this is only pseudonymization and needs the same access control as other personal data.
    """
    return sha2(number, 256)


def _normalize_id(raw: Column | str) -> Column:
    return upper(translate(raw, " -", ""))
