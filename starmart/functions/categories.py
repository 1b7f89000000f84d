"""Normalisation rules for product categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_replace,
    split,
    transform,
)

from starmart.functions.text import capitalize, recode, squeeze

UNKNOWN_CATEGORY = "Unknown"

# Maps misspelt, overly specific and merged product types, exactly as exported, to canonical types.
CATEGORY_CORRECTIONS = {
    "toolss": "TOOLS",
    "cosmetic": "COSMETICS",
    "BALLOON": "TOYS AND ENTERTAINMENT",
    "BOW TIE": "ACCESSORY",
    "JEWELRY": "ACCESSORY",
    "WASHING MACHINE": "APPLIANCES",
    "TECHNOLOGY": "ELECTRONICS AND TECHNOLOGY",
    "STATIONARY": "STATIONARY AND SCHOOL SUPPLIES",
}


def recode_category(
    raw: Column | str, corrections: Mapping[str, str] = CATEGORY_CORRECTIONS
) -> Column:
    """Apply ``corrections`` to a product type, replacing null with ``Unknown``."""
    return coalesce(recode(raw, corrections), lit(UNKNOWN_CATEGORY))


def category_case(category: Column | str) -> Column:
    """Capitalise every word but ``and``: ``HOME  AND GARDEN`` gives ``Home and Garden``."""
    words = transform(split(squeeze(category), " "), capitalize)
    return regexp_replace(array_join(words, " "), "(?<![^ ])And(?![^ ])", "and")


def product_category(raw: Column | str) -> Column:
    """Correct a product type and normalise it to the warehouse's casing."""
    return category_case(recode_category(raw))
