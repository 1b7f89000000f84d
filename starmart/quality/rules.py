"""Audit how many values the cleaning rules change, to detect drift in department exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    upper,
)

from starmart.cleaning import business, customer, enterprise, marketing, operations
from starmart.functions import identifiers
from starmart.functions.categories import product_category
from starmart.functions.contacts import INVALID_PHONE
from starmart.functions.dates import INVALID_DATE
from starmart.functions.identifiers import catalog_product_id, customer_user_id
from starmart.functions.numbers import (
    PRICE_TYPE,
    parse_percent,
    parse_quantity,
    round_price,
)
from starmart.functions.text import matches
from starmart.operators.columns import Rules, add_label_columns, union_shards
from starmart.sources.exports import read_exports

LossTest = Callable[[Column, Column], Column]

RULES_BY_EXPORT: dict[str, Rules] = {
    "product_list": {"product_id": catalog_product_id, **business.PRODUCT_RULES},
    "user_data": {"user_id": customer_user_id, **customer.PROFILE_RULES},
    "user_credit_card": {"user_id": customer_user_id, **customer.CARD_RULES},
    "user_job": {"user_id": customer_user_id, **customer.JOB_RULES},
    "order_links": enterprise.LINK_RULES,
    "merchant_data": enterprise.MERCHANT_RULES,
    "staff_data": enterprise.STAFF_RULES,
    "campaign_data": marketing.CAMPAIGN_RULES,
    "campaign_transactions": marketing.TRANSACTION_RULES,
    "order_data": operations.ORDER_RULES,
    "line_item_products": operations.LINE_PRODUCT_RULES,
    "line_item_prices": operations.LINE_PRICE_RULES,
}


def _blanked(raw: Column, clean: Column) -> Column:
    text = coalesce(clean.cast("string"), lit(""))
    return text.isin("", INVALID_DATE, INVALID_PHONE) & (text != raw.cast("string"))


def _zeroed(raw: Column, clean: Column) -> Column:
    """Check whether the rule returned null, or defaulted to zero when the raw text is not zero."""
    return clean.isNull() | ((clean == 0) & ~matches(raw, "[^0-9]*0[^1-9]*"))


def _malformed(pattern: str) -> LossTest:
    return lambda raw, clean: ~matches(clean, pattern)


# Per-rule data loss checks. The default looks for nulls, empty strings and invalid-value sentinels.
LOSS_TESTS: dict[Callable, LossTest] = {
    identifiers.catalog_product_id: _malformed(identifiers.PRODUCT_ID_PATTERN),
    identifiers.line_product_id: _malformed(identifiers.PRODUCT_ID_PATTERN),
    identifiers.customer_user_id: _malformed(identifiers.USER_ID_PATTERN),
    identifiers.order_user_id: _malformed(identifiers.USER_ID_PATTERN),
    identifiers.merchant_key: _malformed("M[0-9]+"),
    identifiers.staff_key: _malformed("S[0-9]+"),
    identifiers.campaign_key: _malformed("C[0-9]+"),
    parse_percent: _zeroed,
    parse_quantity: _zeroed,
    product_category: lambda raw, clean: upper(raw) == business.DEFAULT_PRODUCT_TYPE,
    round_price: lambda raw, clean: clean.try_cast(PRICE_TYPE).isNull(),
}


def rule_effects(df: DataFrame, rules: Rules) -> DataFrame:
    """Count each column's non-null values, how many its rule changes, and how many it loses.

    A type cast alone is not a change. Lost values are the changed values that are no longer usable:
    they are blanked or defaulted, become a malformed join key, or cause their row to be dropped.
    """
    cleaned_df = df.withColumns(
        {f"clean_{name}": rule(name) for name, rule in rules.items()}
    )
    dtypes = dict(cleaned_df.dtypes)

    def build_audit_flags(name: str) -> Column:
        raw, clean = col(name), col(f"clean_{name}")
        return struct(
            lit(name).alias("column_name"),
            raw.isNotNull().alias("is_given"),
            (~clean.eqNullSafe(raw.try_cast(dtypes[f"clean_{name}"]))).alias(
                "is_changed"
            ),
            LOSS_TESTS.get(rules[name], _blanked)(raw, clean).alias("is_lost"),
        )

    return (
        cleaned_df.select(inline(array(*map(build_audit_flags, rules))))
        .filter("is_given")
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            expr("count_if(is_changed OR is_lost) AS changed_count"),
            count_if("is_lost").alias("lost_count"),
        )
    )


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every cleaning rule to its raw column and count the changed and lost values."""
    exports = read_exports(spark, data_dir, RULES_BY_EXPORT)
    return union_shards(
        add_label_columns(rule_effects(exports[name], rules), export_name=name)
        for name, rules in RULES_BY_EXPORT.items()
    )
