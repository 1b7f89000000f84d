"""Helpers to derive revenue (quantity times list price), which the fact table does not store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from starmart.functions.categories import UNKNOWN_CATEGORY
from starmart.warehouse.fact import product_lookup
from starmart.warehouse.star import StarSchemaSource
from starmart.warehouse.tables import PRODUCT_DIMENSION, SALE_FACT

MONEY_TYPE = "decimal(38,2)"


def with_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``product_type`` to fact rows.

    Revenue is 0 for products without a price. Products no longer in the product dimension get
    `UNKNOWN_CATEGORY` as their type.
    """
    lookup = product_lookup(products, "product_type", "product_price")
    joined = fact.join(lookup, "product_id", "left")
    revenue_expr = "zeroifnull(quantity * product_price)"
    sales = joined.selectExpr(
        *fact.columns, f"{revenue_expr} AS revenue", "product_type"
    )
    return sales.fillna({"product_type": UNKNOWN_CATEGORY})


def get_sales_with_revenue(star: StarSchemaSource) -> DataFrame:
    """Return the full sales fact table with `with_revenue` applied."""
    return with_revenue(*star.tables(SALE_FACT, PRODUCT_DIMENSION))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 if there are no values."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TYPE)
