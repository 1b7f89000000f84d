"""The sales fact table: product sales by user, date, campaign, merchant and staff member."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, isnotnull, monotonically_increasing_id

from starmart.cleaning.layer import CleanLayer
from starmart.functions.identifiers import PRODUCT_ID_PATTERN
from starmart.functions.text import matches
from starmart.operators.columns import add_label_columns
from starmart.operators.joins import broadcast_if_small, lookup_joins, salted_join
from starmart.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys
from starmart.session import is_broadcastable, run_concurrently
from starmart.storage import ScratchDir, materialize
from starmart.warehouse.tables import PLACEHOLDERS, SALE_FACT

# Hash of an order row's file position and arrival time. Distinguishes rows of the same order.
ORDER_ROW = "order_row"

FAN_OUT_TABLES = ("line_items", "orders", "order_links")


@dataclass(frozen=True)
class OrderRows:
    """A DataFrame with an ``order_id`` column and the hot keys to salt when joining it.

    Attributes:
        hot_orders: For staged line items, the hot keys of the orders they will be joined to.
    """

    rows: DataFrame
    hot: HotKeys
    hot_orders: HotKeys = NO_HOT_KEYS

    def join(self, other: OrderRows, how: str) -> OrderRows:
        joined = salted_join(
            self.rows, other.rows, ["order_id"], how, self.hot, other.hot
        )
        return OrderRows(joined, self.hot * other.hot)


def product_sale_fact(clean: CleanLayer) -> DataFrame:
    """Build the sales fact: one row per known-product line item, order row and valid order link.

    All three joins use the order id as the join key, so each input is shuffled only once for
    them, unless a skewed order has to be salted across several tasks.
    """
    lines, orders, links, campaigns = _fact_inputs(clean)
    return _to_fact_schema(
        lines.join(orders.join(links, "left").join(campaigns, "left"), "inner")
    )


def lines_awaiting_orders(clean: CleanLayer) -> OrderRows:
    """Join and stage all fact inputs except orders, so that orders can be loaded in batches."""
    lines, orders, links, campaigns = _fact_inputs(clean)
    staged_lines = lines.join(links, "left").join(campaigns, "left")
    if staged_lines.hot:
        # Skip bucketing: a hot order would skew one bucket, and salting needs a shuffle anyway.
        return OrderRows(materialize(staged_lines.rows), staged_lines.hot, orders.hot)
    bucketed_df = ScratchDir(clean.spark).store_bucketed(
        staged_lines.rows.drop("_line"), "order_id"
    )
    return OrderRows(bucketed_df, NO_HOT_KEYS, orders.hot)


def build_batch_sales(
    orders: DataFrame, staged_lines: OrderRows, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows by joining a materialized batch of clean orders to `lines_awaiting_orders`.

    The batch is broadcast or shuffled to match the lines' buckets; the lines are not shuffled.
    ``extra_columns`` may include `ORDER_ROW`.
    """
    hot_keys = staged_lines.hot_orders | find_hot_keys(orders, "order_id")
    return _to_fact_schema(
        staged_lines.join(OrderRows(_order_columns(orders), hot_keys), "inner"),
        extra_columns,
    )


def counting_links(clean: CleanLayer) -> DataFrame:
    """Return the order links that reference both a known merchant and a known staff member."""
    links, merchants, staff = clean.tables("order_links", "merchants", "staff")
    lookups = {
        "merchant_id": merchants.select("merchant_id"),
        "staff_id": staff.select("staff_id"),
    }
    links = links.drop("file_no")
    if clean.buckets:
        # Joining a large lookup table would shuffle the links and lose their bucketing. An anti
        # join on the unknown ids is equivalent, and there are usually few enough to broadcast.
        unbucketed_links = CleanLayer(clean.spark, clean.data_dir).table("order_links")
        for key in [key for key, ids in lookups.items() if not is_broadcastable(ids)]:
            unknown_ids = materialize(
                _find_unknown_ids(unbucketed_links, lookups[key], key)
            )
            if is_broadcastable(unknown_ids):
                valid_links = links.filter(isnotnull(key)).join(
                    unknown_ids, key, "left_anti"
                )
                links = valid_links.select(*links.columns)
                del lookups[key]
    return lookup_joins(links, lookups, "left_semi")


def product_lookup(products: DataFrame, *columns: str) -> DataFrame:
    """Return the id and ``columns`` of products a line item can reference, broadcast if small.

    ``products`` has one row per id and a line item's product id is ``P`` plus five digits, so the
    lookup has at most 100,000 rows regardless of input size. The size of string columns is
    checked before broadcasting.
    """
    valid_products = products.filter(matches("product_id", PRODUCT_ID_PATTERN))
    string_columns = [
        name for name, dtype in products.dtypes if name in columns and dtype == "string"
    ]
    return broadcast_if_small(
        valid_products.select("product_id", *columns), *string_columns
    )


def _fact_inputs(clean: CleanLayer) -> list[OrderRows]:
    """Return lines, orders, links and campaign records. Each hot order's rows are distinct."""
    steps = [
        partial(step, clean)
        for step in (_sold_lines, _orders, counting_links, _campaigns)
    ]
    find_hot_orders = partial(clean.hot_orders, *FAN_OUT_TABLES)
    hot_keys, lines, orders, links, campaigns = run_concurrently(
        clean.spark, [find_hot_orders, *steps]
    )
    if hot_keys[-1]:
        # Links have no row position. Materialize the generated ids to keep them stable on retry.
        links = materialize(links.withColumn("_link", monotonically_increasing_id()))
    return list(
        map(OrderRows, (lines, orders, links, campaigns), (*hot_keys, NO_HOT_KEYS))
    )


def _find_unknown_ids(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return ids missing from the lookup. Grouping reduces a hot key to one row per task."""
    ids = add_label_columns(df.select(key), listed=False).unionByName(
        add_label_columns(lookup_df, listed=True)
    )
    return (
        ids.groupBy(key)
        .agg(bool_or("listed").alias("listed"))
        .filter("NOT listed")
        .select(key)
    )


def _sold_lines(clean: CleanLayer) -> DataFrame:
    lines, products = clean.tables("line_items", "products")
    order_lines = lines.filter("order_id IS NOT NULL").selectExpr(
        "product_id", "order_id", "quantity", "hash(file_no, row_no) AS _line"
    )
    return order_lines.join(product_lookup(products), "product_id", "left_semi")


def _orders(clean: CleanLayer) -> DataFrame:
    return _order_columns(clean.table("orders"))


def _campaigns(clean: CleanLayer) -> DataFrame:
    transactions = clean.table("campaign_transactions")
    return transactions.selectExpr(
        "order_id", "campaign_id", "transaction_date AS campaign_date"
    )


def _order_columns(orders: DataFrame) -> DataFrame:
    ingest_columns = [
        name for name in ("file_no", "row_no", "received_at") if name in orders.columns
    ]
    row_hash_expr = f"xxhash64({', '.join(ingest_columns)}) AS {ORDER_ROW}"
    return orders.selectExpr(
        "order_id", "user_id", "transaction_date AS date_id", row_hash_expr
    )


def _to_fact_schema(sales: OrderRows, extra_columns: Sequence[str] = ()) -> DataFrame:
    # Attribute a sale to a campaign only if the campaign record's date matches the order row's.
    campaign_id = expr("if(campaign_date <=> date_id, campaign_id, NULL)")
    attributed = sales.rows.withColumn("campaign_id", campaign_id)
    return attributed.fillna(PLACEHOLDERS).selectExpr(*SALE_FACT.schema, *extra_columns)
