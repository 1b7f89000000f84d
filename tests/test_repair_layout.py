"""Tests that repairs preserve the fact table's bucketing unless an order is too large for it."""

import pytest

from starmart.warehouse.loads import load_product_sale_fact
from starmart.warehouse.repairs import repair_sales
from starmart.warehouse.sql import PRODUCT_SALE_FACT
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import SALE_FACT
from tests.small_shop import COMBINED_EXPORTS, MASTER_DATA
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    write_exports,
)


@pytest.mark.parametrize("copies", [1, 6_000])
def test_repaired_fact_is_read_without_shuffle_unless_skewed(
    spark, tmp_path, as_if_large, copies
):
    *known_links, late_link = COMBINED_EXPORTS["order_links"]
    tables = MASTER_DATA | COMBINED_EXPORTS
    partial_dir = write_exports(
        tmp_path / "early", **tables | {"staff_data": tables["staff_data"][:1]}
    )
    full_dir = write_exports(
        tmp_path / "whole",
        **tables | {"order_links": known_links + [late_link] * copies},
    )
    warehouse = Warehouse(spark, f"{tmp_path}/dwh")
    load_product_sale_fact(spark, partial_dir, warehouse.folder.uri)

    assert_rows_equal(
        repair_sales(spark, full_dir, warehouse.folder.uri), [("c", copies)]
    )
    fact_df = warehouse.read(SALE_FACT)
    assert ("Exchange" in get_executed_plan(fact_df)) == (copies > 1)
    assert_matches_sql(fact_df, PRODUCT_SALE_FACT, full_dir)
    union_counts_df = (
        fact_df.union(warehouse.read(SALE_FACT)).groupBy("order_id").count()
    )
    assert_rows_equal(union_counts_df, [("a", 4), ("b", 4), ("c", 4 * copies)])
