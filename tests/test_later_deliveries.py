"""Tests for incremental warehouse loads and their reports, against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.analytics import customers, estimates, products, sales, sellers
from starmart.plans.warehouse_build import BuildRun, build_warehouse
from starmart.quality.orders import late_order_report
from starmart.quality.sales import fact_reconciliation
from starmart.warehouse import increments, repairs
from starmart.warehouse.loads import load_product_sale_fact
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import SALE_FACT, STAR_SCHEMA_TABLES
from tests import small_shop
from tests.small_shop import COMBINED_EXPORTS, MARCH_EXPORTS, MASTER_DATA, MAY_EXPORTS
from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_records,
    collect_tuples,
    write_exports,
)

APRIL, JUNE = date(2021, 4, 1), date(2021, 6, 1)
IN_MARCH = date(2021, 3, 1)
IN_MAY = date(2021, 5, 1)

# Maps each report to (filter condition, columns to compare, expected rows).
REPORTS = {
    sales.sales_wide_table: (
        "product_type = 'Toys'",
        "order_id revenue user_type campaign_name merchant_country order_delay_in_days",
        [
            ("a", 4, "basic", "Spring", "Peru", 4),
            ("b", 4, "basic", "Spring", "Peru", 0),
            ("c", 20, "premium", None, "Chile", 1),
        ],
    ),
    sales.revenue_rollup: (
        "grain IN ('month', 'total')",
        "product_type sale_month units revenue order_count",
        [
            ("Tools", 3, 2, 20, 1),
            ("Tools", 5, 2, 20, 2),
            ("Toys", 3, 1, 4, 1),
            ("Toys", 5, 6, 24, 2),
            (None, None, 11, 68, 3),
        ],
    ),
    sales.daily_sales_calendar: (
        "date_id >= '2021-05-01'",
        "date_is_holiday order_count revenue revenue_7_days revenue_year_to_date",
        [(True, 1, 14, 14, 38), (False, 0, 0, 14, 38), (False, 1, 30, 44, 68)],
    ),
    sales.campaign_effectiveness: (
        "true",
        "campaign_id order_count buyer_count gross_revenue availed_orders discount_cost",
        [("C1", 2, 1, 38, 2, 3.8), ("C00000", 1, 1, 30, 0, None)],
    ),
    sellers.top_products_per_merchant: (
        "product_rank = 1",
        "merchant_id product_id units revenue revenue_share",
        [("M1", "P00001", 3, 30, 30 / 38), ("M2", "P00002", 5, 20, 20 / 30)],
    ),
    sellers.merchant_delay_scorecard: (
        "true",
        "merchant_id order_count delayed_orders mean_delay median_delay p90_delay",
        [("M1", 2, 1, 2.0, 0, 4), ("M2", 1, 1, 1.0, 1, 1)],
    ),
    sellers.staff_sales_ranking: (
        "true",
        "staff_id order_count revenue year_rank",
        [("S1", 2, 38, 1), ("S2", 1, 30, 2)],
    ),
    customers.user_segment_cube: (
        "user_country IS NULL AND product_type IS NULL",
        "user_type buyer_count units revenue",
        [("basic", 1, 5, 38), ("premium", 1, 6, 30), (None, 2, 11, 68)],
    ),
    customers.user_rfm_scores: (
        "true",
        "user_id recency_days recency_score frequency_score monetary_score",
        [("U00001", 2, 1, 3, 3), ("U00002", 0, 3, 1, 1)],
    ),
    customers.cohort_retention: (
        "true",
        "cohort_month months_since active_users",
        [(IN_MARCH, 0, 1), (IN_MARCH, 2, 1), (IN_MAY, 0, 1)],
    ),
    products.product_pair_affinity: (
        "true",
        "product_a product_b pair_orders lift",
        [("P00001", "P00002", 3, 1.0)],
    ),
    products.line_price_variance: (
        "true",
        "product_id line_count lines_below median_price price_gap",
        [("P00001", 3, 3, 9, -4), ("P00002", 3, 0, 4, 0)],
    ),
    late_order_report: (
        "true",
        "order_month order_count",
        [(IN_MARCH, 1), (IN_MAY, 2)],
    ),
    fact_reconciliation: (
        "true",
        "file_no outcome fact_rows",
        [(1, "once", 2), (2, "once", 4)],
    ),
}


def read_star_rows(warehouse):
    return {
        table.name: sorted(collect_tuples(warehouse.read(table)), key=repr)
        for table in STAR_SCHEMA_TABLES
    }


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Load March with one merchant, load a faulty May without staff, roll it back and reload May."""
    base_dir = tmp_path_factory.mktemp("deliveries")
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")
    snapshots = {}

    def build_and_snapshot(stage, run_date, **tables):
        BuildRun(
            warehouse, write_exports(base_dir / stage, **MASTER_DATA | tables), run_date
        ).finish()
        snapshots[stage] = read_star_rows(warehouse)

    build_and_snapshot(
        "first", APRIL, **MARCH_EXPORTS, merchant_data=MASTER_DATA["merchant_data"][:1]
    )
    build_and_snapshot("faulty", JUNE, **MAY_EXPORTS, staff_data=[])
    for _ in range(2):
        repairs.roll_back_load(spark, warehouse.folder.uri, "2021-06-01")
    snapshots["rolled_back"] = read_star_rows(warehouse)
    build_and_snapshot("corrected", JUNE, **MAY_EXPORTS)
    return warehouse, snapshots, base_dir


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_includes_both_loads(spark, history, report):
    condition, columns, expected = REPORTS[report]
    report_df = report(spark, history[0].folder.uri)
    assert_rows_equal(report_df.filter(condition).select(*columns.split()), expected)


def test_rollback_restores_all_tables_and_allows_reload(history):
    warehouse, snapshots, _ = history
    assert snapshots["rolled_back"] == snapshots["first"]
    row_counts = {
        stage: [len(rows) for rows in tables.values()]
        for stage, tables in snapshots.items()
    }
    assert row_counts["first"] == [2, 1, 1, 2, 2, 1, 1854, 2]
    assert row_counts["faulty"] == [2, 1, 2, 0, 2, 3, 1915, 6]
    assert row_counts["corrected"] == [2, 1, 2, 2, 2, 3, 1915, 6]
    warehouse.roll_back("2021-06-01")
    assert read_star_rows(warehouse) == snapshots["corrected"]


def test_only_latest_load_can_be_rolled_back(history):
    with pytest.raises(
        ValueError, match="first take back the later loads 2021-06-01_2"
    ):
        history[0].roll_back("2021-04-01")
    with pytest.raises(ValueError, match="has no load"):
        history[0].roll_back("2021-04-02")


def test_rejects_changed_exports_in_same_directory(spark, history):
    warehouse, _, base_dir = history
    data_dir = write_exports(base_dir / "corrected", **MASTER_DATA, **COMBINED_EXPORTS)
    with pytest.raises(ValueError, match="new run date"):
        build_warehouse(spark, data_dir, warehouse.folder.uri, JUNE)


def test_month_refresh_preserves_existing_sales_and_is_idempotent(spark, tmp_path):
    late_orders = ("d", 2, "2021-03-30", 7, 0, 0), ("e", 2, "undated", 1, 1, 0)
    late_exports = small_shop.build_sales_exports(3, datetime(2021, 8, 1), *late_orders)

    def refresh(name, tables):
        data_dir = write_exports(tmp_path / name, **MASTER_DATA, **tables)
        return increments.refresh_fact_months(spark, data_dir, f"{tmp_path}/out")

    assert_rows_equal(
        refresh("first", COMBINED_EXPORTS),
        [(IN_MARCH, 2, 2, 3, False), (IN_MAY, 4, 4, 8, False)],
    )
    assert_rows_equal(
        refresh("late", late_exports),
        [(IN_MARCH, 2, 4, 10, True), (IN_MAY, 4, 4, 8, False), (None, 0, 2, 2, True)],
    )
    files_before = list_data_files(tmp_path / "out")
    assert_rows_equal(
        refresh(
            "all",
            {
                name: rows + late_exports.get(name, [])
                for name, rows in COMBINED_EXPORTS.items()
            },
        ),
        [(IN_MARCH, 4, 4, 10, False), (IN_MAY, 4, 4, 8, False), (None, 2, 2, 2, False)],
    )
    assert list_data_files(tmp_path / "out") == files_before


def test_merge_orders_upserts_successive_deliveries(spark, tmp_path):
    corrected_exports = small_shop.build_sales_exports(
        3, datetime(2021, 8, 1), ("a", 2, "2021-03-05", 1, 1, 0)
    )
    for name, tables in {
        "both": COMBINED_EXPORTS,
        "corrected": corrected_exports,
    }.items():
        data_dir = write_exports(tmp_path / name, **tables)
        merged_df = increments.merge_orders(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        merged_df.select("order_id", "user_id"),
        zip("abc", ["U00002", "U00001", "U00002"]),
    )


def test_repair_replaces_placeholders_and_adds_late_arriving_links(spark, tmp_path):
    # Merchant 2 arrives late. Order a links to merchant 1 twice and merchant 2 once;
    # order c links to merchant 2 three times.
    links = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("c", 2), ("c", 2), ("c", 2)]
    link_rows = [
        (order_id, f"MERCHANT{merchant_no}", "STAFF1")
        for order_id, merchant_no in links
    ]
    tables = (
        MASTER_DATA
        | COMBINED_EXPORTS
        | {"order_links": make_records("order_id merchant_id staff_id", *link_rows)}
    )
    one_merchant = {"merchant_data": tables["merchant_data"][:1]}
    partial_dir = write_exports(tmp_path / "early", **tables | one_merchant)
    complete_dir = write_exports(tmp_path / "whole", **tables)
    warehouse = Warehouse(spark, f"{tmp_path}/dwh")
    load_product_sale_fact(spark, partial_dir, warehouse.folder.uri)
    files_before = list_data_files(tmp_path / "dwh")

    assert_rows_equal(
        repairs.repair_sales(spark, complete_dir, warehouse.folder.uri),
        [("a", 1), ("c", 3)],
    )
    assert repairs.repair_sales(spark, complete_dir, warehouse.folder.uri).isEmpty()
    catalog_df = spark.table(warehouse.ensure_table(SALE_FACT))
    for fact_df in (
        warehouse.read(SALE_FACT),
        warehouse.read_backup(SALE_FACT),
        catalog_df,
    ):
        assert_rows_equal(
            fact_df.select("order_id", "merchant_id"),
            [(o, f"M{n}") for o, n in links] * 2,
        )
    assert files_before < list_data_files(tmp_path / "dwh")
    assert [load.row_count for load in warehouse.finished_loads(SALE_FACT)] == [8, 12]


def test_user_id_variants_count_as_one_buyer(spark, tmp_path):
    order_user_ids = zip("abc", ["USER00001", " user00001", "U00001"])
    orders = make_records(
        "order_id user_id", *order_user_ids, transaction_date="2021-03-04 10:30:00"
    )
    counts_df = customers.orders_by_time_of_day(
        spark, write_exports(tmp_path, order_data=orders)
    )
    assert_rows_equal(counts_df.filter("order_count > 0"), [(37800, 10, 30, 0, 3, 1)])


def test_quantiles_preserve_17_digit_precision(spark, tmp_path):
    order_exports = small_shop.build_sales_exports(
        1, datetime(2021, 4, 1), ("a", 1, "2021-03-04", 1_999_999_999, 0, 0)
    )
    product_rows = [{"product_id": "PRODUCT00001", "price": 99_999.99}]
    data_dir = write_exports(tmp_path, **order_exports, product_list=product_rows)
    assert_rows_equal(
        estimates.approx_order_value_quantiles(spark, data_dir),
        [
            (IN_MARCH, percentile, 1, Decimal("199999979900000.01"))
            for percentile in (50, 90, 99)
        ],
    )
