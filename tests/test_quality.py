"""Tests for the data quality reports."""

import pytest

from starmart.cleaning.enterprise import MERCHANT_RULES
from starmart.quality import constraints, exports, lines, orders, rules, sales
from starmart.quality import sql as expected
from starmart.sources.exports import read_export
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    parametrize_jobs,
    make_records,
    run_sql,
    collect_tuples,
    write_exports,
)

RAW_REPORTS = {
    exports.duplicate_key_report: expected.DUPLICATE_KEYS,
    exports.duplicate_link_report: expected.DUPLICATE_LINKS,
    exports.user_dedup_metrics: expected.USER_DEDUP_METRICS,
    exports.null_count_report: expected.NULL_COUNTS,
    exports.date_format_profile: expected.DATE_FORMAT_PROFILE,
    exports.standardize_countries: expected.COUNTRY_SPELLINGS,
    orders.order_stage_counts: expected.ORDER_STAGE_COUNTS,
    orders.quarantine_orders: expected.REJECTED_ORDERS,
    lines.line_pair_alignment: expected.LINE_PAIR_ALIGNMENT,
    lines.line_pair_repairs: expected.LINE_PAIR_REPAIRS,
}

WAREHOUSE_REPORTS = {
    exports.user_name_conflicts: expected.USER_NAME_CONFLICTS,
    orders.preview_clean_orders: expected.FIRST_CLEAN_ORDERS,
    orders.campaign_order_mismatches: expected.CAMPAIGN_ORDER_MISMATCHES,
    orders.resent_order_report: expected.RESENT_ORDERS,
    orders.late_order_report: expected.LATE_ORDERS,
    constraints.check_primary_keys: expected.PRIMARY_KEY_VIOLATIONS,
    constraints.check_required_columns: expected.REQUIRED_COLUMN_NULLS,
    constraints.check_column_domains: expected.DOMAIN_VIOLATIONS,
    constraints.check_foreign_keys: expected.ORPHAN_FACT_KEYS,
    sales.fact_load_audit: expected.FACT_AUDIT,
    sales.unknown_link_report: expected.UNKNOWN_LINK_IDS,
    sales.fact_reconciliation: expected.LINE_OUTCOMES,
}


@parametrize_jobs(RAW_REPORTS)
@pytest.mark.parametrize("data", ["shop", "empty_shop"])
def test_raw_report_matches_reference_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@parametrize_jobs(WAREHOUSE_REPORTS)
@pytest.mark.parametrize("data", ["shop", "empty_shop"])
def test_warehouse_report_matches_reference_sql(spark, request, built, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, built(data_dir)), sql, data_dir)


def test_line_pair_repairs_realign_prices_after_missing_row(spark, tmp_path):
    data_dir = write_exports(
        tmp_path,
        line_item_products=[{"order_id": order_id} for order_id in "abbccd"],
        line_item_prices=[{"order_id": order_id} for order_id in "abccd"],
    )
    repairs_df = lines.line_pair_repairs(spark, data_dir)
    assert_rows_equal(repairs_df, [(1, "c", 3, 2), (1, "c", 4, 3), (1, "d", 5, 4)])


def test_rule_effects_distinguish_changed_values_from_data_loss(spark, tmp_path):
    merchants = make_records(
        "country contact_number",
        ("Peru", "202-555-0143"),
        ("Viet Nam", "12"),
        ("United Kingdom", None),
        ("", None),
    )
    raw_df = read_export(
        spark, write_exports(tmp_path, merchant_data=merchants), "merchant_data"
    )
    assert_rows_equal(
        rules.rule_effects(raw_df, MERCHANT_RULES),
        [("country", 4, 2, 1), ("contact_number", 2, 1, 1)],
    )


@pytest.mark.parametrize(
    ("quantity", "discount", "user_id", "product_id", "lost"),
    [
        ("4pcs", "4%", "USER00001", "PRODUCT00123", 0),
        ("four", "four pct", "user-1", "P00123", 1),
    ],
)
def test_rule_audit_reports_data_loss_only_for_malformed_values(
    spark, tmp_path, quantity, discount, user_id, product_id, lost
):
    data_dir = write_exports(
        tmp_path,
        line_item_prices=[{"quantity": quantity, "price": "1.5"}, {"quantity": "0"}],
        campaign_data=[{"discount": discount}],
        campaign_transactions=[{"availed": 1}],
        order_data=[{"user_id": user_id}],
        product_list=[{"product_id": product_id}],
    )
    assert_rows_equal(
        rules.cleaning_rule_audit(spark, data_dir).drop("export_name"),
        [
            ("quantity", 2, 1, lost),
            ("discount", 1, 1, lost),
            ("user_id", 1, 1, lost),
            ("product_id", 1, 1, lost),
            ("price", 1, 0, 0),
            ("availed", 1, 0, 0),
        ],
    )


def test_rule_audit_counts_unparseable_prices(spark, shop):
    audit_df = rules.cleaning_rule_audit(spark, shop)
    counts = {row[:2]: (row[2], row[4]) for row in collect_tuples(audit_df)}
    price_counts_sql = """
        SELECT count(price), count(price) - count(TRY_CAST(price AS DECIMAL(10, 2)))
        FROM line_item_prices"""
    assert [counts["line_item_prices", "price"]] == collect_tuples(
        run_sql(price_counts_sql, shop)
    )
    assert len(counts) == sum(map(len, rules.RULES_BY_EXPORT.values()))


def test_export_scan_uses_predicate_pushdown_and_column_pruning(spark, shop):
    plan = get_executed_plan(read_export(spark, shop, "user_job").select("job_title"))
    assert "EqualTo(export_name,user_job)" in plan
    assert "ReadSchema: struct<export_name:string,job_title:string>" in plan
