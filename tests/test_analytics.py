"""Tests for the business reports and the error bounds of the approximate aggregations."""

from collections import defaultdict

import pytest

from starmart.analytics import customers, estimates, products, sales, sellers
from starmart.analytics import sql as expected
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    parametrize_jobs,
    run_sql,
    sample_dir,
    collect_tuples,
)

REPORTS = {
    sales.sales_wide_table: expected.WIDE_SALES,
    sales.revenue_rollup: expected.REVENUE_ROLLUP,
    sales.daily_sales_calendar: expected.DAILY_SALES,
    sales.campaign_effectiveness: expected.CAMPAIGN_EFFECTIVENESS,
    sellers.top_products_per_merchant: expected.TOP_PRODUCTS_PER_MERCHANT,
    sellers.merchant_delay_scorecard: expected.MERCHANT_DELAYS,
    sellers.staff_sales_ranking: expected.STAFF_RANKING,
    customers.user_segment_cube: expected.USER_SEGMENTS,
    customers.user_rfm_scores: expected.USER_SCORES,
    customers.cohort_retention: expected.COHORT_RETENTION,
    products.product_pair_affinity: expected.PRODUCT_PAIRS,
    products.line_price_variance: expected.PRICE_VARIANCE,
}


@parametrize_jobs(REPORTS)
@pytest.mark.parametrize("data", ["shop", "empty_shop"])
def test_report_on_warehouse_matches_reference_sql(
    spark, request, built, data, job, sql
):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, built(data_dir)), sql, data_dir)


@parametrize_jobs(
    {
        sales.revenue_rollup: expected.REVENUE_ROLLUP,
        customers.orders_by_time_of_day: expected.ORDERS_PER_MINUTE,
    }
)
def test_report_on_exports_matches_reference_sql(spark, shop, job, sql):
    assert_matches_sql(job(spark, shop), sql, shop)


def test_top_products_limit_is_applied_before_shuffle(spark, shop, built):
    top_products_df = sellers.top_products_per_merchant(spark, built(shop))
    assert "row_number(), 5, Partial" in get_executed_plan(top_products_df)


def test_wide_table_is_partitioned_by_year(spark, shop, built, tmp_path):
    sales.sales_wide_table(spark, built(shop), str(tmp_path))
    assert (tmp_path / "sales_wide/sale_year=2021").is_dir()


def test_buyer_estimates_are_within_five_percent(spark, tmp_path):
    data_dir = sample_dir("sf0.1")
    exact_counts = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(expected.MONTHLY_BUYERS, data_dir))
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_tuples(
            estimates.approx_monthly_buyers(spark, data_dir, tmp_path)
        )
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    monthly_group_count = sum(month is not None for _, month, _ in exact_counts)
    assert (
        spark.read.parquet(f"{tmp_path}/buyer_sketches").count() == monthly_group_count
    )


def test_order_value_quantile_rank_error_is_within_half_a_percent(spark, shop, built):
    for data_dir, source_dir in [(shop, built(shop)), (sample_dir("sf0.1"),) * 2]:
        values_by_month = defaultdict(list)
        for month, value in collect_tuples(
            run_sql(expected.MONTHLY_ORDER_VALUES, data_dir)
        ):
            values_by_month[month].append(value)
        quantiles = collect_tuples(
            estimates.approx_order_value_quantiles(spark, source_dir)
        )
        assert sorted(row[:2] for row in quantiles) == [
            (m, p) for m in sorted(values_by_month) for p in (50, 90, 99)
        ]
        for month, percentile, count, value in quantiles:
            assert (
                count == len(values_by_month[month]) and value in values_by_month[month]
            )
            assert (
                sum(other < value for other in values_by_month[month])
                <= count * (percentile + 0.5) / 100
            )
            assert (
                sum(other <= value for other in values_by_month[month])
                >= count * (percentile - 0.5) / 100
            )


def test_detects_hot_keys_with_approximate_counts(spark, shop, empty_shop):
    for data_dir in (shop, empty_shop, sample_dir("sf0.1")):
        hot_keys = {
            row[:2]: row[2:]
            for row in collect_tuples(estimates.approx_hot_keys(spark, data_dir))
        }
        for table, key, count, total in collect_tuples(
            run_sql(expected.KEY_FREQUENCIES, data_dir)
        ):
            reported = hot_keys.pop((table, key), None)
            if reported is None:
                assert count < total / 100
            else:
                assert count >= total / 200
                assert reported == (total, pytest.approx(count, abs=total / 200))
        assert not hot_keys
