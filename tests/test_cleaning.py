"""Tests for the cleaning jobs: output rows, files, reports and failure handling."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starmart.cleaning import business, customer, enterprise, marketing, operations
from starmart.cleaning import sql as expected
from starmart.cleaning.layer import CleanLayer
from starmart.sinks.files import read_written_csv
from starmart.sinks.publication import Publication
from starmart.sources.exports import MissingInputError
from tests.odd_rows import CARD_NUMBER
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    parametrize_jobs,
    make_records,
    collect_tuples,
    write_exports,
)

JOBS = {
    business.clean_products: expected.CLEAN_PRODUCTS,
    customer.clean_user_profiles: expected.CLEAN_USER_PROFILES,
    customer.clean_user_cards: expected.CLEAN_USER_CARDS,
    customer.clean_user_jobs: expected.CLEAN_USER_JOBS,
    enterprise.clean_order_links: expected.CLEAN_ORDER_LINKS,
    enterprise.clean_merchants: expected.CLEAN_MERCHANTS,
    enterprise.clean_staff: expected.CLEAN_STAFF,
    enterprise.export_staff_html: expected.STAFF_AS_EXPORTED,
    marketing.clean_campaigns: expected.CLEAN_CAMPAIGNS,
    marketing.clean_campaign_transactions: expected.CLEAN_CAMPAIGN_TRANSACTIONS,
    operations.clean_orders: expected.CLEAN_ORDERS,
    operations.clean_order_delays: expected.CLEAN_ORDER_DELAYS,
    operations.clean_line_items: expected.CLEAN_LINE_ITEMS,
    operations.clean_line_prices: expected.CLEAN_LINE_PRICES,
    operations.clean_line_products: expected.CLEAN_LINE_PRODUCTS,
}


@parametrize_jobs(JOBS)
def test_job_matches_reference_sql(spark, shop, job, sql):
    assert_matches_sql(job(spark, shop), sql, shop)


def test_drops_product_whose_latest_type_is_others(spark, shop):
    products_df = CleanLayer(spark, shop).table("products")
    assert_rows_equal(
        products_df.filter("product_id IN ('P90001', 'P90002')"),
        [("P90001", "SECOND SAW", "Tools", 1.01)],
    )


def test_deduplicates_orders_per_file_and_keeps_rows_with_invalid_dates(
    spark, tmp_path
):
    rows = make_records(
        "file_no order_id transaction_date",
        (1, "a", "2021-03-04"),
        (1, "a", "2021-03-04"),
        (2, "a", "2021-03-04"),
        (2, "b", None),
        (2, "c", "junk"),
        user_id="USER00001",
    )
    orders_df = CleanLayer(spark, write_exports(tmp_path, order_data=rows)).table(
        "orders"
    )
    assert_rows_equal(
        orders_df.select("row_no", "order_id", "transaction_date"),
        [(0, "a", date(2021, 3, 4)), (2, "a", date(2021, 3, 4)), (4, "c", None)],
    )


def test_line_items_are_joined_by_position_and_deduplicated_after_cleaning(
    spark, tmp_path
):
    data_dir = write_exports(
        tmp_path,
        line_item_products=[{"order_id": "ignored", "product_id": "PRODUCT00001"}] * 3,
        line_item_prices=make_records(
            "order_id price quantity", ("a", "1", "2pcs"), ("a", "1.0", "2 pieces")
        ),
    )
    line_items_df = CleanLayer(spark, data_dir).table("line_items")
    assert_rows_equal(line_items_df, [(1, 0, "a", "P00001", None, 2, Decimal(1))])


def test_output_files_contain_cleaned_rows(spark, shop, tmp_path):
    campaigns_df = marketing.clean_campaigns(spark, shop, str(tmp_path))
    written_df = read_written_csv(
        spark, f"{tmp_path}/files/campaigns", marketing.CAMPAIGNS.schema
    )
    assert_rows_equal(written_df, collect_tuples(campaigns_df))
    duplicates_df = spark.read.parquet(f"{tmp_path}/reports/campaigns/repeated_names")
    assert ("CAMPAIGN90002", 2, False) in collect_tuples(
        duplicates_df.select("campaign_id", "group_size", "is_first")
    )


def test_rerun_overwrites_previous_output(spark, shop, tmp_path):
    def list_partitions():
        return {
            path.parent.name for path in list_data_files(tmp_path / "out/files/orders")
        }

    operations.clean_orders(spark, shop, f"{tmp_path}/out")
    assert {"file_no=1", "file_no=900"} <= list_partitions()
    order = {
        "file_no": 7,
        "order_id": "a",
        "user_id": "USER00001",
        "transaction_date": "",
    }
    operations.clean_orders(
        spark, write_exports(tmp_path, order_data=[order] * 2), f"{tmp_path}/out"
    )
    assert list_partitions() == {"file_no=7"}
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/reports/orders/row_counts"),
        [(7, 2, 1, 1, 1, 1)],
    )


def test_outputs_do_not_contain_card_numbers(spark, shop, tmp_path):
    customer.clean_user_cards(spark, shop, str(tmp_path))
    contents = [
        (
            str(pq.read_table(path).to_pylist())
            if path.suffix == ".parquet"
            else path.read_text("utf-8")
        )
        for path in list_data_files(tmp_path)
    ]
    assert any("U900001" in content for content in contents)
    assert not any(CARD_NUMBER in content for content in contents)


def test_failed_job_leaves_no_data_and_preserves_previous_output(spark, shop, tmp_path):
    def assert_job_fails():
        with pytest.raises((PySparkException, Py4JJavaError), match="unreadable date"):
            enterprise.clean_merchants(spark, shop, str(tmp_path), strict=True)

    assert_job_fails()
    assert not list_data_files(tmp_path)
    with pytest.raises(MissingInputError):
        enterprise.MERCHANTS.read(spark, str(tmp_path))
    enterprise.clean_merchants(spark, shop, str(tmp_path))
    previous_files = list_data_files(tmp_path)
    assert_job_fails()
    assert list_data_files(tmp_path) == previous_files


@pytest.mark.parametrize("step", ["hand_over", "reports"])
def test_publishes_nothing_when_any_output_fails(spark, tmp_path, step):
    def raise_disk_full(*args):
        raise OSError("the disk is full")

    old_data_dir, new_data_dir = (
        write_exports(tmp_path / name, product_list=[{"product_name": name}])
        for name in ("old", "new")
    )
    failing_job = replace(business.PRODUCTS, **{step: raise_disk_full})
    output_dir = tmp_path / "out"
    with pytest.raises(OSError):
        failing_job.run(spark, new_data_dir, str(output_dir))
    assert not list_data_files(output_dir)
    business.PRODUCTS.run(spark, old_data_dir, str(output_dir))
    previous_files = list_data_files(output_dir)
    with pytest.raises(OSError):
        failing_job.run(spark, new_data_dir, str(output_dir))
    assert list_data_files(output_dir) == previous_files
    assert_rows_equal(
        business.PRODUCTS.read(spark, str(output_dir)).select("product_name"),
        [("OLD",)],
    )


def test_next_read_completes_interrupted_publication(
    spark, shop, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Publication, "_swap", lambda *args: 1 / 0)
        business.PRODUCTS.run(spark, shop, str(tmp_path))
    assert_matches_sql(
        business.PRODUCTS.read(spark, str(tmp_path)), expected.CLEAN_PRODUCTS, shop
    )
    assert list_data_files(tmp_path / "files/products")
