"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import random
from datetime import date
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from starmart.cleaning.operations import clean_landed_orders
from starmart.cleaning.sql import FIRST_CAMPAIGN_RECORDS
from starmart.streaming import campaigns, landing, lines, orders
from starmart.streaming import sql as expected
from starmart.warehouse.sql import PRODUCT_SALE_FACT
from tests.sample_files import WRITERS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    build_export_table,
    parametrize_jobs,
    make_records,
    sample_dir,
    collect_tuples,
    write_exports,
)

STREAMS = {
    orders.stream_clean_orders: expected.STREAMED_ORDERS,
    orders.stream_daily_orders: expected.DAILY_ORDERS,
    orders.stream_sale_fact: PRODUCT_SALE_FACT,
    lines.stream_line_items: expected.STREAMED_LINE_ITEMS,
    campaigns.stream_campaign_upsert: FIRST_CAMPAIGN_RECORDS,
}

STREAM_SOURCE_TABLES = {
    lines.stream_line_items: ["line_item_products", "line_item_prices"],
    campaigns.stream_campaign_upsert: ["campaign_transactions"],
    landing.stream_landing_files: ["landing_files"],
}


def run_with_crash_recovery(spark, job, source_dir, tmp_path, **options):
    """Stream a random half of the input, clear the commit log, then restart with the rest."""
    source_table_names = STREAM_SOURCE_TABLES.get(job, ["order_data"])
    data_dir = write_exports(tmp_path / "raw", on_top_of=source_dir)
    rng = random.Random(8)
    tables = {}
    for name in source_table_names:
        path = tmp_path / "raw" / f"{name}.parquet"
        table = pq.read_table(path)
        tables[path] = table.take(rng.sample(range(len(table)), len(table)))
        path.unlink()
        path.mkdir()
    for path, table in tables.items():
        pq.write_table(table.slice(0, len(table) // 2), path / "first.parquet")
    job(spark, data_dir, f"{tmp_path}/out", **options)
    [commits_dir] = tmp_path.glob("out/checkpoints/*/commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()
    for path, table in tables.items():
        pq.write_table(table.slice(len(table) // 2), path / "second.parquet")
    return job(spark, data_dir, f"{tmp_path}/out", **options)


@parametrize_jobs(STREAMS)
def test_resumed_stream_matches_reference_sql(spark, shop, tmp_path, job, sql):
    assert_matches_sql(run_with_crash_recovery(spark, job, shop, tmp_path), sql, shop)


def test_single_file_is_streamed_in_multiple_micro_batches(spark, shop, tmp_path):
    for _ in range(2):
        result_df = orders.stream_clean_orders(spark, shop, str(tmp_path))
        assert_matches_sql(result_df, expected.STREAMED_ORDERS, shop)
    assert len(list(tmp_path.glob("checkpoints/orders/commits/[0-9]"))) == 3


def order_rows(order_ids):
    return make_records(
        "order_id", *order_ids, user_id="USER00001", transaction_date="2021-03-04"
    )


def test_stream_reads_rows_appended_to_single_file(spark, tmp_path):
    for order_ids in ("ab", "abcde"):
        data_dir = write_exports(tmp_path / "raw", order_data=order_rows(order_ids))
        result_df = orders.stream_clean_orders(spark, data_dir, f"{tmp_path}/out")
        assert_rows_equal(result_df.select("order_id"), zip(order_ids))


def test_stream_rejects_modified_file_in_source_directory(spark, tmp_path):
    path = tmp_path / "order_data.parquet/march.parquet"
    path.parent.mkdir()
    pq.write_table(build_export_table("order_data", order_rows("ab")), path)
    orders.stream_clean_orders(spark, str(tmp_path), f"{tmp_path}/out")
    pq.write_table(build_export_table("order_data", order_rows("abcde")), path)
    with pytest.raises(ValueError, match="march.parquet has changed"):
        orders.stream_clean_orders(spark, str(tmp_path), f"{tmp_path}/out")


def test_line_item_state_retains_only_unmatched_rows(spark, tmp_path):
    for price_count, pending_row_nos in [(2, [2, 3, 4]), (6, [5])]:
        data_dir = write_exports(
            tmp_path / "raw",
            line_item_products=[{"product_id": "PRODUCT00001"}] * 5,
            line_item_prices=[{"quantity": str(i % 4)} for i in range(price_count)],
        )
        result_df = lines.stream_line_items(spark, data_dir, str(tmp_path))
        assert_rows_equal(result_df.select("quantity"), zip(range(min(price_count, 4))))
        last_batch_id = max(
            int(path.name) for path in tmp_path.glob("checkpoints/*/commits/[0-9]")
        )
        state_df = spark.read.parquet(
            f"{tmp_path}/{lines.pending_table_name(last_batch_id)}"
        )
        assert_rows_equal(state_df.select("row_no"), zip(pending_row_nos))


def test_streaming_empty_export_returns_no_rows(spark, empty_shop):
    assert orders.stream_clean_orders(spark, empty_shop).isEmpty()
    assert campaigns.stream_campaign_upsert(spark, empty_shop).isEmpty()
    assert landing.stream_landing_files(spark, empty_shop).isEmpty()


def test_streamed_sample_files_match_deduplicated_batch_output(spark):
    data_dir = sample_dir("sf0.01")
    dedup_keys = {
        file["file_id"]: (
            file["file_name"].split(".")[-1],
            sha256(file["file_bytes"]).hexdigest(),
        )
        for file in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    }
    batch_rows = collect_tuples(clean_landed_orders(spark, data_dir, trusted=True))
    distinct_rows = {(*dedup_keys[file_id], *order) for file_id, *order in batch_rows}
    assert len(distinct_rows) < len(batch_rows)
    assert_rows_equal(
        landing.stream_landing_files(spark, data_dir, trusted=True), distinct_rows
    )


def test_duplicate_files_are_loaded_once(spark, tmp_path):
    header = ["order_id", "user_id", "transaction_date"]
    rows = [["a", "GUEST", "2021-03-04"], *[["b", "USER00001", "2021-03-04"]] * 2]
    contents = {ext: write(header, rows) for ext, write in WRITERS.items()}
    files = [
        ("orders", f"{i}.{ext}", data)
        for ext, data in contents.items()
        for i in range(4)
    ]
    # The corrupt file is synthetic test data.
    files += [("orders", "cut.json", b"[{"), ("orders", "copy.bak", contents["csv"])]
    files += [("campaigns", "same_bytes.csv", contents["csv"])]
    file_records = make_records("table_name file_name file_bytes", *files)
    data_dir = write_exports(tmp_path / "shop", landing_files=file_records)
    assert_rows_equal(
        run_with_crash_recovery(
            spark, landing.stream_landing_files, data_dir, tmp_path, trusted=True
        ),
        [
            (ext, sha256(data).hexdigest(), 1, "b", "U00001", None, date(2021, 3, 4))
            for ext, data in contents.items()
        ],
    )
    unread_df = spark.read.parquet(f"{tmp_path}/out/unread_files").select(
        "file_name", "status"
    )
    assert_rows_equal(unread_df, [("cut.json", "failed"), ("copy.bak", "unsupported")])
