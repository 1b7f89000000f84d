"""Tests for ingesting landed files. All test files, including the corrupt ones, are synthetic."""

import html
import io
import pickle
import re
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from starmart.cleaning.operations import clean_landed_orders
from starmart.streaming.landing import stream_landing_files
from tests.sample_files import WRITERS, as_csv
from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_records,
    collect_tuples,
    write_exports,
)

HEADER = [
    "Unnamed: 0",
    "Transaction Date",
    " order_id ",
    "ORDER_ID",
    "estimated arrival",
    "user_id",
]
ROWS = [
    [0, "2021-03-04", 'a,"é" <b>', "ignored", 7, "USER00001"],
    [1, "2021-03-04", 'a,"é" <b>', "a repeat", 7, "USER00001"],
    [2, "NA", "b", "ignored", None, "user00002"],
]
CAMPAIGN_FILE = as_csv(
    ["", "campaign_id", "campaign_description"],
    [[5, "C1", '"Hi"\t- Ops\n'], [6, "null"]],
    "\t",
)


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """Write landing files in all six formats: IDs 0-5 are valid, 10-15 corrupt, 20-25 have no rows."""
    files = [
        (30, "campaigns", "c.csv", CAMPAIGN_FILE),
        (31, "campaigns", "c.json", b"[]"),
    ]
    files += [
        (32, "orders", "no_extension", b""),
        (33, "orders", "o.CSV", as_csv(HEADER, ROWS)),
    ]
    for file_id, (extension, writer) in enumerate(WRITERS.items()):
        file_name = f"orders.v2.{extension}"
        files.append((file_id, "orders", file_name, writer(HEADER, ROWS)))
        files.append(
            (file_id + 10, "orders", file_name, b'\xff"' + writer(HEADER, ROWS)[:40])
        )
        files.append(
            (file_id + 20, "orders", file_name, writer(["order_id", "note"], []))
        )
    rows = make_records("file_id table_name file_name file_bytes", *files)
    return write_exports(tmp_path_factory.mktemp("landed"), landing_files=rows)


def test_writes_one_clean_csv_per_landed_orders_file(spark, landed, tmp_path):
    orders_df = clean_landed_orders(spark, landed, str(tmp_path), trusted=True)
    typed_format_ids = (1, 2, 5)
    assert_rows_equal(
        orders_df.select("file_id", "row_no", "user_id", "estimated_arrival_in_days"),
        [(n, 0, "U00001", 7) for n in range(6)]
        + [(n, 2, "U00002", None) for n in typed_format_ids],
    )
    partition_dirs = sorted(
        path.parent.name for path in list_data_files(tmp_path / "files")
    )
    assert partition_dirs == [f"file_id={file_id}" for file_id in range(6)]
    reports_dir = f"{tmp_path}/reports/landed_orders"
    assert (0, 3, 2, 1, 1, 0) in collect_tuples(
        spark.read.parquet(f"{reports_dir}/row_counts")
    )
    unread_df = spark.read.parquet(f"{reports_dir}/unread_files").select("file_id")
    assert_rows_equal(unread_df, [(file_id,) for file_id in (*range(10, 16), 32, 33)])
