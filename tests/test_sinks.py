"""Tests for the CSV and HTML sinks, keyed table merges and shared storage."""

import random
from datetime import datetime
from functools import partial
from types import SimpleNamespace
from xml.etree import ElementTree

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from starmart.operators.columns import as_ddl
from starmart.operators.dedup import dedup_keep_last
from starmart.sinks.files import read_written_csv, write_csv
from starmart.sinks.html import export_html, read_exported_html
from starmart.sinks.keyed_table import KeyedTable
from starmart.storage import ScratchDir, SharedPath, shared_folder
from tests.support import assert_rows_equal, list_data_files, create_df, collect_tuples


def generate_special_char_texts(count):
    """Return None followed by `count` random strings of CSV and HTML special characters."""
    tokens = [*",\"\\\n\r\t #<>&;'é\x85﻿🛒0", "NA", "null", "&amp;", "</td>"]
    rng = random.Random(7)
    return [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(count)),
    ]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    schema = {"first": "string", "at": "timestamp_ntz", "last": "string"}
    timestamps = [None, datetime(1900, 1, 1), datetime(2021, 3, 14, 2, 30, 0, 123456)]
    texts = generate_special_char_texts(3000)
    rows = [(text, timestamps[i % 3], texts[-i]) for i, text in enumerate(texts)]
    write_csv(create_df(spark, as_ddl(schema), rows), str(tmp_path))
    assert_rows_equal(read_written_csv(spark, str(tmp_path), schema), rows)


def test_html_pages_are_well_formed_and_preserve_sort_order(
    as_if_large, spark, tmp_path
):
    texts = generate_special_char_texts(500)
    df = create_df(spark, "place int, text string", list(enumerate(texts, 1))[::-1])
    export_html(df, str(tmp_path), ["place"], "A & B", ["text"])
    pages = sorted(list_data_files(tmp_path))
    assert len(pages) > 1 and {page.suffix for page in pages} == {".html"}
    trees = [ElementTree.parse(page) for page in pages]
    assert all([cell.text for cell in tree.iter("th")] == ["text"] for tree in trees)
    expected = [text or None for text in texts]
    assert [cell.text for tree in trees for cell in tree.iter("td")] == expected
    assert_rows_equal(
        read_exported_html(spark, str(tmp_path), ["text"]), enumerate(expected, 1)
    )


def test_empty_html_export_writes_header_only_page(spark, tmp_path):
    export_html(create_df(spark, "text string", []), str(tmp_path), ["text"], "Nothing")
    [page] = list_data_files(tmp_path)
    assert [cell.tag for cell in ElementTree.parse(page).find(".//tr")] == ["th"]


@pytest.fixture
def table(spark, tmp_path):
    schema = {"key": "bigint", "row_no": "bigint"}
    return KeyedTable(
        spark, str(tmp_path), schema, partial(dedup_keep_last, keys=["key"])
    )


def test_small_merge_writes_only_upserted_rows(spark, table, tmp_path):
    assert table.read().isEmpty()
    table.merge(spark.range(50_000).selectExpr("xxhash64(id) AS key", "id AS row_no"))
    snapshot_files = list_data_files(tmp_path)
    updates_df = spark.range(49_999, 50_001).selectExpr(
        "xxhash64(id) AS key", "id + 10 AS row_no"
    )
    table.merge(updates_df)
    table.merge(updates_df)
    assert (
        spark.read.parquet(
            *map(str, list_data_files(tmp_path) - snapshot_files)
        ).count()
        == 4
    )
    merged_rows = collect_tuples(table.read())
    assert sorted(row_no for _, row_no in merged_rows) == [
        *range(49_999),
        50_009,
        50_010,
    ]
    assert table.superseded() == []
    table.compact()
    assert_rows_equal(table.read(), merged_rows)
    assert len(table.superseded()) == 3


def test_failed_merge_leaves_table_unchanged(spark, table):
    table.merge(create_df(spark, "key long, row_no long", [(1, 1)]))
    failing_df = spark.range(9).selectExpr(
        "id AS key", "if(id < 8, 5, raise_error('stop')) AS row_no"
    )
    with pytest.raises(SparkRuntimeException):
        table.merge(failing_df)
    assert_rows_equal(table.read(), [(1, 1)])


def test_uncommitted_writes_are_ignored(spark, table, tmp_path):
    table.merge(create_df(spark, "key long, row_no long", [(1, 1)]))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    uncommitted_df = create_df(spark, "key long, row_no long", [(1, 9)])
    uncommitted_df.write.options(**no_success_marker).parquet(
        f"{tmp_path}/000000002-changes"
    )
    table.merge(create_df(spark, "key long, row_no long", [(2, 2)]))
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])


def test_scratch_tables_use_shared_storage_and_are_deleted_on_exit(spark):
    with ScratchDir(spark) as scratch:
        stored_df = scratch.store(spark.range(3).select(col("id") * 2))
        path = SharedPath(spark, stored_df.inputFiles()[0])
        assert_rows_equal(stored_df, [(0,), (2,), (4,)])
    assert path.uri.startswith(SharedPath(spark, shared_folder(spark)).uri)
    assert not path.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_journal_entry_is_never_overwritten(spark, tmp_path):
    entry = SharedPath(spark, f"{tmp_path}/journal/entry.json")
    entry.create_text("first é")
    with pytest.raises(FileExistsError):
        entry.create_text("second")
    assert entry.read_text() == "first é"
