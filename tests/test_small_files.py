"""Tests for writing one small CSV file per source file."""

import pytest

from starmart.cleaning.operations import clean_landed_orders
from starmart.session import using_settings
from starmart.sinks.files import write_csv, write_small_csv_files
from tests.support import list_data_files, create_df, make_records, write_exports


def read_partition_bytes(output_dir):
    return {path.parent.name: path.read_bytes() for path in list_data_files(output_dir)}


def test_small_file_writer_matches_standard_csv_writer(spark, tmp_path):
    texts = [None, "", " a ", 'say "é"', "a,b", "two\nlines", "a\rb", "\\", "#", "😀"]
    rows = [
        (key, text, -i, text) for key in (1, -2, None) for i, text in enumerate(texts)
    ]
    df = create_df(spark, "id bigint, first string, place int, last string", rows)
    df = df.selectExpr("*", "if(place < -2, DATE '0021-03-04', NULL) AS day")
    write_csv(
        df.coalesce(1).sortWithinPartitions("id", "place"),
        f"{tmp_path}/general",
        ["id"],
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_small_csv_files(df, f"{tmp_path}/small 100%", "id", "place")
    assert read_partition_bytes(tmp_path / "small 100%") == read_partition_bytes(
        tmp_path / "general"
    )
    with pytest.raises(FileExistsError):
        write_small_csv_files(df, f"{tmp_path}/general", "id", "place")


def test_writes_one_file_per_landed_file_and_overwrites_on_rerun(spark, tmp_path):
    content = b"order_id,user_id,transaction_date\na,USER00001,2021-03-04\n"
    file_records = make_records(
        "table_name file_name file_bytes", ("orders", "o.csv", content)
    )
    for count in (3, 1, 0):
        data_dir = write_exports(
            tmp_path / f"raw_{count}", landing_files=file_records * count
        )
        assert clean_landed_orders(spark, data_dir, f"{tmp_path}/out").count() == count
        output_files = (tmp_path / "out/files/landed_orders").glob("*/*")
        partition_dirs = sorted(path.parent.name for path in output_files)
        assert partition_dirs == [f"file_id={file_id}" for file_id in range(count)]
