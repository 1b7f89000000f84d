"""Read order lines from pairs of CSV files that can only be joined by row position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from starmart.operators.joins import zip_join
from starmart.sources.split_files import read_csv


def pair_line_files(
    spark: SparkSession, products_path: str, prices_path: str, file_no_pattern: str
) -> DataFrame:
    """Join product and price records on file number and row position.

    The first capture group of ``file_no_pattern`` extracts the file number from the path. Unmatched
    records are dropped, ``order_id`` comes from the price side, and strings are left unchanged.
    """

    def read_records(path: str, columns: Sequence[str]) -> DataFrame:
        file_no = regexp_extract("file_path", file_no_pattern, 1).cast("bigint")
        indexed_df = read_csv(spark, path, columns, null_words=[""])
        return indexed_df.select(file_no.alias("file_no"), "row_no", *columns)

    joined_df = zip_join(
        read_records(products_path, ["product_name", "product_id"]),
        read_records(prices_path, ["order_id", "price", "quantity"]),
    )
    return joined_df.withColumnRenamed("row_no", "position").select(
        "file_no",
        "position",
        "order_id",
        "product_name",
        "product_id",
        "price",
        "quantity",
    )
