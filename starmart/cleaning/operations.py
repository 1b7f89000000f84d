"""Cleaning jobs for operations data: orders, line items and order delays.

Deduplication is per source file, so an order that is resent in a later file is kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, isnull

from starmart.buckets import BucketSpec, repartition_by_bucket
from starmart.cleaning.job import TABLES_FOLDER, CleaningJob, Reports
from starmart.functions.dates import coerce_date
from starmart.functions.identifiers import (
    PRODUCT_ID_PATTERN,
    USER_ID_PATTERN,
    line_product_id,
    order_user_id,
)
from starmart.functions.numbers import (
    PRICE_TYPE,
    parse_days_suffix,
    parse_money,
    parse_quantity,
)
from starmart.functions.text import matches, title_case
from starmart.operators.columns import Rules, apply_rules, text_columns
from starmart.operators.dedup import distinct_rows
from starmart.operators.joins import build_codebook, equi_join, zip_join
from starmart.operators.profiling import all_not_null, stage_row_counts
from starmart.session import run_concurrently
from starmart.sinks.files import (
    rebalance_by,
    write_csv,
    write_parquet,
    write_small_csv_files,
)
from starmart.sinks.publication import Publication
from starmart.sources.exports import (
    EXPORT_SCHEMAS,
    FILE_POSITION,
    ORDER_COLUMNS,
    read_landed_files,
)
from starmart.sources.landing import decode_landed, landed_records, unread_files
from starmart.storage import materialize, new_run_folder

# Required columns: rows with a null in any of these are dropped.
CRITICAL_ORDER_COLUMNS = ("order_id", "user_id", "transaction_date")
CRITICAL_PRICE_COLUMNS = ("quantity", "price")
CRITICAL_PRODUCT_COLUMNS = ("product_id", "product_name")

ORDER_RULES: Rules = {
    "user_id": order_user_id,
    "estimated_arrival": parse_days_suffix,
    "transaction_date": coerce_date,
}
LINE_PRODUCT_RULES: Rules = {"product_id": line_product_id, "product_name": title_case}
LINE_PRICE_RULES: Rules = {"price": parse_money, "quantity": parse_quantity}

ORDER_VALUE_SCHEMA = {
    **text_columns("order_id", "user_id"),
    "estimated_arrival_in_days": "int",
    "transaction_date": "date",
}
LINE_VALUE_SCHEMA = {
    **text_columns("order_id", "product_id", "product_name"),
    "quantity": "int",
    "price": PRICE_TYPE,
}


def has_valid_user() -> Column:
    """Check whether a raw order's user id is well-formed after standardisation."""
    return matches(order_user_id("user_id"), USER_ID_PATTERN)


def filter_valid_orders(raw: DataFrame) -> DataFrame:
    """Keep raw orders with all required fields and a valid user id. Supports streaming."""
    return raw.filter(all_not_null(CRITICAL_ORDER_COLUMNS) & has_valid_user())


def standardize_orders(raw: DataFrame) -> DataFrame:
    """Standardise the values of raw orders; an unreadable date or estimate becomes null."""
    typed_df = apply_rules(raw, ORDER_RULES)
    return typed_df.withColumnRenamed("estimated_arrival", "estimated_arrival_in_days")


def tidy_orders(raw: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Deduplicate valid orders within each file, keeping the first row, and standardise them.

    All columns except the order fields, ``row_no`` and ``received_at`` identify the source file.
    """
    carry_cols = [name for name in raw.columns if name == "received_at"]
    return standardize_orders(
        distinct_rows(
            repartition_by_bucket(filter_valid_orders(raw), buckets), carry=carry_cols
        )
    )


def count_orders_by_stage(raw: DataFrame, file_column: str = "file_no") -> DataFrame:
    """Count the input, distinct, complete, clean, and clean but undated rows per order file."""
    checks = {
        "rows_complete": all_not_null(CRITICAL_ORDER_COLUMNS),
        "rows_clean": has_valid_user(),
        "rows_undated": isnull(coerce_date("transaction_date")),
    }
    return stage_row_counts(
        raw.select(file_column, *ORDER_COLUMNS), checks, by=[file_column]
    )


def standardize_line_products(raw: DataFrame) -> DataFrame:
    """Standardise product ids and names, keeping only rows with a well-formed product id."""
    return apply_rules(raw, LINE_PRODUCT_RULES).filter(
        matches("product_id", PRODUCT_ID_PATTERN)
    )


def standardize_line_prices(raw: DataFrame) -> DataFrame:
    """Parse price and quantity into numeric types."""
    return apply_rules(raw, LINE_PRICE_RULES)


def join_line_items(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Join products and prices by position into typed line items, keeping duplicates.

    The order id comes from ``prices``. Supports streaming.
    """
    joined_df = zip_join(products.drop("order_id"), prices)
    return standardize_line_prices(standardize_line_products(joined_df)).select(
        *FILE_POSITION, *LINE_VALUE_SCHEMA
    )


def tidy_line_items(
    products: DataFrame, prices: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Join and standardise line items, then deduplicate within each file, keeping the first row.

    To reduce shuffle size when repartitioning into ``buckets``, product id and name are
    dictionary-encoded where possible, and price and quantity are parsed to numbers first.
    """
    product_cols = list(LINE_PRODUCT_RULES)
    codebook = build_codebook(products, *product_cols) if buckets else None
    if codebook is None:
        return distinct_rows(
            repartition_by_bucket(join_line_items(products, prices), buckets)
        )
    encoded_df = equi_join(
        products, broadcast(codebook), [], "inner", null_safe=product_cols
    )
    joined_df = zip_join(
        encoded_df.select(*FILE_POSITION, "code"), standardize_line_prices(prices)
    )
    decoded_df = repartition_by_bucket(joined_df, buckets).join(
        broadcast(standardize_line_products(codebook)), "code"
    )
    return distinct_rows(decoded_df.select(*FILE_POSITION, *LINE_VALUE_SCHEMA))


def tidy_line_prices(raw: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate price rows and standardise the rest."""
    return standardize_line_prices(
        distinct_rows(raw.filter(all_not_null(CRITICAL_PRICE_COLUMNS)))
    )


def tidy_line_products(raw: DataFrame) -> DataFrame:
    """Drop incomplete, duplicate and invalid product rows and standardise the rest."""
    return standardize_line_products(
        distinct_rows(raw.filter(all_not_null(CRITICAL_PRODUCT_COLUMNS)))
    )


def tidy_order_delays(raw: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Drop exact duplicate delay records. Different delays for the same order are all kept."""
    return repartition_by_bucket(raw, buckets).distinct()


def _write_csv_per_file(rows: DataFrame, path: str) -> None:
    sorted_df = rebalance_by(rows, "file_no").sortWithinPartitions(*FILE_POSITION)
    write_csv(sorted_df, path, apart_by=["file_no"])


def _order_reports(clean: DataFrame, raw: DataFrame) -> Reports:
    return {"row_counts": count_orders_by_stage(raw)}


def _delay_reports(clean: DataFrame, raw: DataFrame) -> Reports:
    return {"row_counts": stage_row_counts(raw, checks={})}


def _line_reports(clean: DataFrame, products: DataFrame, prices: DataFrame) -> Reports:
    product_files, price_files = (
        df.select("file_no").distinct() for df in (products, prices)
    )
    file_pairs = product_files.join(price_files, "file_no")
    counts = clean.groupBy("file_no").agg(count("*").alias("rows_clean"))
    return {"row_counts": file_pairs.join(counts, "file_no", "left").fillna(0)}


def _line_export_reports(
    required_cols: tuple[str, ...], clean: DataFrame, raw: DataFrame
) -> Reports:
    checks = {"rows_complete": all_not_null(required_cols)}
    return {"row_counts": stage_row_counts(raw.drop("row_no"), checks, by=["file_no"])}


ORDERS = CleaningJob(
    table="orders",
    department="operations",
    inputs=("order_data",),
    schema={**FILE_POSITION, "received_at": "timestamp_ntz", **ORDER_VALUE_SCHEMA},
    tidy=tidy_orders,
    hand_over=_write_csv_per_file,
    reports=_order_reports,
    by_order=True,
)

ORDER_DELAYS = CleaningJob(
    table="order_delays",
    department="operations",
    inputs=("order_delays",),
    schema=EXPORT_SCHEMAS["order_delays"],
    tidy=tidy_order_delays,
    reports=_delay_reports,
    by_order=True,
)

LINE_ITEMS = CleaningJob(
    table="line_items",
    department="operations",
    inputs=("line_item_products", "line_item_prices"),
    schema={**FILE_POSITION, **LINE_VALUE_SCHEMA},
    tidy=tidy_line_items,
    hand_over=_write_csv_per_file,
    reports=_line_reports,
    by_order=True,
)

LINE_PRICES = CleaningJob(
    table="line_prices",
    department="operations",
    inputs=("line_item_prices",),
    schema={
        **FILE_POSITION,
        "order_id": "string",
        "price": PRICE_TYPE,
        "quantity": "int",
    },
    tidy=tidy_line_prices,
    hand_over=_write_csv_per_file,
    reports=partial(_line_export_reports, CRITICAL_PRICE_COLUMNS),
)

LINE_PRODUCTS = CleaningJob(
    table="line_products",
    department="operations",
    inputs=("line_item_products",),
    schema=EXPORT_SCHEMAS["line_item_products"],
    tidy=tidy_line_products,
    hand_over=_write_csv_per_file,
    reports=partial(_line_export_reports, CRITICAL_PRODUCT_COLUMNS),
)


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct, valid orders as CSV per source file and report row counts per stage."""
    return ORDERS.run(spark, data_dir, output_dir)


def clean_order_delays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distinct delay records as CSV and report row counts before and after deduplication."""
    return ORDER_DELAYS.run(spark, data_dir, output_dir)


def clean_line_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join product and price files by position and write clean line items as CSV per file pair."""
    return LINE_ITEMS.run(spark, data_dir, output_dir)


def clean_line_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the price files without their product files and write them as CSV per file."""
    return LINE_PRICES.run(spark, data_dir, output_dir)


def clean_line_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the product files without their price files and write them as CSV per file."""
    return LINE_PRODUCTS.run(spark, data_dir, output_dir)


def clean_landed_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trusted: bool = False,
) -> DataFrame:
    """Convert the branches' order files, in any of six formats, to one clean CSV file each.

    Reports row counts per file and lists unreadable files with the failure reason.
    """
    files_df = read_landed_files(spark, data_dir).filter("table_name = 'orders'")
    base_dir = output_dir or new_run_folder(spark, "clean_landed_orders")
    decoded_df = materialize(decode_landed(files_df, trusted))
    raw = landed_records(decoded_df, "orders")
    table_subdir = f"{TABLES_FOLDER}/landed_orders"
    with Publication(spark, base_dir, "landed_orders").draft() as staging_dir:
        clean_df = write_parquet(tidy_orders(raw), f"{staging_dir}/{table_subdir}")
        csv_dir, reports_dir = (
            f"{staging_dir}/{subdir}/landed_orders" for subdir in ("files", "reports")
        )
        run_concurrently(
            spark,
            [
                # Each landed file was decoded in one task, so it is small enough to write in one.
                partial(write_small_csv_files, clean_df, csv_dir, "file_id", "row_no"),
                partial(
                    write_parquet,
                    count_orders_by_stage(raw, "file_id"),
                    f"{reports_dir}/row_counts",
                ),
                partial(
                    write_parquet,
                    unread_files(decoded_df),
                    f"{reports_dir}/unread_files",
                ),
            ],
        )
    return spark.read.schema(clean_df.schema).parquet(f"{base_dir}/{table_subdir}")
