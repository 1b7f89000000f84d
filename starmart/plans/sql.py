"""DuckDB reference queries that compute the pipelines' results from the raw exports."""

from starmart.cleaning import sql as clean
from starmart.functions.sql import with_ctes
from starmart.warehouse.sql import STAR_TABLES
from starmart.warehouse.tables import SALE_FACT, STAR_SCHEMA_TABLES


def _users(export_name: str) -> str:
    return f"user_exports WHERE export_name = '{export_name}'"


_CLEANING_JOBS = [
    ("products", "business", "product_list", clean.CLEAN_PRODUCTS),
    ("user_profiles", "customer", _users("user_data"), clean.CLEAN_USER_PROFILES),
    ("user_cards", "customer", _users("user_credit_card"), clean.CLEAN_USER_CARDS),
    ("user_jobs", "customer", _users("user_job"), clean.CLEAN_USER_JOBS),
    ("order_links", "enterprise", "order_links", clean.CLEAN_ORDER_LINKS),
    ("merchants", "enterprise", "merchant_data", clean.CLEAN_MERCHANTS),
    ("staff", "enterprise", "staff_data", clean.CLEAN_STAFF),
    ("campaigns", "marketing", "campaign_data", clean.CLEAN_CAMPAIGNS),
    (
        "campaign_transactions",
        "marketing",
        "campaign_transactions",
        clean.CLEAN_CAMPAIGN_TRANSACTIONS,
    ),
    ("orders", "operations", "order_data", clean.CLEAN_ORDERS),
    ("order_delays", "operations", "order_delays", clean.CLEAN_ORDER_DELAYS),
    ("line_items", "operations", "line_item_products", clean.CLEAN_LINE_ITEMS),
]

CLEANING_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT 'clean_{table}' AS job_name, '{department}' AS department,
           (SELECT count(*) FROM {source}) AS rows_in, (SELECT count(*) FROM ({query})) AS rows_out"""
    for table, department, source, query in _CLEANING_JOBS
)

STAR_TABLE_SIZES = with_ctes(
    " UNION ALL ".join(f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count,
               count(DISTINCT {table.key}) AS distinct_keys, count(*) AS backup_rows
        FROM {table.name}""" for table in STAR_SCHEMA_TABLES),
    **STAR_TABLES,
)

STAR_AFTER_RESTART = f"""
    SELECT table_name, row_count, if(table_name = '{SALE_FACT.name}', 2, 1) AS finished_in_run
    FROM ({STAR_TABLE_SIZES})"""
