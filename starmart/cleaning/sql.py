"""DuckDB queries that reproduce the output of the cleaning jobs from the raw exports."""

from starmart.functions.categories import CATEGORY_CORRECTIONS
from starmart.functions.sql import (
    capitalize_sql,
    normalize_country_sql,
    customer_id_sql,
    extract_digits_sql,
    map_values_sql,
    replace_tokens_sql,
    sentence_case_sql,
    collapse_whitespace_sql,
    with_ctes,
    trim_sql,
    parse_timestamp_sql,
    title_case_sql,
)


def _dedup_sql(relation: str, keys: str, order_by: str = "row_no") -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def _iso_timestamp_sql(expr: str) -> str:
    return f"strftime({parse_timestamp_sql(expr)}, '%Y-%m-%dT%H:%M:%S')"


def _dedup_by_user_sql(export_name: str) -> str:
    subquery = f"""(
        SELECT * REPLACE (
            {customer_id_sql("user_id")} AS user_id,
            replace(replace({title_case_sql(trim_sql("name"))}, '.', '. '), '-', '- ') AS name)
        FROM user_exports WHERE export_name = '{export_name}')"""
    return _dedup_sql(subquery, "user_id")


def _clean_directory_sql(table: str, key: str) -> str:
    phone_digits = rf"regexp_replace({extract_digits_sql('contact_number')}, '^1(\d{{10}})$', '\1')"
    return f"""(
        SELECT * REPLACE (
            {_iso_timestamp_sql("creation_date")} AS creation_date,
            {collapse_whitespace_sql(title_case_sql("street"))} AS street,
            {normalize_country_sql("country")} AS country,
            CASE WHEN length({phone_digits}) = 10
                     THEN concat_ws('-', {phone_digits}[1:3], {phone_digits}[4:6], {phone_digits}[7:10])
                 WHEN contact_number IS NOT NULL THEN 'Invalid Number' END AS contact_number)
        FROM {_dedup_sql(_dedup_sql(table, key), "name")})"""


_MERCHANT_ID = r"regexp_replace(merchant_id, 'MERCHANT(\d)', 'M\1', 'g')"
_STAFF_ID = r"regexp_replace(staff_id, 'STAFF(\d)', 'S\1', 'g')"
_LINE_PRODUCT_ID = f"replace(upper({trim_sql('product_id')}), 'PRODUCT', 'P')"
_QUANTITY = f"coalesce(TRY_CAST({extract_digits_sql('quantity')} AS INTEGER), 0)"
_PRICE = "TRY_CAST(price AS DECIMAL(10, 2))"
_CATEGORY_WORD = f"if(lower(part) = 'and', 'and', {capitalize_sql('part')})"
_LEVEL_WORD = f"if(n = 1, {capitalize_sql('part')}, part)"
_DAYS = trim_sql("replace(estimated_arrival, 'days', '')")

CLEAN_PRODUCTS = with_ctes(
    f"""
    SELECT product_id, upper({trim_sql("product_name")}) AS product_name,
           {replace_tokens_sql(collapse_whitespace_sql("product_type"), "[^ ]+| ", _CATEGORY_WORD)} AS product_type,
           round_even(price * 100, 0) / 100 AS price
    FROM {_dedup_sql("listings", "product_id", "row_no DESC")} AS kept
    WHERE upper(kept.product_type) <> 'OTHERS'""",
    listings=f"""
    SELECT * REPLACE (
        'P' || substr(upper(replace(replace(product_id, ' ', ''), '-', '')), 8) AS product_id,
        coalesce({map_values_sql("product_type", CATEGORY_CORRECTIONS)}, product_type, 'UNKNOWN')
            AS product_type)
    FROM product_list""",
)

CLEAN_USER_PROFILES = f"""
    SELECT user_id, coalesce({_iso_timestamp_sql("creation_date")}, 'Invalid Data') AS creation_date, name,
           {title_case_sql("street")} AS street, state, city, upper(country) AS country,
           coalesce({_iso_timestamp_sql("birthdate")}, 'Invalid Data') AS birthdate,
           gender, device_address, user_type
    FROM {_dedup_by_user_sql("user_data")}"""

CLEAN_USER_CARDS = f"""
    SELECT user_id, name, sha256(credit_card_number) AS credit_card_number,
           upper(issuing_bank) AS issuing_bank
    FROM {_dedup_by_user_sql("user_credit_card")}"""

CLEAN_USER_JOBS = f"""
    SELECT user_id, name, job_title, coalesce(job_level, 'N/A') AS job_level
    FROM {_dedup_by_user_sql("user_job")}"""

CLEAN_ORDER_LINKS = f"""
    SELECT file_no, order_id, {_MERCHANT_ID} AS merchant_id, {_STAFF_ID} AS staff_id
    FROM order_links"""

CLEAN_MERCHANTS = f"""
    SELECT {_MERCHANT_ID} AS merchant_id, creation_date, name, street, state, city, country,
           contact_number
    FROM {_clean_directory_sql("merchant_data", "merchant_id")}"""

_STAFF_WITH_ROW_NO = f"""
    SELECT row_no, {_STAFF_ID} AS staff_id, name,
           {replace_tokens_sql(collapse_whitespace_sql("job_level"), "[^ ]+| ", _LEVEL_WORD)} AS job_level,
           street, state, city, country, contact_number, creation_date
    FROM {_clean_directory_sql("staff_data", "staff_id")}"""

CLEAN_STAFF = f"SELECT * EXCLUDE (row_no) FROM ({_STAFF_WITH_ROW_NO})"

STAFF_AS_EXPORTED = f"""
    SELECT row_number() OVER (ORDER BY creation_date NULLS LAST, row_no) AS position,
           nullif(COLUMNS(* EXCLUDE (row_no)), '')
    FROM ({_STAFF_WITH_ROW_NO})"""

CLEAN_CAMPAIGNS = f"""
    SELECT replace(campaign_id, 'CAMPAIGN', 'C') AS campaign_id,
           {sentence_case_sql("campaign_name")} AS campaign_name,
           replace(campaign_description, '"', '') AS campaign_description,
           CASE WHEN regexp_matches(discount, '[0-9.]')
                THEN TRY_CAST(regexp_replace(discount, '[^0-9.]', '', 'g') AS DOUBLE) / 100
                ELSE 0 END AS discount
    FROM {_dedup_sql("campaign_data", "campaign_name")}"""

FIRST_CAMPAIGN_RECORDS = f"""
    SELECT order_id, row_no, ({parse_timestamp_sql("transaction_date")})::DATE AS transaction_date,
           replace(campaign_id, 'CAMPAIGN', 'C') AS campaign_id,
           TRY_CAST({extract_digits_sql("estimated_arrival")} AS INTEGER) AS estimated_arrival_in_days,
           availed IS DISTINCT FROM 0 AS availed
    FROM {_dedup_sql("campaign_transactions", "order_id")}"""

CLEAN_CAMPAIGN_TRANSACTIONS = (
    f"SELECT * EXCLUDE (row_no) FROM ({FIRST_CAMPAIGN_RECORDS})"
)

ACCEPTED_ORDER_ROWS = with_ctes(
    r"""
    SELECT file_no, row_no, received_at, order_id, buyer AS user_id,
           if(days = trunc(days), TRY_CAST(days AS INTEGER), NULL) AS estimated_arrival_in_days,
           placed::DATE AS transaction_date, copy_no
    FROM read_rows
    WHERE order_id IS NOT NULL AND read_rows.transaction_date IS NOT NULL
      AND regexp_full_match(buyer, 'U\d{5,9}')""",
    read_rows=f"""
    SELECT *, replace(upper({trim_sql("user_id")}), 'USER', 'U') AS buyer,
           TRY_CAST(regexp_extract({_DAYS}, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE) AS days,
           {parse_timestamp_sql("transaction_date")} AS placed,
           row_number() OVER (
               PARTITION BY file_no, order_id, user_id, estimated_arrival, transaction_date
               ORDER BY row_no) AS copy_no
    FROM order_data""",
)

CLEAN_ORDERS = (
    f"SELECT * EXCLUDE (copy_no) FROM ({ACCEPTED_ORDER_ROWS}) WHERE copy_no = 1"
)

CLEAN_ORDER_DELAYS = "SELECT DISTINCT order_id, delay_in_days FROM order_delays"

CLEAN_LINE_ITEMS = with_ctes(
    r"""
    SELECT file_no, min(row_no) AS row_no, order_id, product_id, product_name, quantity, price
    FROM pairs WHERE regexp_full_match(product_id, 'P\d{5}') GROUP BY ALL""",
    pairs=f"""
    SELECT file_no, row_no, prices.order_id, {_LINE_PRODUCT_ID} AS product_id,
           {title_case_sql("product_name")} AS product_name, {_QUANTITY} AS quantity, {_PRICE} AS price
    FROM line_item_products JOIN line_item_prices AS prices USING (file_no, row_no)""",
)

CLEAN_LINE_PRICES = f"""
    SELECT file_no, row_no, order_id, {_PRICE} AS price, {_QUANTITY} AS quantity
    FROM {_dedup_sql("line_item_prices", "file_no, order_id, price, quantity")} AS raw
    WHERE raw.price IS NOT NULL AND raw.quantity IS NOT NULL"""

CLEAN_LINE_PRODUCTS = with_ctes(
    r"FROM typed WHERE product_name IS NOT NULL AND regexp_full_match(product_id, 'P\d{5}')",
    typed=f"""
    SELECT file_no, row_no, order_id, {title_case_sql("product_name")} AS product_name,
           {_LINE_PRODUCT_ID} AS product_id
    FROM {_dedup_sql("line_item_products", "file_no, order_id, product_name, product_id")}""",
)
