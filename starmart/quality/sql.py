"""DuckDB queries over the raw exports that define the expected output of each quality report."""

from starmart.cleaning import sql as clean
from starmart.functions.sql import (
    DATE_FORMATS,
    normalize_country_sql,
    customer_id_sql,
    with_ctes,
    parse_timestamp_sql,
)
from starmart.quality.constraints import EXPORTED_DIMENSIONS
from starmart.warehouse import sql as star
from starmart.warehouse.tables import (
    DIMENSIONS,
    PLACEHOLDERS,
    SALE_FACT,
    STAR_SCHEMA_TABLES,
)

_union_all = " UNION ALL ".join


def _first_row_per_key(table: str, key: str) -> str:
    return f"(FROM {table} QUALIFY row_no = min(row_no) OVER (PARTITION BY {key}))"


def _is_placeholder(column: str) -> str:
    return f"{column} = '{PLACEHOLDERS[column]}'" if column in PLACEHOLDERS else "false"


def _null_counts_sql(
    table: str, relation: str, file_no_expr: str, filter_clause: str
) -> str:
    null_flags = f"""
        SELECT {file_no_expr}::BIGINT AS file_no,
               COLUMNS(lambda name: name NOT IN ('file_no', 'row_no')) IS NULL
        FROM {relation}"""
    return f"""
        SELECT '{table}' AS table_name, file_no, column_name,
               count(*) FILTER (is_null) AS null_count, count(*) AS row_count
        FROM (UNPIVOT ({null_flags}) ON COLUMNS(* EXCLUDE (file_no)) INTO NAME column_name VALUE is_null)
        GROUP BY file_no, column_name {filter_clause}"""


DUPLICATE_KEYS = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, row_no, {key} AS key_value,
           count(*) OVER (PARTITION BY {key}) AS group_size,
           row_no = min(row_no) OVER (PARTITION BY {key}) AS is_first
    FROM {relation} QUALIFY group_size > 1"""
    for table, key, relation in [
        ("merchant_data", "merchant_id", "merchant_data"),
        ("staff_data", "staff_id", "staff_data"),
        ("campaign_data", "campaign_name", "campaign_data"),
        ("campaign_transactions", "order_id", "campaign_transactions"),
        ("merchant_data", "name", _first_row_per_key("merchant_data", "merchant_id")),
        ("staff_data", "name", _first_row_per_key("staff_data", "staff_id")),
    ]
)

DUPLICATE_LINKS = """
    SELECT file_no, order_id, merchant_id, staff_id, count(*) AS copies
    FROM order_links GROUP BY ALL HAVING copies > 1"""

USER_DEDUP_METRICS = f"""
    SELECT export_name, sum(size)::BIGINT AS rows_in,
           sum(if(size > 1, size, 0))::BIGINT AS duplicate_rows,
           sum(size - 1)::BIGINT AS rows_removed, count(*) AS rows_out
    FROM (SELECT export_name, {customer_id_sql("user_id")}, count(*) AS size
          FROM user_exports GROUP BY ALL)
    GROUP BY ALL"""

_HAS_NULLS = "HAVING null_count > 0"
_ANY_HAS_NULLS = "QUALIFY max(null_count) OVER () > 0"

NULL_COUNTS = _union_all(
    [
        _null_counts_sql("order_links", "order_links", "file_no", _HAS_NULLS),
        _null_counts_sql("merchant_data", "merchant_data", "NULL", _HAS_NULLS),
        _null_counts_sql("staff_data", "staff_data", "NULL", _HAS_NULLS),
        _null_counts_sql(
            "campaign_data",
            _first_row_per_key("campaign_data", "campaign_name"),
            "NULL",
            _ANY_HAS_NULLS,
        ),
        _null_counts_sql(
            "campaign_transactions",
            f"({clean.CLEAN_CAMPAIGN_TRANSACTIONS})",
            "NULL",
            _ANY_HAS_NULLS,
        ),
    ]
)

_FORM_BRANCHES = " ".join(
    f"WHEN regexp_full_match(text, '{pattern}') THEN '{format_name}'"
    for format_name, (pattern, _) in DATE_FORMATS.items()
)

DATE_FORMAT_PROFILE = with_ctes(
    f"""
    SELECT table_name, column_name,
           CASE WHEN text IS NULL THEN 'missing' WHEN moment IS NULL THEN 'unreadable'
                {_FORM_BRANCHES} END AS date_form,
           count(*) AS row_count, min(moment)::DATE AS earliest_day, max(moment)::DATE AS latest_day
    FROM (SELECT *, {parse_timestamp_sql("text")} AS moment FROM texts) GROUP BY ALL""",
    texts=_union_all(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS text"
        f" FROM {table} WHERE {condition}"
        for table, column, condition in [
            ("order_data", "transaction_date", "true"),
            ("campaign_transactions", "transaction_date", "true"),
            ("merchant_data", "creation_date", "true"),
            ("staff_data", "creation_date", "true"),
            ("user_exports", "creation_date", "export_name = 'user_data'"),
            ("user_exports", "birthdate", "export_name = 'user_data'"),
        ]
    ),
)

COUNTRY_SPELLINGS = f"""
    SELECT raw_country, {normalize_country_sql("raw_country")} AS clean_country, row_count
    FROM (SELECT country AS raw_country, count(*) AS row_count
          FROM (SELECT country FROM merchant_data UNION ALL SELECT country FROM staff_data)
          WHERE country IS NOT NULL GROUP BY ALL)"""

ORDER_STAGE_COUNTS = with_ctes(
    """
    SELECT file_no, count(*) AS rows_read, count(DISTINCT raw) AS rows_distinct,
           count(DISTINCT raw) FILTER (is_complete) AS rows_complete,
           count(c.order_id) AS rows_clean,
           count(c.order_id) - count(c.transaction_date) AS rows_undated
    FROM raw_rows LEFT JOIN clean_orders c USING (file_no, row_no) GROUP BY ALL""",
    raw_rows="""
    SELECT file_no, row_no, [order_id, user_id, estimated_arrival, transaction_date] AS raw,
           (order_id || user_id || transaction_date) IS NOT NULL AS is_complete
    FROM order_data""",
    clean_orders=clean.CLEAN_ORDERS,
)

FIRST_CLEAN_ORDERS = f"""
    SELECT file_no, (row_number() OVER (PARTITION BY file_no ORDER BY row_no))::INTEGER AS position,
           order_id, user_id, estimated_arrival_in_days, transaction_date
    FROM ({clean.CLEAN_ORDERS}) QUALIFY position <= 5"""

REJECTED_ORDERS = with_ctes(
    """
    SELECT file_no, row_no, order_id, user_id, estimated_arrival, transaction_date,
           CASE WHEN row_no > first_row_no THEN 'duplicate'
                WHEN order_id IS NULL THEN 'null_order_id'
                WHEN user_id IS NULL THEN 'null_user_id'
                WHEN transaction_date IS NULL THEN 'null_transaction_date'
                ELSE 'invalid_user_id' END AS reason
    FROM raw_rows ANTI JOIN clean_orders USING (file_no, row_no)""",
    raw_rows="""
    SELECT *, min(row_no) OVER (
        PARTITION BY file_no, order_id, user_id, estimated_arrival, transaction_date
    ) AS first_row_no
    FROM order_data""",
    clean_orders=clean.CLEAN_ORDERS,
)

LINE_PAIR_ALIGNMENT = """
    SELECT file_no, count(a.row_no) AS product_rows, count(b.row_no) AS price_rows,
           count(a.row_no + b.row_no) AS paired_rows,
           count(*) FILTER (a.order_id <> b.order_id) AS mismatched_rows,
           min(a.row_no) FILTER (a.order_id <> b.order_id) AS first_mismatch_row_no,
           paired_rows - count(a.order_id || b.order_id) AS unchecked_rows,
           paired_rows = count(*) AND mismatched_rows = 0 AS is_aligned
    FROM line_item_products a FULL JOIN line_item_prices b USING (file_no, row_no) GROUP BY 1"""

LINE_PAIR_REPAIRS = with_ctes(
    """
    SELECT file_no, order_id, a.row_no AS product_row_no, b.row_no AS price_row_no
    FROM products a JOIN prices b USING (file_no, order_id, line_no, line_count)
    WHERE a.row_no <> b.row_no""",
    **{side: f"""
        SELECT *, row_number() OVER (PARTITION BY file_no, order_id ORDER BY row_no) AS line_no,
               count(*) OVER (PARTITION BY file_no, order_id) AS line_count
        FROM line_item_{side}""" for side in ("products", "prices")},
)

RESENT_ORDERS = f"""
    SELECT order_id, count(*) AS order_rows, min(received_at) AS first_received_at,
           max(received_at) AS last_received_at, count(DISTINCT [user_id]) > 1 AS user_differs,
           count(DISTINCT [transaction_date]) > 1 AS date_differs,
           count(DISTINCT [estimated_arrival_in_days]) > 1 AS arrival_differs
    FROM ({clean.CLEAN_ORDERS}) GROUP BY 1 HAVING count(*) > 1"""

CAMPAIGN_ORDER_MISMATCHES = with_ctes(
    """
    SELECT order_id, campaign_id, transaction_date, estimated_arrival_in_days,
           CASE WHEN order_rows = 0 THEN 'no_order' WHEN same_day = 0 THEN 'date_differs'
                ELSE 'arrival_differs' END AS reason,
           order_rows
    FROM compared WHERE same_day_and_estimate = 0""",
    compared=f"""
    SELECT r.*, count(o.order_id) AS order_rows,
           count(o.order_id) FILTER ([o.transaction_date] IS NOT DISTINCT FROM [r.transaction_date])
               AS same_day,
           count(o.order_id) FILTER ((o.transaction_date, o.estimated_arrival_in_days)
               IS NOT DISTINCT FROM (r.transaction_date, r.estimated_arrival_in_days))
               AS same_day_and_estimate
    FROM ({clean.CLEAN_CAMPAIGN_TRANSACTIONS}) r
    LEFT JOIN ({clean.CLEAN_ORDERS}) o ON o.order_id = r.order_id GROUP BY ALL""",
)

LATE_ORDERS = with_ctes(
    """
    SELECT *, sum(order_count) OVER (PARTITION BY order_month ORDER BY lag_months)
              / sum(order_count) OVER (PARTITION BY order_month) AS complete_share
    FROM (SELECT date_trunc('month', transaction_date)::DATE AS order_month,
                 date_diff('month', transaction_date, received_at::DATE)::INTEGER AS lag_months,
                 count(*) AS order_count
          FROM first_arrivals GROUP BY ALL)""",
    first_arrivals=f"""
    FROM ({clean.CLEAN_ORDERS}) WHERE transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, file_no, row_no) = 1""",
)

PRIMARY_KEY_VIOLATIONS = with_ctes(
    _union_all(
        f"""
        SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS key_value,
               if({table.key} IS NULL, 'null_key', 'repeated_key') AS violation,
               count(*) AS row_count
        FROM {table.name} GROUP BY {table.key} HAVING {table.key} IS NULL OR count(*) > 1"""
        for table in DIMENSIONS
    ),
    **star.STAR_TABLES,
)

REQUIRED_COLUMN_NULLS = with_ctes(
    _union_all(
        f"""
        SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
               count(*) AS null_count, count(*) = 0 AS passed
        FROM {table.name} WHERE {field.name} IS NULL"""
        for table in STAR_SCHEMA_TABLES
        for field in table.fields
        if field.required
    ),
    **star.STAR_TABLES,
)

DOMAIN_VIOLATIONS = with_ctes(
    _union_all(
        f"""
        SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
               {table.key} AS key_value, 'too_long' AS violation
        FROM {table.name} WHERE length({field.name}) > {field.max_length}"""
        for table in EXPORTED_DIMENSIONS
        for field in table.fields
        if field.max_length
    )
    + """
    UNION ALL
    SELECT 'product_dimension', 'product_price', product_id, 'out_of_range'
    FROM products WHERE NOT abs(price) < 100000000
    UNION ALL
    SELECT 'user_dimension', 'user_creation_date', user_id, 'not_a_timestamp'
    FROM users WHERE creation_date = 'Invalid Data'
    UNION ALL
    SELECT 'user_dimension', 'user_birthdate', user_id, 'not_a_timestamp'
    FROM users WHERE birthdate = 'Invalid Data'""",
    products=clean.CLEAN_PRODUCTS,
    users=clean.CLEAN_USER_PROFILES,
    **star.STAR_TABLES,
)

ORPHAN_FACT_KEYS = with_ctes(
    _union_all(f"""
        SELECT '{table.key}' AS column_name, {table.key}::VARCHAR AS key_value,
               count(*) AS fact_rows, {_is_placeholder(table.key)} AS is_placeholder
        FROM product_sale_fact ANTI JOIN {table.name} USING ({table.key})
        WHERE {table.key} IS NOT NULL GROUP BY {table.key}""" for table in DIMENSIONS),
    **star.STAR_TABLES,
)

FACT_AUDIT = with_ctes(
    _union_all(f"""
        SELECT '{name}' AS column_name, count(*) AS row_count,
               coalesce(bool_or({name} IS NULL), false) AS has_null,
               count(*) FILTER ({_is_placeholder(name)}) AS placeholder_rows
        FROM fact""" for name in SALE_FACT.schema),
    fact=star.PRODUCT_SALE_FACT,
)

LINE_OUTCOMES = with_ctes(
    """
    SELECT file_no,
           CASE WHEN NOT EXISTS (FROM products p WHERE p.product_id = i.product_id)
                    THEN 'unknown_product'
                WHEN order_rows IS NULL THEN 'no_order'
                WHEN order_rows > 1 THEN 'repeated_order'
                WHEN link_rows > 1 THEN 'repeated_link'
                ELSE 'once' END AS outcome,
           count(*) AS line_count, sum(quantity)::BIGINT AS line_quantity,
           coalesce(sum(sale_rows), 0)::BIGINT AS fact_rows,
           coalesce(sum(sale_units), 0)::BIGINT AS fact_quantity
    FROM items i
    LEFT JOIN order_counts USING (order_id)
    LEFT JOIN link_counts USING (order_id)
    LEFT JOIN yields USING (file_no, row_no)
    GROUP BY 1, 2""",
    items=clean.CLEAN_LINE_ITEMS,
    products=clean.CLEAN_PRODUCTS,
    order_counts=f"SELECT order_id, count(*) AS order_rows FROM ({clean.CLEAN_ORDERS}) GROUP BY 1",
    link_counts=f"SELECT order_id, count(*) AS link_rows FROM ({star.ELIGIBLE_LINKS}) GROUP BY 1",
    yields=f"""
    SELECT file_no, row_no, count(*) AS sale_rows, sum(quantity) AS sale_units
    FROM ({star.SALES_WITH_ORIGIN}) GROUP BY ALL""",
)

UNKNOWN_LINK_IDS = _union_all(
    f"""
    SELECT '{key}' AS column_name, {key} AS key_value, count(*) AS link_rows
    FROM ({clean.CLEAN_ORDER_LINKS}) ANTI JOIN ({parent_sql}) USING ({key})
    WHERE {key} IS NOT NULL GROUP BY {key}"""
    for key, parent_sql in [
        ("merchant_id", clean.CLEAN_MERCHANTS),
        ("staff_id", clean.CLEAN_STAFF),
    ]
)

USER_NAME_CONFLICTS = f"""
    SELECT user_id, p.name AS profile_name, c.name AS card_name, j.name AS job_name, dimension_rows
    FROM (SELECT user_id, count(*)::INTEGER AS dimension_rows FROM ({star.USER_DIMENSION})
          WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    LEFT JOIN ({clean.CLEAN_USER_PROFILES}) p USING (user_id)
    LEFT JOIN ({clean.CLEAN_USER_CARDS}) c USING (user_id)
    LEFT JOIN ({clean.CLEAN_USER_JOBS}) j USING (user_id)"""
