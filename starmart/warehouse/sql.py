"""DuckDB reference queries that reproduce the warehouse jobs' output from the raw exports."""

from starmart.cleaning import sql as clean
from starmart.functions.calendar import HOLIDAYS
from starmart.functions.sql import customer_id_sql, map_values_sql, with_ctes
from starmart.warehouse.tables import DIMENSIONS, STAR_SCHEMA_TABLES, Table

_CUTOFF = "TIMESTAMP '2023-07-01'"
_PLACEHOLDERS = {"campaign": "C00000", "merchant": "M00000", "staff": "S0000000"}

PRODUCT_DIMENSION = f"""
    SELECT product_id, product_name, product_type,
           TRY_CAST(price AS DECIMAL(10, 2)) AS product_price
    FROM ({clean.CLEAN_PRODUCTS})"""

CAMPAIGN_DIMENSION = f"""
    SELECT campaign_id, campaign_name, campaign_description, discount AS campaign_discount
    FROM ({clean.CLEAN_CAMPAIGNS})"""

MERCHANT_DIMENSION = f"""
    SELECT merchant_id, creation_date::TIMESTAMP AS merchant_creation_date, name AS merchant_name,
           street AS merchant_street, state AS merchant_state, city AS merchant_city,
           nullif(country, '') AS merchant_country, contact_number AS merchant_contact_number
    FROM ({clean.CLEAN_MERCHANTS})"""

STAFF_DIMENSION = f"""
    SELECT staff_id, name AS staff_name, nullif(job_level, '') AS staff_job_level,
           street AS staff_street, state AS staff_state, city AS staff_city,
           nullif(country, '') AS staff_country, contact_number AS staff_contact_number,
           creation_date::TIMESTAMP AS staff_creation_date
    FROM ({clean.CLEAN_STAFF})"""

USER_DIMENSION = with_ctes(
    """
    SELECT coalesce(p.user_id, c.user_id, j.user_id) AS user_id,
           coalesce(p.name, c.name, j.name) AS user_name,
           TRY_CAST(creation_date AS TIMESTAMP) AS user_creation_date, street AS user_street,
           state AS user_state, city AS user_city, country AS user_country,
           TRY_CAST(birthdate AS TIMESTAMP) AS user_birthdate, gender AS user_gender,
           device_address AS user_device_address, user_type,
           credit_card_number AS user_credit_card_number, issuing_bank AS user_issuing_bank,
           job_title AS user_job_title, nullif(job_level, 'N/A') AS user_job_level
    FROM profiles p
    FULL JOIN cards c ON p.user_id = c.user_id AND p.name IS NOT DISTINCT FROM c.name
    FULL JOIN jobs j ON coalesce(p.user_id, c.user_id) = j.user_id
                    AND coalesce(p.name, c.name) IS NOT DISTINCT FROM j.name""",
    profiles=clean.CLEAN_USER_PROFILES,
    cards=clean.CLEAN_USER_CARDS,
    jobs=clean.CLEAN_USER_JOBS,
)

ORDER_DIMENSION = with_ctes(
    """
    SELECT coalesce(o.order_id, r.order_id, d.order_id) AS order_id,
           coalesce(o.estimated_arrival_in_days, r.estimated_arrival_in_days)
               AS order_estimated_arrival_in_days,
           coalesce(availed, false) AS order_is_discount_availed,
           coalesce(delay_in_days, 0) AS order_delay_in_days
    FROM clean_orders o
    FULL JOIN records r ON o.order_id = r.order_id
        AND o.estimated_arrival_in_days IS NOT DISTINCT FROM r.estimated_arrival_in_days
        AND o.transaction_date IS NOT DISTINCT FROM r.transaction_date
    FULL JOIN delays d ON coalesce(o.order_id, r.order_id) = d.order_id""",
    clean_orders=clean.CLEAN_ORDERS,
    records=clean.CLEAN_CAMPAIGN_TRANSACTIONS,
    delays=clean.CLEAN_ORDER_DELAYS,
)

_HOLIDAY = map_values_sql("strftime(date_id, '%m-%d')", HOLIDAYS)

DATE_DIMENSION = with_ctes(
    f"""
    SELECT date_id, year(date_id)::INTEGER AS date_year, quarter(date_id)::INTEGER AS date_quarter,
           month(date_id)::INTEGER AS date_month, monthname(date_id) AS date_month_name,
           day(date_id)::INTEGER AS date_day_in_month, dayname(date_id) AS date_day_name,
           isodow(date_id) >= 6 AS date_is_weekend, {_HOLIDAY} IS NOT NULL AS date_is_holiday,
           {_HOLIDAY} AS date_holiday_name
    FROM spine""",
    spine=f"""
    SELECT unnest(generate_series(min(transaction_date), DATE '2024-01-01' + 1825,
                                  INTERVAL 1 DAY))::DATE AS date_id
    FROM ({clean.CLEAN_ORDERS})""",
)

ELIGIBLE_LINKS = f"""
    FROM ({clean.CLEAN_ORDER_LINKS})
    WHERE merchant_id IN (SELECT merchant_id FROM ({clean.CLEAN_MERCHANTS}))
      AND staff_id IN (SELECT staff_id FROM ({clean.CLEAN_STAFF}))"""

SALES_WITH_ORIGIN = with_ctes(
    """
    SELECT i.product_id, i.order_id, i.quantity, o.user_id, o.transaction_date AS date_id,
           coalesce(r.campaign_id, 'C00000') AS campaign_id,
           coalesce(k.merchant_id, 'M00000') AS merchant_id,
           coalesce(k.staff_id, 'S0000000') AS staff_id,
           o.received_at, i.file_no, i.row_no
    FROM items i
    JOIN clean_orders o ON o.order_id = i.order_id
    LEFT JOIN records r ON r.order_id = o.order_id
                       AND r.transaction_date IS NOT DISTINCT FROM o.transaction_date
    LEFT JOIN links k ON k.order_id = o.order_id
    WHERE i.product_id IN (SELECT product_id FROM products)""",
    items=clean.CLEAN_LINE_ITEMS,
    clean_orders=clean.CLEAN_ORDERS,
    records=clean.CLEAN_CAMPAIGN_TRANSACTIONS,
    links=ELIGIBLE_LINKS,
    products=clean.CLEAN_PRODUCTS,
)

PRODUCT_SALE_FACT = (
    f"SELECT * EXCLUDE (received_at, file_no, row_no) FROM ({SALES_WITH_ORIGIN})"
)

STAR_TABLES = {
    "product_dimension": PRODUCT_DIMENSION,
    "campaign_dimension": CAMPAIGN_DIMENSION,
    "merchant_dimension": MERCHANT_DIMENSION,
    "staff_dimension": STAFF_DIMENSION,
    "user_dimension": USER_DIMENSION,
    "order_dimension": ORDER_DIMENSION,
    "date_dimension": DATE_DIMENSION,
    "product_sale_fact": PRODUCT_SALE_FACT,
}

SALES_WITH_SERIAL_IDS = f"""
    SELECT row_number() OVER (ORDER BY date_id NULLS LAST, order_id, product_id, quantity, user_id,
                                       campaign_id, merchant_id, staff_id) AS product_sale_id, *
    FROM ({PRODUCT_SALE_FACT})"""

SALES_BY_BATCH = f"""
    SELECT if(received_at < {_CUTOFF}, 1, 2) AS batch_no, * EXCLUDE (received_at, file_no, row_no)
    FROM ({SALES_WITH_ORIGIN})"""

REFRESHED_MONTHS = f"""
    SELECT date_trunc('month', date_id)::DATE AS month_start,
           count(*) FILTER (received_at < {_CUTOFF}) AS rows_before, count(*) AS rows_after,
           sum(quantity)::BIGINT AS quantity_after, max(received_at) >= {_CUTOFF} AS was_rewritten
    FROM ({SALES_WITH_ORIGIN}) GROUP BY 1"""

CURRENT_ORDERS = f"""
    SELECT order_id, user_id, estimated_arrival_in_days, transaction_date,
           min(received_at) OVER (PARTITION BY order_id) AS first_received_at,
           received_at AS last_received_at
    FROM ({clean.CLEAN_ORDERS})
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY received_at DESC, file_no DESC, row_no DESC) = 1"""

DIMENSIONS_WITH_PLACEHOLDERS = with_ctes(
    " UNION ALL ".join(
        f"""
        SELECT '{kind}_dimension' AS table_name, *,
               member_id IS NOT DISTINCT FROM '{placeholder}' AS is_placeholder
        FROM (SELECT {kind}_id AS member_id, {kind}_name AS member_name FROM {kind}_dimension
              UNION ALL
              SELECT '{placeholder}', 'Unknown'
              WHERE NOT EXISTS (FROM {kind}_dimension WHERE {kind}_id = '{placeholder}'))"""
        for kind, placeholder in _PLACEHOLDERS.items()
    ),
    campaign_dimension=CAMPAIGN_DIMENSION,
    merchant_dimension=MERCHANT_DIMENSION,
    staff_dimension=STAFF_DIMENSION,
)

PRODUCTS_IN_DATABASE = f"""
    FROM ({PRODUCT_DIMENSION})
    WHERE length(product_id) <= 7 AND length(product_name) <= 100 AND length(product_type) <= 50
      AND product_price IS NOT NULL"""


def _build_valid_keys_sql(table: Table) -> str:
    conditions = [
        f"{field.name} IS NOT NULL" for field in table.fields if field.required
    ]
    max_length_fields = (field for field in table.fields if field.max_length)
    conditions += [
        f"coalesce(length({field.name}), 0) <= {field.max_length}"
        for field in max_length_fields
    ]
    return f"SELECT DISTINCT {table.key} AS id FROM {table.name} WHERE {' AND '.join(conditions)}"


def _build_load_stats_sql(table: Table) -> str:
    valid_keys_cte = f"fitting_{table.name}"
    placeholders_added = "0"
    if table.placeholder:
        placeholders_added = f"1 - count(*) FILTER (id = '{table.placeholder}')"
    return f"""
        SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_offered,
               (SELECT count(*) FROM {table.name}) - count(*) AS rows_set_aside,
               ({placeholders_added})::BIGINT AS placeholders_added, count(*) + {placeholders_added} AS row_count,
               count(DISTINCT id) + {placeholders_added} AS distinct_keys
        FROM {valid_keys_cte}"""


_FOREIGN_KEYS_VALID = " AND ".join(
    f"({table.key} IS NULL OR {table.key} IN (FROM fitting_{table.name})"
    + (f" OR {table.key} = '{table.placeholder}')" if table.placeholder else ")")
    for table in DIMENSIONS
)

STAR_IN_DATABASE = with_ctes(
    " UNION ALL ".join(map(_build_load_stats_sql, STAR_SCHEMA_TABLES)),
    **STAR_TABLES,
    **{f"fitting_{table.name}": _build_valid_keys_sql(table) for table in DIMENSIONS},
    fitting_product_sale_fact=f"SELECT order_id id FROM product_sale_fact WHERE {_FOREIGN_KEYS_VALID}",
)

USER_PROFILE_HISTORY = with_ctes(
    """
    SELECT user_id, (row_number() OVER rows_of_user)::INTEGER AS version_no,
           street, city, state, country, user_type, row_no AS from_row_no,
           lead(row_no) OVER rows_of_user AS until_row_no,
           lead(row_no) OVER rows_of_user IS NULL AS is_current
    FROM changes WINDOW rows_of_user AS (PARTITION BY user_id ORDER BY row_no)""",
    profiles=f"""
    SELECT * REPLACE ({customer_id_sql("user_id")} AS user_id),
           [street, city, state, country, user_type] AS tracked
    FROM user_exports WHERE export_name = 'user_data' AND user_id IS NOT NULL""",
    changes="""
    FROM profiles
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY row_no)""",
)
