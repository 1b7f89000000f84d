"""DuckDB reference queries that compute the expected report results from the raw exports."""

from starmart.cleaning import sql as clean
from starmart.functions.sql import with_ctes, parse_timestamp_sql
from starmart.warehouse import sql as star

_MONEY_TYPE = "DECIMAL(38, 2)"

PRICED_SALES = f"""
    SELECT f.*, coalesce(quantity * product_price::{_MONEY_TYPE}, 0)::{_MONEY_TYPE} AS revenue, product_type
    FROM ({star.PRODUCT_SALE_FACT}) f JOIN ({star.PRODUCT_DIMENSION}) USING (product_id)"""

WIDE_SALES = with_ctes(
    """
    SELECT *,
        (SELECT min(user_type) FROM users WHERE user_id = s.user_id) AS user_type,
        (SELECT min(campaign_name) FROM campaigns WHERE campaign_id = s.campaign_id)
            AS campaign_name,
        (SELECT min(merchant_country) FROM merchants WHERE merchant_id = s.merchant_id)
            AS merchant_country,
        (SELECT min(staff_job_level) FROM staff WHERE staff_id = s.staff_id) AS staff_job_level,
        (SELECT max(order_delay_in_days) FROM order_rows WHERE order_id = s.order_id)
            AS order_delay_in_days
    FROM sales s""",
    sales=PRICED_SALES,
    users=star.USER_DIMENSION,
    campaigns=star.CAMPAIGN_DIMENSION,
    merchants=star.MERCHANT_DIMENSION,
    staff=star.STAFF_DIMENSION,
    order_rows=star.ORDER_DIMENSION,
)

REVENUE_ROLLUP = f"""
    SELECT CASE grouping(product_type, sale_year, sale_month)
               WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'type' ELSE 'total' END AS grain,
           product_type, sale_year, sale_month, sum(quantity)::BIGINT AS units,
           sum(revenue) AS revenue, count(DISTINCT order_id) AS order_count
    FROM (SELECT *, year(date_id)::INTEGER AS sale_year, month(date_id)::INTEGER AS sale_month
          FROM ({PRICED_SALES}))
    GROUP BY ROLLUP (product_type, sale_year, sale_month) HAVING count(*) > 0"""

DAILY_SALES = with_ctes(
    """
    SELECT *, sum(revenue) OVER (ORDER BY date_id ROWS 6 PRECEDING) AS revenue_7_days,
           sum(revenue) OVER (PARTITION BY year(date_id) ORDER BY date_id) AS revenue_year_to_date
    FROM (SELECT date_id, date_is_weekend, date_is_holiday, count(DISTINCT order_id) AS order_count,
                 coalesce(sum(revenue), 0) AS revenue
          FROM calendar LEFT JOIN sales USING (date_id)
          WHERE date_id <= (SELECT max(date_id) FROM sales) GROUP BY ALL)""",
    sales=PRICED_SALES,
    calendar=star.DATE_DIMENSION,
)

CAMPAIGN_EFFECTIVENESS = with_ctes(
    """
    SELECT *, availed_revenue::DOUBLE * (
        SELECT max(campaign_discount) FROM campaigns WHERE campaign_id = t.campaign_id
    ) AS discount_cost
    FROM totals t""",
    campaigns=star.CAMPAIGN_DIMENSION,
    sales=f"""
    SELECT s.*, s.campaign_id <> 'C00000' AND availed AS used
    FROM ({PRICED_SALES}) s LEFT JOIN ({clean.CLEAN_CAMPAIGN_TRANSACTIONS}) USING (order_id)""",
    totals="""
    SELECT campaign_id, count(DISTINCT order_id) AS order_count,
           count(DISTINCT user_id) AS buyer_count, sum(revenue) AS gross_revenue,
           count(DISTINCT order_id) FILTER (used) AS availed_orders,
           coalesce(sum(revenue) FILTER (used), 0) AS availed_revenue
    FROM sales GROUP BY ALL""",
)

TOP_PRODUCTS_PER_MERCHANT = f"""
    SELECT merchant_id,
           (row_number() OVER (PARTITION BY merchant_id ORDER BY revenue DESC, product_id))::INTEGER
               AS product_rank,
           product_id, units, revenue,
           revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY merchant_id), 0)::DOUBLE
               AS revenue_share
    FROM (SELECT merchant_id, product_id, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
          FROM ({PRICED_SALES}) GROUP BY ALL)
    QUALIFY product_rank <= 5"""

MERCHANT_DELAYS = with_ctes(
    """
    SELECT merchant_id, count(*) AS order_count, count(*) FILTER (delay > 0) AS delayed_orders,
           avg(delay) AS mean_delay,
           list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
           list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay
    FROM (SELECT *, (SELECT coalesce(max(delay_in_days), 0) FROM order_delays
                     WHERE order_id = h.order_id) AS delay
          FROM handled h)
    GROUP BY 1""",
    handled=f"""
    SELECT DISTINCT merchant_id, order_id FROM ({clean.CLEAN_ORDER_LINKS})
    WHERE merchant_id IN (SELECT merchant_id FROM ({clean.CLEAN_MERCHANTS}))
      AND order_id IN (SELECT order_id FROM ({clean.CLEAN_ORDERS}))""",
)

STAFF_RANKING = with_ctes(
    """
    SELECT y.*, rank() OVER (PARTITION BY y.sale_year ORDER BY y.revenue DESC) AS year_rank,
           y.revenue - earlier.revenue AS revenue_change
    FROM yearly y
    LEFT JOIN yearly earlier
        ON earlier.staff_id = y.staff_id AND earlier.sale_year = y.sale_year - 1""",
    yearly=f"""
    SELECT staff_id, year(date_id)::INTEGER AS sale_year, count(DISTINCT order_id) AS order_count,
           sum(revenue) AS revenue
    FROM ({PRICED_SALES}) WHERE date_id IS NOT NULL AND staff_id <> 'S0000000' GROUP BY ALL""",
)

USER_SEGMENTS = f"""
    SELECT user_type, user_country, product_type, count(DISTINCT user_id) AS buyer_count,
           sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
    FROM (SELECT s.*, coalesce(user_type, 'Unknown') AS user_type,
                 coalesce(country, 'Unknown') AS user_country
          FROM ({PRICED_SALES}) s LEFT JOIN ({clean.CLEAN_USER_PROFILES}) USING (user_id))
    GROUP BY CUBE (user_type, user_country, product_type) HAVING count(*) > 0"""


def _quintile_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


USER_SCORES = f"""
    SELECT user_id, (max(last_day) OVER () - last_day)::INTEGER AS recency_days, order_count,
           revenue, {_quintile_score_sql("last_day")} AS recency_score,
           {_quintile_score_sql("order_count")} AS frequency_score, {_quintile_score_sql("revenue")} AS monetary_score
    FROM (SELECT user_id, max(date_id) AS last_day, count(DISTINCT order_id) AS order_count,
                 sum(revenue) AS revenue
          FROM ({PRICED_SALES}) WHERE date_id IS NOT NULL GROUP BY ALL)"""

COHORT_RETENTION = with_ctes(
    """
    SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_since,
           count(*) AS active_users, any_value(size) AS cohort_users,
           active_users / cohort_users AS retention
    FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS size FROM cohorts)
    GROUP BY 1, 2""",
    cohorts=f"""
    SELECT *, min(active_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM (SELECT DISTINCT user_id, date_trunc('month', transaction_date)::DATE AS active_month
          FROM ({clean.CLEAN_ORDERS}) WHERE transaction_date IS NOT NULL)""",
)

ORDERS_PER_MINUTE = with_ctes(
    """
    SELECT (slot * 60)::INTEGER AS time_id, (slot // 60)::INTEGER AS time_hour,
           (slot % 60)::INTEGER AS time_minute, 0 AS time_second,
           count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count
    FROM range(1440) AS slots(slot)
    LEFT JOIN timed ON hour(placed_at) * 60 + minute(placed_at) = slot
    GROUP BY slot""",
    timed=f"""
    SELECT a.order_id, a.user_id, {parse_timestamp_sql("raw.transaction_date")} AS placed_at
    FROM ({clean.ACCEPTED_ORDER_ROWS}) a JOIN order_data raw USING (file_no, row_no)
    WHERE contains(raw.transaction_date, ':')""",
)

PRODUCT_PAIRS = with_ctes(
    """
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           any_value(a.holders) AS orders_a, any_value(b.holders) AS orders_b,
           pair_orders / orders_a AS confidence,
           pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b)
               AS lift
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3""",
    baskets=f"""
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT order_id, product_id FROM ({clean.CLEAN_LINE_ITEMS})
          WHERE order_id IS NOT NULL)""",
)

PRICE_VARIANCE = f"""
    SELECT product_id, product_price AS list_price, count(*) AS line_count,
           count(*) FILTER (price < product_price) AS lines_below,
           count(*) FILTER (price > product_price) AS lines_above,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
           sum(quantity * (price - product_price)::{_MONEY_TYPE}) AS price_gap
    FROM ({clean.CLEAN_LINE_ITEMS}) JOIN ({star.PRODUCT_DIMENSION}) USING (product_id)
    WHERE price IS NOT NULL AND product_price IS NOT NULL GROUP BY 1, 2"""

# Exact baselines for the sketch-based estimates.

MONTHLY_BUYERS = f"""
    SELECT product_type, month_start, count(*) AS fact_rows, count(DISTINCT user_id) AS buyers
    FROM (SELECT *, date_trunc('month', date_id)::DATE AS month_start
          FROM ({PRICED_SALES}) WHERE date_id IS NOT NULL)
    GROUP BY product_type, ROLLUP (month_start)"""

MONTHLY_ORDER_VALUES = f"""
    SELECT date_trunc('month', date_id)::DATE AS month_start, sum(revenue) AS order_value
    FROM ({PRICED_SALES}) WHERE date_id IS NOT NULL GROUP BY 1, order_id"""

KEY_FREQUENCIES = """
    SELECT table_name, key_value, count(*) AS true_rows,
           (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS total_rows
    FROM (SELECT 'line_item_products' AS table_name, product_id AS key_value FROM line_item_products
          UNION ALL SELECT 'order_data', user_id FROM order_data
          UNION ALL SELECT 'order_links', merchant_id FROM order_links
          UNION ALL SELECT 'campaign_transactions', campaign_id FROM campaign_transactions)
    WHERE key_value IS NOT NULL GROUP BY 1, 2"""
