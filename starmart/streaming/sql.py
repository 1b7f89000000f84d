"""DuckDB queries over the exports that give each stream's expected output once caught up."""

from starmart.cleaning.sql import ACCEPTED_ORDER_ROWS, CLEAN_LINE_ITEMS, CLEAN_ORDERS

STREAMED_ORDERS = f"SELECT * EXCLUDE (row_no, received_at) FROM ({CLEAN_ORDERS})"

STREAMED_LINE_ITEMS = f"SELECT * EXCLUDE (row_no) FROM ({CLEAN_LINE_ITEMS})"

DAILY_ORDERS = f"""
    SELECT transaction_date, count(DISTINCT order_id) AS order_count,
           count(DISTINCT user_id) AS buyer_count, max(received_at) AS last_received_at
    FROM ({ACCEPTED_ORDER_ROWS}) WHERE transaction_date IS NOT NULL GROUP BY 1"""
