"""A synthetic shop dataset small enough to compute every expected result by hand.

Saws cost 10 and dolls 4. Ann buys two saws and a doll in March and one of each in May, both times
at a discount of 10%. Bob buys one saw and five dolls in May. Mia sells to Ann and Max to Bob.
"""

from datetime import datetime

from tests.support import make_records

MASTER_DATA = {
    "product_list": make_records(
        "product_id product_name product_type price",
        ("PRODUCT00001", "saw", "tools", 10.0),
        ("PRODUCT00002", "doll", "toys", 4.0),
    ),
    "campaign_data": make_records(
        "campaign_id campaign_name campaign_description discount",
        ("CAMPAIGN1", "spring", "", "10%"),
    ),
    "merchant_data": make_records(
        "merchant_id name country",
        ("MERCHANT1", "Mia", "Peru"),
        ("MERCHANT2", "Max", "Chile"),
    ),
    "staff_data": make_records(
        "staff_id name job_level", ("STAFF1", "Sam", "entry"), ("STAFF2", "Sue", "lead")
    ),
    "user_exports": make_records(
        "user_id name user_type country",
        ("USER00001", "Ann", "basic", "Peru"),
        ("USER00002", "Bob", "premium", "Peru"),
        export_name="user_data",
    ),
}


def build_sales_exports(file_no, received_at, *orders):
    """Build the transactional exports for the given orders.

    Each order is (order ID, user/seller number, date, saw quantity, doll quantity, delay in days).
    """
    tables = {}

    def append_row(table, **row):
        rows = tables.setdefault(table, [])
        position = {"file_no": file_no, "row_no": 100 * file_no + len(rows)}
        rows.append(
            {"order_id": order_id, "received_at": received_at, **position, **row}
        )

    for order_id, id_suffix, order_date, saw_qty, doll_qty, delay_days in orders:
        append_row(
            "order_data",
            user_id=f"USER0000{id_suffix}",
            transaction_date=order_date,
            estimated_arrival="3",
        )
        append_row(
            "order_links",
            merchant_id=f"MERCHANT{id_suffix}",
            staff_id=f"STAFF{id_suffix}",
        )
        append_row("order_delays", delay_in_days=delay_days)
        for product_id, quantity, price in [
            ("PRODUCT00001", saw_qty, 9),
            ("PRODUCT00002", doll_qty, 4),
        ]:
            append_row("line_item_products", product_id=product_id)
            append_row("line_item_prices", quantity=str(quantity), price=str(price))
        if id_suffix == 1:
            record = {
                "campaign_id": "CAMPAIGN1",
                "availed": 1,
                "estimated_arrival": "3",
            }
            append_row("campaign_transactions", transaction_date=order_date, **record)
    return tables


MARCH_EXPORTS = build_sales_exports(
    1, datetime(2021, 4, 1), ("a", 1, "2021-03-04", 2, 1, 4)
)
MAY_EXPORTS = build_sales_exports(
    2,
    datetime(2021, 6, 1),
    ("b", 1, "2021-05-01", 1, 1, 0),
    ("c", 2, "2021-05-03", 1, 5, 1),
)
COMBINED_EXPORTS = {
    name: MARCH_EXPORTS[name] + MAY_EXPORTS[name] for name in MARCH_EXPORTS
}
