"""Star schema table definitions: column types, length limits, keys and placeholder IDs.

Parquet tables enforce only the types. The remaining constraints are validated by
`starmart.quality.constraints` and enforced natively in an external database.
"""

from __future__ import annotations

from dataclasses import dataclass

from starmart.functions.numbers import PRICE_TYPE


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str = "string"
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        key: A dimension's primary key. The fact table's foreign key has the same name.
        appended: Whether a load appends to the table instead of overwriting it.
        placeholder: The ID the fact table uses for an unknown member of this dimension.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    appended: bool = False
    placeholder: str | None = None

    @property
    def schema(self) -> dict[str, str]:
        return {field.name: field.data_type for field in self.fields}


PRODUCT_DIMENSION = Table(
    "product_dimension",
    key="product_id",
    fields=(
        Field("product_id", max_length=7),
        Field("product_name", max_length=100),
        Field("product_type", max_length=50),
        Field("product_price", PRICE_TYPE),
    ),
)

CAMPAIGN_DIMENSION = Table(
    "campaign_dimension",
    key="campaign_id",
    placeholder="C00000",
    fields=(
        Field("campaign_id", max_length=7),
        Field("campaign_name", max_length=100),
        Field("campaign_description"),
        Field("campaign_discount", "double"),
    ),
)

MERCHANT_DIMENSION = Table(
    "merchant_dimension",
    key="merchant_id",
    appended=True,
    placeholder="M00000",
    fields=(
        Field("merchant_id", max_length=7),
        Field("merchant_creation_date", "timestamp_ntz"),
        Field("merchant_name", max_length=255),
        Field("merchant_street", max_length=255),
        Field("merchant_state", max_length=255),
        Field("merchant_city", max_length=255),
        Field("merchant_country", max_length=255),
        Field("merchant_contact_number", max_length=50),
    ),
)

STAFF_DIMENSION = Table(
    "staff_dimension",
    key="staff_id",
    placeholder="S0000000",
    fields=(
        Field("staff_id", max_length=9),
        Field("staff_name", max_length=100),
        Field("staff_job_level", max_length=20),
        Field("staff_street", max_length=100),
        Field("staff_state", max_length=50),
        Field("staff_city", max_length=50),
        Field("staff_country", max_length=100),
        Field("staff_contact_number", max_length=15),
        Field("staff_creation_date", "timestamp_ntz"),
    ),
)

USER_DIMENSION = Table(
    "user_dimension",
    key="user_id",
    fields=(
        Field("user_id", max_length=10),
        Field("user_name", max_length=100),
        Field("user_creation_date", "timestamp_ntz"),
        Field("user_street", max_length=100),
        Field("user_state", max_length=50),
        Field("user_city", max_length=50),
        Field("user_country", max_length=100),
        Field("user_birthdate", "timestamp_ntz"),
        Field("user_gender", max_length=10),
        Field("user_device_address", max_length=17),
        Field("user_type", max_length=20),
        Field("user_credit_card_number", max_length=64),
        Field("user_issuing_bank", max_length=50),
        Field("user_job_title", max_length=50),
        Field("user_job_level", max_length=50, required=False),
    ),
)

ORDER_DIMENSION = Table(
    "order_dimension",
    key="order_id",
    appended=True,
    fields=(
        Field("order_id"),
        Field("order_estimated_arrival_in_days", "int"),
        Field("order_is_discount_availed", "boolean"),
        Field("order_delay_in_days", "int"),
    ),
)

DATE_DIMENSION = Table(
    "date_dimension",
    key="date_id",
    appended=True,
    fields=(
        Field("date_id", "date"),
        Field("date_year", "int"),
        Field("date_quarter", "int"),
        Field("date_month", "int"),
        Field("date_month_name", max_length=20),
        Field("date_day_in_month", "int"),
        Field("date_day_name", max_length=20),
        Field("date_is_weekend", "boolean"),
        Field("date_is_holiday", "boolean"),
        Field("date_holiday_name", max_length=50, required=False),
    ),
)

# No fact table references this because sales have a daily grain; time-of-day reports join to it.
TIME_DIMENSION = Table(
    "time_dimension",
    key="time_id",
    fields=tuple(
        Field(f"time_{part}", "int") for part in ("id", "hour", "minute", "second")
    ),
)

SALE_FACT = Table(
    "product_sale_fact",
    key="order_id",
    appended=True,
    fields=(
        Field("product_id", required=False),
        Field("order_id", required=False),
        Field("quantity", "int"),
        Field("user_id", required=False),
        Field("date_id", "date", required=False),
        Field("campaign_id", required=False),
        Field("merchant_id", required=False),
        Field("staff_id", required=False),
    ),
)

# Variant of the fact table for incremental batch loads, with a sequential surrogate key.
NUMBERED_SALE_FACT = Table(
    "numbered_sale_fact",
    key="product_sale_id",
    appended=True,
    fields=(
        Field("product_sale_id", "bigint"),
        Field("batch_no", "int"),
        *SALE_FACT.fields,
    ),
)

DIMENSIONS = (
    PRODUCT_DIMENSION,
    CAMPAIGN_DIMENSION,
    MERCHANT_DIMENSION,
    STAFF_DIMENSION,
    USER_DIMENSION,
    ORDER_DIMENSION,
    DATE_DIMENSION,
)
STAR_SCHEMA_TABLES = (*DIMENSIONS, SALE_FACT)
ALL_TABLES = (*STAR_SCHEMA_TABLES, TIME_DIMENSION, NUMBERED_SALE_FACT)

PLACEHOLDERS = {
    table.key: table.placeholder for table in DIMENSIONS if table.placeholder
}
