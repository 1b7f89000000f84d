"""Business constants, deliberately restated to catch mistakes in the library's definitions."""

from datetime import date, timedelta

from starmart.functions.calendar import tag_holidays
from starmart.functions.categories import product_category
from starmart.functions.contacts import canonical_country
from starmart.warehouse.tables import PLACEHOLDERS, STAR_SCHEMA_TABLES
from tests.support import create_df, collect_tuples


def apply_rule(spark, rule, values):
    raw_df = create_df(spark, "raw string", zip(values))
    return dict(collect_tuples(raw_df.select("raw", rule("raw"))))


def test_tags_all_holidays_in_a_year(spark):
    dates_df = create_df(
        spark, "day date", [(date(2024, 1, 1) + timedelta(n),) for n in range(366)]
    )
    holidays_df = (
        dates_df.withColumns(tag_holidays("day"))
        .filter("is_holiday")
        .drop("is_holiday")
    )
    assert {
        (day.month, day.day): name for day, name in collect_tuples(holidays_df)
    } == {
        (1, 1): "New Year's Day",
        (4, 9): "Araw ng Kagitingan",
        (5, 1): "Labor Day",
        (6, 12): "Independence Day",
        (8, 21): "Ninoy Aquino Day",
        (11, 1): "All Saints' Day",
        (11, 2): "All Souls' Day",
        (12, 25): "Christmas Day",
        (12, 30): "Rizal Day",
    }


def test_canonical_country_maps_aliases_and_strips_formal_terms(spark):
    expected = {
        "Ã\x85land Islands": "Åland Islands",
        "Saint BarthÃ©lemy": "Saint Barthélemy",
        "Viet Nam": "Vietnam",
        "RÃ©union": "Réunion",
        "Lao People's Democratic Republic": "Laos",
        "CuraÃ§ao": "Curaçao",
        "CÃ´te d'Ivoire": "Ivory Coast",
        "Taiwan, Province of China": "China",
        "Korea, Republic of": "Korea",
        "Congo, Democratic Republic of the": "Congo",
        "Palestine, State of": "Palestine",
        "Tanzania, United Republic of": "Tanzania",
        "The Federal State of Oddland": "Oddland",
        "United Kingdom": "",
    }
    assert apply_rule(spark, canonical_country, expected) == expected


def test_product_type_corrections(spark):
    expected = {
        "toolss": "Tools",
        "cosmetic": "Cosmetics",
        "BALLOON": "Toys and Entertainment",
        "BOW TIE": "Accessory",
        "JEWELRY": "Accessory",
        "WASHING MACHINE": "Appliances",
        "TECHNOLOGY": "Electronics and Technology",
        "STATIONARY": "Stationary and School Supplies",
        "technology": "Technology",
    }
    assert apply_rule(spark, product_category, expected) == expected


def test_string_column_max_lengths():
    shared_max_lengths = {
        "name": 100,
        "street": 100,
        "country": 100,
        "state": 50,
        "city": 50,
    }
    max_lengths = {
        "product": {"id": 7, "name": 100, "type": 50},
        "campaign": {"id": 7, "name": 100},
        "merchant": {
            "id": 7,
            "contact_number": 50,
            **dict.fromkeys(shared_max_lengths, 255),
        },
        "staff": {"id": 9, "job_level": 20, "contact_number": 15, **shared_max_lengths},
        "user": {
            "id": 10,
            "gender": 10,
            "device_address": 17,
            "type": 20,
            **shared_max_lengths,
        }
        | {
            "job_title": 50,
            "job_level": 50,
            "issuing_bank": 50,
            "credit_card_number": 64,
        },
        "date": {"month_name": 20, "day_name": 20, "holiday_name": 50},
    }
    fields = [
        field
        for table in STAR_SCHEMA_TABLES
        for field in table.fields
        if field.max_length
    ]
    assert {field.name: field.max_length for field in fields} == {
        f"{dimension}_{name}": limit
        for dimension in max_lengths
        for name, limit in max_lengths[dimension].items()
    }


def test_required_columns_and_placeholders():
    *dimensions, fact = STAR_SCHEMA_TABLES
    optional = [
        field.name
        for table in dimensions
        for field in table.fields
        if not field.required
    ]
    assert optional == ["user_job_level", "date_holiday_name"]
    assert [field.name for field in fact.fields if field.required] == ["quantity"]
    assert list(PLACEHOLDERS.values()) == ["C00000", "M00000", "S0000000"]
