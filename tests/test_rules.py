"""Tests for the column cleaning rules, using fixed examples and plain Python equivalents."""

import hashlib
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from starmart.functions import (
    calendar,
    categories,
    contacts,
    dates,
    identifiers,
    numbers,
    text,
)
from tests.support import create_df, collect_tuples

# The mis-decoded country names and the phone numbers below are synthetic test data.
EXAMPLES = {
    identifiers.catalog_product_id: {
        "product-00 123": "P00123",
        "P12345": "P",
        "": "P",
    },
    identifiers.line_product_id: {
        "\xa0product00123\n": "P00123",
        "product-00123": "P-00123",
    },
    identifiers.customer_user_id: {
        "user-00 042": "U00042",
        "42": "U42",
        "u7": "U7",
        "": "U",
        "USE1": "USE1",
        "old_user1": "UOLD_USER1",
    },
    identifiers.order_user_id: {" user00042\t": "U00042", "00042": "00042"},
    identifiers.merchant_key: {"MERCHANT00042": "M00042", "merchant1": "merchant1"},
    identifiers.staff_key: {" STAFF0000042": " S0000042", "STAFF-42": "STAFF-42"},
    identifiers.campaign_key: {"CAMPAIGN00042": "C00042", "Campaign1": "Campaign1"},
    identifiers.hash_card: {"a é": hashlib.sha256("a é".encode()).hexdigest()},
    text.title_case: {
        "o'neil 3RD-floor": "O'Neil 3Rd-Floor",
        " two  WORDS": " Two  Words",
        "ÉCLAIR\xa0ёлка": "Éclair\xa0Ёлка",
        "ÿa4, ЁЛКА 7": "Ÿa4, Ёлка 7",
        "ßa Ⅷ ǆ": "SSa Ⅷ Ǆ",
        "long text " * 20_000: "Long Text " * 20_000,
        "": "",
    },
    text.upper_text: {"\x85straße ": "STRASSE"},
    text.first_word_case: {"sENIOR  level II": "Senior level II", " ": ""},
    text.sentence_case: {
        "may I SAY i'm in": "May I say I'm in",
        "a éi i1 _i": "A éi i1 _i",
    },
    text.remove_quotes: {'"Big sale." - “Ops”': "Big sale. - “Ops”"},
    text.header_name: {" Order Id\t": "order_id"},
    categories.product_category: {
        "HOME  AND GARDEN": "Home and Garden",
        "and READY-MADE sand": "and Ready-made Sand",
        "TECHNOLOGY": "Electronics and Technology",
        "technology": "Technology",
        "toolss": "Tools",
        "": "",
        None: "Unknown",
    },
    contacts.person_name: {
        " mary-jane o'neil ": "Mary- Jane O'Neil",
        "a. lee jr.": "A.  Lee Jr. ",
    },
    contacts.street_name: {"  12  north\tROAD ": "12 North Road"},
    contacts.phone_number: {
        "1 (202) 555-0143": "202-555-0143",
        "102.555.0143": "102-555-0143",
        "555-0143": "Invalid Number",
        "22025550143": "Invalid Number",
        "": "Invalid Number",
    },
    contacts.canonical_country: {
        "Korea, Republic of": "Korea",
        "Bolivia (Plurinational State of)": "Bolivia",
        "United States of America": "States America",
        "United Kingdom": "",
        "Lao People's Democratic Republic": "Laos",
        "Taiwan, Province of China": "China",
        "Ã\x85land Islands": "Åland Islands",
        "Éof (a\nb)": "Éof (a b)",
    },
    numbers.parse_percent: {
        "3pct": 0.03,
        "15%%": 0.15,
        "-12.5percent": 0.125,
        "none": 0.0,
        None: 0.0,
        "1.2.3": None,
    },
    numbers.parse_quantity: {
        "4pcs": 4,
        "2.5kg": 25,
        "-3": 3,
        "٤": 0,
        "9" * 10: 0,
        None: 0,
    },
    numbers.parse_days_suffix: {
        "5days": 5,
        "5.0 days": 5,
        "-2days": -2,
        "+3.": 3,
        ".0": 0,
        "1e1days": 10,
        "-1.50E+1": -15,
        "1200e-2": 12,
        "0e99999999999": 0,
        "1250e-2": None,
        "1e-99999": None,
        "7.00000000000000000001": None,
        "1e10": None,
        "-2147483648": -2147483648,
        "1day": None,
        "3.5days": None,
        "days": None,
        "2147483648": None,
    },
    numbers.parse_days_digits: {
        "1day": 1,
        "3-5 days": 35,
        "soon": None,
        "9" * 10: None,
    },
    numbers.parse_money: {
        " 12.5 ": Decimal("12.50"),
        "2.675": Decimal("2.68"),
        "-2.675": Decimal("-2.68"),
        "1e2": Decimal("100.00"),
        "99999999.995": None,
        "1e-10000": Decimal("0.00"),
        "1e-99999999999": Decimal("0.00"),
        "0e50": Decimal("0.00"),
        "5e-3": Decimal("0.01"),
        f"0.{'0' * 20_000}7e20002": Decimal("70.00"),
        "1e99999999999": None,
        "$1": None,
        "NaN": None,
        "٤": None,
    },
    dates.coerce_date: {
        "2021-03-04T05:06:07": date(2021, 3, 4),
        "2021/3/4": date(2021, 3, 4),
        "03/04/1500": date(1500, 3, 4),
        "2021-02-30": None,
        "2021-3-4": None,
        "2021-03-04 24:00:00": None,
        "2021-03-04\n": None,
        "0000-01-01": None,
        "today": None,
    },
    dates.iso_timestamp_lenient: {
        "2021-03-14 02:30:00": "2021-03-14T02:30:00",
        "3/4/1921": "1921-03-04T00:00:00",
        "": "Invalid Data",
        None: "Invalid Data",
    },
    dates.iso_timestamp_strict: {"2021/3/4": "2021-03-04T00:00:00"},
    dates.date_form: {
        "2021-03-04": "iso_date",
        "2021-03-04 05:06:07": "iso_timestamp",
        "2021/3/4": "year_first",
        "3/4/2021": "month_first",
        "31/31/2021": "unreadable",
        None: "missing",
    },
}


def apply_rule(spark, rule, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(rule("value")))]


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    expected = {None: None, **EXAMPLES[rule]}
    assert (
        dict(zip(expected, apply_rule(spark, rule, expected), strict=True)) == expected
    )


def test_round_price_rounds_half_to_even_on_scaled_double(spark):
    prices = [1.015, 0.125, 9.999, None]
    assert apply_rule(spark, numbers.round_price, prices, "double") == [
        1.01,
        0.12,
        10.0,
        None,
    ]


def test_to_flag_returns_false_only_for_zero(spark):
    assert apply_rule(spark, numbers.to_flag, [0, 1, -2, None], "int") == [
        False,
        True,
        True,
        True,
    ]


def test_strict_timestamp_error_includes_unparseable_value(spark):
    df = create_df(spark, "value string", [("pending",)])
    with pytest.raises(SparkRuntimeException, match="unreadable date: pending"):
        df.select(dates.iso_timestamp_strict("value")).collect()


def test_simplify_country_accepts_custom_terms_to_strip(spark):
    def strip_republic_suffix(column):
        return contacts.simplify_country(column, formalities=[", Republic of"])

    countries = ["United Kingdom", "Korea, Republic of"]
    assert apply_rule(spark, strip_republic_suffix, countries) == [
        "United Kingdom",
        "Korea",
    ]


def test_derives_calendar_and_holiday_attributes(spark):
    dates_df = create_df(
        spark, "day date", [(date(2023, 12, 30),), (date(2024, 2, 29),)]
    )
    attributes = {**calendar.calendar_attributes("day"), **calendar.tag_holidays("day")}
    assert collect_tuples(dates_df.select(*attributes.values())) == [
        (2023, 4, 12, "December", 30, "Saturday", True, True, "Rizal Day"),
        (2024, 1, 2, "February", 29, "Thursday", False, False, None),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abYZéÑжШ19 \t\n\x85\xa0 '.-_", max_size=12), min_size=100))
def test_text_rules_match_python_equivalents(spark, values):
    df = create_df(spark, "value string", [(value,) for value in values])
    rules = (text.title_case, text.capitalize, text.strip, text.squeeze, text.digits)
    assert collect_tuples(df.select(*(rule("value") for rule in rules))) == [
        (
            v.title(),
            v.capitalize(),
            v.strip(),
            " ".join(v.split()),
            re.sub(r"\D", "", v),
        )
        for v in values
    ]
