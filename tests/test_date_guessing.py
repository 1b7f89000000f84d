"""Tests for parsing dates whose format is not known in advance."""

import random
from datetime import datetime, timedelta

from starmart.functions.dates import parse_timestamp
from starmart.operators.date_guessing import guess_dates
from starmart.quality.exports import guess_free_form_dates
from starmart.sources.exports import read_export
from tests.support import create_df, sample_dir, collect_tuples

DAY = datetime(2021, 3, 4)


def run_guess_dates(spark, *texts):
    df = create_df(
        spark, "source string, text string", [("one", text) for text in texts]
    )
    return {
        row[1]: row[2:]
        for row in collect_tuples(guess_dates(df, "text", "source", 2024))
    }


def test_formatted_dates_round_trip(spark):
    date_formats = [
        "%d %b %Y",
        "%B %d, %Y",
        "%a, %d-%b-%Y",
        "%Y %b %d",
        "%Y%m%d",
        "%Y.%m.%d",
        "%d.%m.%Y",
    ]
    timestamp_formats = [
        "%Y-%m-%dT%H:%M:%SZ",
        "%m/%d/%Y %I:%M:%S %p",
        "%A %B %d %H:%M:%S %Y",
        "%Y%m%dT%H%M%S",
    ]
    rng = random.Random(6)
    expected = {}
    for _ in range(200):
        timestamp = datetime(1925, 1, 1) + timedelta(
            seconds=rng.randrange(99 * 365 * 86400)
        )
        midnight = timestamp.replace(hour=0, minute=0, second=0)
        expected.update(
            {timestamp.strftime(fmt): midnight for fmt in [*date_formats, "%d%b%y"]}
        )
        expected.update(
            {timestamp.strftime(fmt): timestamp for fmt in timestamp_formats}
        )
    assert {
        text: parsed[0] for text, parsed in run_guess_dates(spark, *expected).items()
    } == expected


def test_parses_free_form_dates(spark):
    expected = {
        "Thursday the 4th of MARCH, 2021": (DAY, "month_name", False),
        "Sept. 1 '99 at 5pm": (datetime(1999, 9, 1, 17), "month_name", False),
        "march 2021": (datetime(2021, 3, 1), "month_and_year", False),
        " 2021-3-4 12:30 a.m.": (DAY.replace(minute=30), "year_first", False),
        "2021-03-04 05:06:07.891+08:00": (
            datetime(2021, 3, 4, 5, 6, 7),
            "year_first",
            False,
        ),
        None: (None, "missing", False),
    }
    assert run_guess_dates(spark, *expected) == expected


def test_invalid_dates_are_marked_unreadable(spark):
    texts = [
        "",
        "pending",
        "2021-02-30",
        "31/31/2022",
        "0000-00-00",
        "room 4 may 2021",
        "12",
        "1-2",
    ]
    texts += ["2021-03-04 25:00", "4 March 99999999999", "2021-03-04 13:00 pm"]
    assert run_guess_dates(spark, *texts) == dict.fromkeys(
        texts, (None, "unreadable", False)
    )


def test_ambiguous_day_month_order_is_inferred_from_similar_dates(spark):
    parsed = run_guess_dates(
        spark,
        "4.3.2021",
        "25.12.2020",
        "3/4/2021",
        "12/25/2020",
        "3-4-2021",
        "4/4/2021",
    )
    assert parsed["4.3.2021"] == (DAY, "day_first", True)
    assert parsed["3/4/2021"] == parsed["3-4-2021"] == (DAY, "month_first", True)
    assert parsed["4/4/2021"] == (datetime(2021, 4, 4), "month_first", False)


def test_job_matches_parse_timestamp_and_also_parses_month_names(spark):
    data_dir = sample_dir("sf0.01")
    result_df = guess_free_form_dates(spark, data_dir).withColumn(
        "known", parse_timestamp("raw_text")
    )
    assert result_df.count() == 2 * read_export(spark, data_dir, "user_data").count()
    assert result_df.filter(
        "known IS NOT NULL AND known IS DISTINCT FROM guessed_at"
    ).isEmpty()
    month_name_layouts = collect_tuples(
        result_df.filter("raw_text RLIKE '[A-Z][a-z]{2} '").select("layout").distinct()
    )
    assert month_name_layouts == [("month_name",)]
