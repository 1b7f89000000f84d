"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm import sql as expected
from starmart.llm.url_filter import MAX_ARRAY_BYTES, DigestArray, classify_urls
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    sample_dir,
)

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "block"),
    ("a.test", "/en/", "allow"),
    ("b.a.test", None, "block"),
    ("test", "/en/long/path", "block"),
    ("é.example", "/ü", "block"),
]
HOSTS = [
    "test",
    "A.Test",
    "b.a.test",
    "c.b.a.test",
    "xa.test",
    "test.example",
    "é.example",
    "",
]
PATHS = [
    "",
    "/",
    "/en/",
    "/EN/",
    "/en/long/path/x?q=/a",
    "?/en/",
    "#/",
    "/üb",
    "/" + "x" * 100_000,
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "a.test/en/",
    "x?to=http://a.test/en/://",
    "http://" + "a." * 50_000 + "test/",
]


def evaluate_url_rules(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = host.lower()
    matching_rules = [
        (rule_host + (path_prefix or ""), verdict)
        for rule_host, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix or "")
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def create_pages_df(spark, urls):
    rows = [(None, url) for url in urls]
    return with_clashing_columns(create_df(spark, "page_id long, url string", rows))


BOTH_PLANS = pytest.mark.parametrize(
    "limit", [MAX_ARRAY_BYTES, 50], ids=["mapped", "partitioned"]
)


@BOTH_PLANS
def test_applies_longest_matching_rule(spark, limit):
    rules_df = create_df(spark, RULE_SCHEMA, [*RULES, *RULES, (None, "/", "block")])
    verdicts_df = classify_urls(
        create_pages_df(spark, URLS * 2), rules_df, max_array_bytes=limit
    )
    assert_rows_equal(
        verdicts_df, [(None, *evaluate_url_rules(url)) for url in URLS * 2]
    )


@BOTH_PLANS
def test_breaks_ties_by_longer_host_then_block_verdict(spark, limit):
    tied_rules = [("a.test", "/", "allow"), ("test", "/en", "block")]
    rules_df = create_df(
        spark, RULE_SCHEMA, [*tied_rules, ("b", "", "allow"), ("B", "", "block")]
    )
    verdicts_df = classify_urls(
        create_pages_df(spark, ["s://a.test/en", "s://b"]),
        rules_df,
        max_array_bytes=limit,
    )
    assert_rows_equal(
        verdicts_df.select("rule", "verdict"), [("a.test/", "allow"), ("b", "block")]
    )


def test_handles_empty_tables_and_rejects_invalid_verdicts(spark):
    assert classify_urls(
        create_pages_df(spark, []), create_df(spark, RULE_SCHEMA, RULES)
    ).isEmpty()
    unmatched_df = classify_urls(
        create_pages_df(spark, ["s://a/"]),
        create_df(spark, RULE_SCHEMA, []),
        default="block",
    )
    assert_rows_equal(unmatched_df, [(None, "a", "/", None, "block")])
    with pytest.raises(Exception, match="verdict must be"):
        classify_urls(
            create_pages_df(spark, []),
            create_df(spark, RULE_SCHEMA, [("a", "/", None)]),
        )


def test_memory_mapped_lookup_resolves_digest_collisions(tmp_path):
    rules = pa.table(
        {"digest": [1, 5, 5], "key": ["a", "b", "c"], "verdict": ["block"] * 3}
    )
    (tmp_path / "rules").write_bytes(DigestArray(rules).to_bytes())
    allocated_before = pa.total_allocated_bytes()
    mapped_array = DigestArray.map_file(str(tmp_path / "rules"))
    assert pa.total_allocated_bytes() <= allocated_before
    probe_indices, rule_indices = mapped_array.find(
        np.array([5, 5, 9, 1]), pa.array(["x", "c", "a", "a"])
    )
    assert (probe_indices.tolist(), rule_indices.tolist()) == ([1, 3], [2, 0])


def test_url_verdicts_match_reference_sql_without_shuffle(spark):
    verdicts_df = queries.url_verdicts(spark, sample_dir("sf0.01"))
    assert_matches_sql(verdicts_df, expected.URL_VERDICTS, sample_dir("sf0.01"))
    assert "Exchange" not in get_executed_plan(verdicts_df)
