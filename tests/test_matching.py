"""Tests for the account jobs and matching operators.

Connected components, fuzzy matching and frequent pairs are checked against brute force.
"""

import random
from collections import Counter
from itertools import combinations

import pytest

from starmart.identity import accounts
from starmart.identity import sql as expected
from starmart.operators.components import connected_components
from starmart.operators.cooccurrence import frequent_item_pairs
from starmart.operators.similarity import link_similar_texts
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    parametrize_jobs,
    collect_tuples,
)

JOBS = {
    accounts.linked_user_accounts: expected.LINKED_ACCOUNTS,
    accounts.merge_duplicate_users: expected.MASTER_USERS,
}


def find_connected_components(nodes, edges):
    """Return (node, smallest node in its component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@parametrize_jobs(JOBS)
@pytest.mark.parametrize("data", ["shop", "empty_shop"])
def test_job_matches_reference_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_connected_components_on_path_star_and_random_graphs(as_if_large, spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(300, 600), 300)
    edges = [
        *((i, i + 1) for i in range(299)),
        *zip(shuffled, shuffled[1:], strict=False),
        *((999, leaf) for leaf in range(600, 999)),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(300)),
        (5, 5),
        (1, 0),
    ]
    nodes_df = spark.range(1410).toDF("id")
    components_df = connected_components(
        nodes_df, create_df(spark, "node long, parent long", edges), "least"
    )
    assert_rows_equal(components_df, find_connected_components(range(1410), edges))


@pytest.mark.parametrize(
    "max_compared", [0, 2, 10_000], ids=["wildcards", "mixed", "segments"]
)
def test_similar_text_components_match_brute_force(spark, max_compared):
    rng = random.Random(4)

    def misspell(word):
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos] + rng.choice(["", *"abé🛒"]) + word[pos + rng.randrange(2) :]
            )
        return word

    rows = []
    for block in range(400):
        word = "".join(rng.choices("abcé ", k=rng.randrange(12)))
        for _ in range(40 if block < 3 else 2):
            rows.append((len(rows), block, misspell(word)))
    expected_edges = [
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and edit_distance(left[2], right[2]) <= 2
    ]
    texts_df = create_df(spark, "member int, place int, word string", rows)
    edges = collect_tuples(
        link_similar_texts(texts_df, "member", "word", ["place"], max_compared)
    )
    assert find_connected_components(
        range(len(rows)), edges
    ) == find_connected_components(range(len(rows)), expected_edges)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_with_baskets_larger_than_tile_size(spark, min_baskets):
    rng = random.Random(5)
    sizes = [40, 40, 35, 17, *(rng.randrange(1, 5) for _ in range(60))]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes] + [[1, 2]] * 30
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    item_counts = Counter(item for items in baskets for item in items)
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    pairs_df = frequent_item_pairs(
        create_df(spark, "cart int, good int", rows),
        "cart",
        "good",
        min_baskets,
        tile=8,
    )
    assert_rows_equal(
        pairs_df,
        [
            (a, b, count, item_counts[a], item_counts[b], len(baskets))
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )
