"""Tests for model holdout accuracy against simple baselines, and for target leakage."""

import math
from datetime import date, timedelta

import pytest

from starmart.analytics.sql import PRICED_SALES
from starmart.cleaning import sql as clean
from starmart.models.demand import DEFAULT_LAST_KNOWN_DAY, forecast_daily_demand
from starmart.models.product_types import infer_product_types, predict_types
from starmart.models.propensity import (
    DEFAULT_FIRST_PREDICTED_DAY,
    predict_discount_uptake,
    predict_later_orders,
    predict_order_delay,
)
from starmart.models.recommendations import (
    DEFAULT_HOLDOUT_START_DAY,
    PRIOR_PURCHASES,
    recommend,
    recommend_products,
)
from starmart.warehouse.sql import CURRENT_ORDERS
from tests.support import (
    assert_rows_equal,
    create_df,
    make_records,
    run_sql,
    sample_dir,
    collect_tuples,
    write_exports,
)

MODELS = (
    predict_order_delay,
    predict_discount_uptake,
    infer_product_types,
    forecast_daily_demand,
    recommend_products,
)

DELAY_EXAMPLES = f"""
    SELECT order_id, transaction_date, coalesce(estimated_arrival_in_days::VARCHAR, '') AS trait,
           EXISTS (FROM order_delays d WHERE d.order_id = o.order_id AND delay_in_days > 0)
               AS outcome
    FROM ({CURRENT_ORDERS}) o WHERE transaction_date IS NOT NULL"""

UPTAKE_EXAMPLES = f"""
    SELECT order_id, transaction_date, availed AS outcome,
           (SELECT coalesce(max(discount)::VARCHAR, '') FROM ({clean.CLEAN_CAMPAIGNS}) c
            WHERE c.campaign_id = r.campaign_id) AS trait
    FROM ({clean.CLEAN_CAMPAIGN_TRANSACTIONS}) r
    WHERE order_id IS NOT NULL AND transaction_date IS NOT NULL"""


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def dated_sales(data_dir):
    return run_sql(
        f"FROM ({PRICED_SALES}) WHERE date_id IS NOT NULL", data_dir
    ).to_pandas()


@pytest.mark.parametrize(
    ("job", "examples"),
    [(predict_order_delay, DELAY_EXAMPLES), (predict_discount_uptake, UPTAKE_EXAMPLES)],
    ids=["delay", "uptake"],
)
def test_probabilities_beat_single_feature_baseline(spark, data_dir, job, examples):
    orders = run_sql(examples, data_dir).to_pandas().set_index("order_id").sort_index()
    is_train = orders.transaction_date < DEFAULT_FIRST_PREDICTED_DAY
    train = orders[is_train]
    holdout = orders[~is_train]
    baseline = holdout.trait.map(train.groupby("trait").outcome.mean()).fillna(
        train.outcome.mean()
    )
    ids, outcomes, probabilities = zip(
        *sorted(collect_tuples(job(spark, data_dir))), strict=True
    )
    assert (list(ids), list(outcomes)) == (list(holdout.index), list(holdout.outcome))
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert ((holdout.outcome - list(probabilities)) ** 2).mean() < (
        (holdout.outcome - baseline) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("past", "chance"),
    [([], 0.5), ([False] * 3, 0), ([True] * 3, 1), ([True, False], 0.5)],
)
def test_probabilities_depend_only_on_past_outcomes(spark, past, chance):
    cutoff_date = date(2023, 1, 1)
    rows = [("past", cutoff_date - timedelta(1), None, outcome) for outcome in past]
    rows += [
        ("a", cutoff_date, None, True),
        ("b", cutoff_date, "new", True),
        ("undated", None, None, True),
    ]
    examples_df = create_df(
        spark, "order_id string, transaction_date date, trait string, y boolean", rows
    )
    predictions = sorted(
        collect_tuples(
            predict_later_orders(examples_df, ["trait"], "y", "p", cutoff_date)
        )
    )
    assert predictions == [
        (order_id, True, pytest.approx(chance, abs=1e-6)) for order_id in "ab"
    ]


def test_type_predictions_match_or_beat_last_word_baseline(spark, data_dir):
    products = run_sql(clean.CLEAN_PRODUCTS, data_dir).to_pandas()
    products = products.dropna(subset=["product_id", "product_name"]).set_index(
        "product_id"
    )
    predictions = (
        infer_product_types(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("product_id")
    )
    labelled = products[~products.product_type.isin(["Unknown", ""])]
    by_last_word = labelled.product_type.groupby(
        labelled.product_name.str.split(" ").str[-1]
    )
    baseline_hits = sum(
        list(types.drop(product_id).mode()[:1]) == [actual_type]
        for _, types in by_last_word
        for product_id, actual_type in types.items()
    )
    assert predictions.product_type.sort_index().equals(
        products.product_type.sort_index()
    )
    assert set(predictions.predicted_type) <= set(labelled.product_type)
    assert (
        predictions.predicted_type == predictions.product_type
    ).sum() >= baseline_hits


def test_type_prediction_excludes_own_label(spark):
    rows = [
        ("1", "RED SAW", "Tools"),
        ("2", "BLUE KITE", "Toys"),
        ("3", "A KITE", "Unknown"),
    ]
    products_df = create_df(
        spark, "product_id string, product_name string, product_type string", rows
    )
    assert_rows_equal(
        predict_types(products_df),
        [("1", "Tools", "Toys"), ("2", "Toys", "Tools"), ("3", "Unknown", "Toys")],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, dated_sales):
    units = dated_sales.groupby(["product_type", "date_id"]).quantity.sum().to_dict()
    types = {
        product_type for product_type, day in units if day <= DEFAULT_LAST_KNOWN_DAY
    }
    days = [
        DEFAULT_LAST_KNOWN_DAY + timedelta(days_ahead) for days_ahead in range(1, 29)
    ]
    forecast_rows = sorted(collect_tuples(forecast_daily_demand(spark, data_dir)))
    assert [row[:3] for row in forecast_rows] == [
        (t, d, units.get((t, d), 0)) for t in sorted(types) for d in days
    ]
    _, _, actual, forecast = zip(*forecast_rows, strict=True)
    baseline = [
        units.get((t, d - timedelta(weeks=days.index(d) // 7 + 1)), 0)
        for t, d, *_ in forecast_rows
    ]
    assert math.dist(actual, forecast) < math.dist(actual, baseline)
    assert min(forecast) >= 0 and sum(baseline) / 2 < sum(forecast) < 2 * sum(baseline)


def write_demand_history(output_dir, units_by_age):
    """Write one product's sales exports from a {days before the last known day: units} mapping."""
    return write_exports(
        output_dir,
        product_list=[{"product_id": "PRODUCT00001"}],
        order_data=make_records(
            "order_id transaction_date",
            *(
                (str(age), str(DEFAULT_LAST_KNOWN_DAY - timedelta(age)))
                for age in units_by_age
            ),
            user_id="USER00001",
        ),
        line_item_products=[{"product_id": "PRODUCT00001"}] * len(units_by_age),
        line_item_prices=make_records(
            "order_id quantity", *(map(str, sale) for sale in units_by_age.items())
        ),
    )


def test_forecast_keeps_outliers_by_default_and_handles_min_date(spark, tmp_path):
    max_age = (DEFAULT_LAST_KNOWN_DAY - DEFAULT_LAST_KNOWN_DAY.min).days
    units_by_age = {age: 10 for age in range(4000)}
    histories = {
        "plain": units_by_age | {max_age: 10},
        "spiked": units_by_age | {40: 500},
    }
    data_dirs = (
        write_demand_history(tmp_path / name, history)
        for name, history in histories.items()
    )
    flat, spiked = (
        [row[3] for row in collect_tuples(forecast_daily_demand(spark, path))]
        for path in data_dirs
    )
    assert flat == pytest.approx([10] * 28, rel=0.1) and sum(spiked) > 1.2 * sum(flat)


def test_forecast_ignores_future_sales_and_optionally_outliers(spark, tmp_path):
    data_dir = write_demand_history(
        tmp_path, {age: 10 for age in range(400)} | {200: 10**9, -3: 5000}
    )
    forecast_rows = collect_tuples(
        forecast_daily_demand(spark, data_dir, max_day_factor=2.0)
    )
    assert sum(row[2] for row in forecast_rows) == 5000
    assert [row[3] for row in forecast_rows] == pytest.approx([10] * 28, rel=0.05)


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    spark, data_dir, dated_sales
):
    is_train = dated_sales.date_id < DEFAULT_HOLDOUT_START_DAY
    train = dated_sales[is_train].drop_duplicates(["user_id", "product_id"])
    holdout = set(
        dated_sales[~is_train][["user_id", "product_id"]].itertuples(
            index=False, name=None
        )
    )
    catalogue = train.groupby("product_id").product_type.agg(
        kind="first", buyers="size"
    )
    prior = PRIOR_PURCHASES * catalogue.kind.map(
        train.product_type.value_counts(normalize=True)
    )
    expected, baseline = [], set()
    for user, purchases in train.groupby("user_id"):
        affinity = (
            1
            + catalogue.kind.map(purchases.product_type.value_counts()).fillna(0)
            / prior
        )
        top_scores = (
            (catalogue.buyers * affinity).drop(purchases.product_id).nlargest(10)
        )
        expected += [
            (user, rank, product) for rank, product in enumerate(top_scores.index, 1)
        ]
        baseline |= {
            (user, p)
            for p in catalogue.buyers.drop(purchases.product_id).nlargest(10).index
        }
    assert_rows_equal(recommend_products(spark, data_dir), expected)
    assert sum((user, product) in holdout for user, _, product in expected) > len(
        baseline & holdout
    )


def test_recommendations_are_limited_to_unpurchased_products(spark):
    rows = [
        ("all", "P1", ""),
        ("all", "P2", "Toys"),
        ("one", "P1", ""),
        ("one", "P1", ""),
    ]
    sales_df = create_df(
        spark, "user_id string, product_id string, product_type string", rows
    )
    assert_rows_equal(recommend(sales_df, 10), [("one", 1, "P2")])


@pytest.mark.parametrize("job", MODELS, ids=lambda job: job.__name__)
def test_models_handle_edge_case_rows_and_empty_input(
    spark, shop, empty_shop, built, job
):
    predictions = collect_tuples(job(spark, built(shop)))
    assert predictions and all(None not in row for row in predictions)
    assert job(spark, built(empty_shop)).isEmpty()
