import math

import pytest
from pyspark.sql.functions import avg, col, isnotnull, lit

from flatlens.functions.numbers import format_amount
from flatlens.operators import budgets, evaluation, scoring, staging, valuation
from flatlens.operators.features import split_train_test
from flatlens.plans import monitoring, requests
from tests import builders as b
from tests.comparing import collect_sorted_tuples

CATALOG = {"Aster": ["Mill", "Zoo", "Żuraw"], "Birch": ["Pier"]}


@pytest.fixture
def model(spark):
    """Return a model that predicts 400,000 or 800,000 from a single split on area_m2 at 55."""
    small_leaf, large_leaf = (b.leaf(math.log1p(price)) for price in (400_000, 800_000))
    return b.price_model(
        spark, [b.split("area_m2", 55.0, small_leaf, large_leaf)], CATALOG
    )


def validate_requests(spark, model, *request_rows):
    return valuation.validate_requests(
        b.table(spark, "valuation_requests", request_rows), model.labels
    )


def test_request_gets_first_matching_status(spark, model):
    cases = [
        ({"area_m2": 200.0, "rooms": 5, "floor": 0}, "ok"),
        ({"neighborhood": "Pier"}, "ok"),
        ({"area_m2": float("nan"), "rooms": 9}, "missing_field"),
        ({"floor": 11, "city": "Nowhere"}, "out_of_range"),
        ({"city": "aster", "neighborhood": "?"}, "unknown_city"),
        ({"neighborhood": "Mill "}, "unknown_neighborhood"),
    ]
    request_rows = [b.request(n, **fields) for n, (fields, _) in enumerate(cases)]
    estimates_df = valuation.estimate_price(
        validate_requests(spark, model, *request_rows, *request_rows), model.forest
    )
    actual = collect_sorted_tuples(
        estimates_df, "request_id", "status", isnotnull("estimate")
    )
    assert actual == [
        (n, status, status == "ok") for n, (_, status) in enumerate(cases)
    ]


def test_equal_estimates_are_ranked_by_name(spark, model):
    valid_df = validate_requests(spark, model, b.request(1, neighborhood="Zoo"))
    columns = ["rank", "neighborhood", "is_requested"]
    neighborhood_rows = collect_sorted_tuples(
        valuation.neighborhood_benchmark(valid_df, model), *columns
    )
    assert neighborhood_rows == [
        (1, "Mill", False),
        (2, "Zoo", True),
        (3, "Żuraw", False),
    ]
    cross_city_rows = collect_sorted_tuples(
        valuation.cross_city_benchmark(valid_df, model), *columns
    )
    assert cross_city_rows == [(1, "Mill", True), (2, "Pier", False)]


def test_sensitivity_ranks_smallest_effect_first(spark, model):
    result_df = valuation.price_sensitivity(
        validate_requests(spark, model, b.request(1)), model.forest
    )
    assert collect_sorted_tuples(result_df, "rank", "feature", "low", "high") == [
        (1, "floor", 0, 0),
        (2, "rooms", 0, 0),
        (3, "area_m2", 0, pytest.approx(400)),
    ]


def test_benchmark_matches_estimate_for_requested_location(spark, medium):
    requested_df = requests.neighborhood_benchmark(spark, medium).filter("is_requested")
    estimates_df = requests.estimate_price(spark, medium)
    assert (
        set()
        < set(collect_sorted_tuples(requested_df, *estimates_df.columns))
        <= set(collect_sorted_tuples(estimates_df))
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_catalog_lookup_and_city_fallback_work_with_and_without_broadcast(
    spark, model, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    label_rows = b.model_tables([], CATALOG | {"Cedar": ["Cedar"], "Dune": ["Mill"]})[
        "model_labels"
    ]
    model = scoring.PriceModel(
        model.trees, b.table(spark, "model_labels", label_rows), model.catalog
    )
    request_rows = [
        b.request(n, city=city) for n, city in enumerate(["Aster", "Cedar", "Dune"])
    ]
    benchmark_df = valuation.neighborhood_benchmark(
        validate_requests(spark, model, *request_rows), model
    )
    expected_prices = pytest.approx(400_000), pytest.approx(8000)
    assert collect_sorted_tuples(benchmark_df) == [
        (0, "Mill", *expected_prices, 1, True),
        (0, "Zoo", *expected_prices, 2, False),
        (0, "Żuraw", *expected_prices, 3, False),
        (1, "Cedar", *expected_prices, 1, False),
    ]
    budget_df = spark.createDataFrame([(500_000, 2)], "budget long, wanted_rooms int")
    max_areas = collect_sorted_tuples(
        budgets.max_affordable_area(budget_df, model), "neighborhood", "area_m2"
    )
    assert max_areas == [(name, 55.0) for name in ("Mill", "Pier", "Zoo", "Żuraw")]


def test_format_amount_truncates_and_adds_thousands_separators(spark):
    formatted = (
        spark.range(1)
        .select(*(format_amount(lit(x)) for x in (999.99, 1_234_567.9)))
        .first()
    )
    assert tuple(formatted) == (
        "999",
        "1_234_567".replace("_", "\N{NARROW NO-BREAK SPACE}"),
    )


def test_prediction_intervals_cover_80_percent_of_holdout_prices(spark, medium):
    scored_df = split_train_test(monitoring.actual_vs_predicted(spark, medium))
    holdout_df = scored_df.filter("is_test").withColumnRenamed("predicted", "estimate")
    intervals_df = valuation.with_estimate_range(
        holdout_df, evaluation.error_factors(scored_df.filter("not is_test"))
    )
    is_covered = col("price").between(col("low"), col("high"))
    assert intervals_df.agg(avg(is_covered.cast("int"))).first()[0] == pytest.approx(
        0.8, abs=0.03
    )
