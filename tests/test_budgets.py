import math

import pytest

from flatlens.operators import budgets
from flatlens.operators.valuation import filter_valid
from tests import builders as b
from tests.comparing import collect_sorted_tuples


def answer_budget_requests(spark, trees, catalog, requests: list[dict]):
    model = b.price_model(spark, trees, catalog)
    valid_df = filter_valid(
        budgets.validate_budgets(b.table(spark, "budget_requests", requests))
    )
    result_df = budgets.max_affordable_area(
        budgets.distinct_budget_queries(valid_df), model
    )
    return budgets.join_results_to_requests(valid_df, result_df)


def make_step_model(*steps: tuple[float, float], beyond: float) -> list[list[dict]]:
    """Build a step-function price model from (exclusive area limit, price) pairs."""
    tree = [b.leaf(math.log1p(beyond))]
    for limit, price in reversed(steps):
        tree = b.split("area_m2", limit, b.leaf(math.log1p(price)), tree)
    return [tree]


def test_area_is_rounded_before_validation_and_pricing(spark):
    trees = make_step_model(
        (17.9, 150_000.5), (17.96, 170_000.5), (60, 180_000.5), beyond=2_000_000.5
    )
    requests = [
        b.budget(n, amount)
        for n, amount in enumerate([100_000, 160_000, 179_000, 3_000_000])
    ]
    result_df = answer_budget_requests(spark, trees, {"Aster": ["Mill"]}, requests * 2)
    assert collect_sorted_tuples(
        result_df, "request_id", "area_m2", "est_price", "ppm2", "budget_used_pct"
    ) == [
        (2, 18.0, 180_000, 10_000, 100.6),
        (3, 200.0, 2_000_000, 10_000, 66.7),
    ]


def test_binary_search_does_not_revisit_discarded_half(spark):
    trees = make_step_model((60, 500_000), (150, 900_000), beyond=1)
    result_df = answer_budget_requests(
        spark, trees, {"Aster": ["Mill"]}, [b.budget(1, 600_000)]
    )
    assert collect_sorted_tuples(result_df, "area_m2") == [(60,)]


def test_affordable_areas_match_reference_binary_search(spark):
    increasing_model = make_step_model(
        *((area, 6_000 * area) for area in range(20, 200, 3)), beyond=1_200_000
    )
    trees = increasing_model + b.random_trees(seed=2, n_trees=20)[1:]
    cities = "ABC"
    neighborhoods = "wxyz"
    requests = [b.budget(n, 300_000 + 25_000 * n, 1 + n % 5) for n in range(20)]
    result_df = answer_budget_requests(
        spark, trees, dict.fromkeys(cities, list(neighborhoods)), requests
    )
    expected = []
    for request, city, neighborhood in (
        (r, c, n) for r in requests for c in cities for n in neighborhoods
    ):
        features = {"rooms": request["rooms"], "floor": 2, "is_private_owner": 0}
        features |= {
            "city_enc": cities.index(city),
            "neighborhood_enc": neighborhoods.index(neighborhood),
        }
        bounds = [15, 200]
        for _ in range(20):
            midpoint = sum(bounds) / 2
            over_budget = (
                math.expm1(b.walk(trees, features | {"area_m2": midpoint}))
                > request["budget"]
            )
            bounds[over_budget] = midpoint
        area = round(bounds[0], 1)
        if area >= 18:
            price = pytest.approx(
                math.expm1(b.walk(trees, features | {"area_m2": area})), abs=1
            )
            expected.append((request["request_id"], city, neighborhood, area, price))
    assert len({row[3] for row in expected}) > 10
    assert (
        collect_sorted_tuples(
            result_df, "request_id", "city", "neighborhood", "area_m2", "est_price"
        )
        == expected
    )
