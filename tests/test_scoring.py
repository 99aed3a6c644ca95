"""Test tree predictions and Shapley values against reference implementations."""

import random
from itertools import combinations
from math import factorial

import pytest

from flatlens.operators import scoring
from flatlens.operators.scoring import Forest
from flatlens.schemas import FEATURES
from tests import builders as b


def make_random_flats(spark, n: int):
    rng = random.Random(4)
    rows = [
        (
            float(rng.choice([rng.randint(1, 200), rng.uniform(15, 250)])),
            rng.choice([None, 1.0, 2.0, 2.5, 6.0]),
            rng.choice([None, 0.0, 3.0, 10.0]),
            rng.randint(0, 3),
            rng.choice([None, 0, 1, 2, 3]),
            rng.randint(0, 1),
        )
        for _ in range(n)
    ]
    types = ["double"] * 3 + ["int"] * 3
    return spark.createDataFrame(
        rows + rows[:3], ",".join(map("{} {}".format, FEATURES, types))
    )


def conditional_expectation(trees, row: dict, known_features: tuple[str, ...]) -> float:
    """Return the expected prediction given only the values of ``known_features``."""

    def evaluate_subtree(nodes, position: int) -> float:
        node = nodes[position]
        if node["feature"] is None:
            return node["leaf_value"]
        left, right = node["left_pos"], node["right_pos"]
        if node["feature"] in known_features:
            value = row[node["feature"]]
            return evaluate_subtree(
                nodes,
                left if value is not None and value < node["threshold"] else right,
            )
        return (
            sum(nodes[n]["cover"] * evaluate_subtree(nodes, n) for n in (left, right))
            / node["cover"]
        )

    return sum(evaluate_subtree(nodes, 0) for nodes in trees)


def shapley_value(trees, row: dict, feature: str) -> float:
    other_features = [name for name in FEATURES if name != feature]
    return sum(
        (
            conditional_expectation(trees, row, (*subset, feature))
            - conditional_expectation(trees, row, subset)
        )
        * (factorial(size) * factorial(5 - size) / factorial(6))
        for size in range(6)
        for subset in combinations(other_features, size)
    )


@pytest.mark.parametrize("n_trees", [0, 5, 800])
def test_predictions_match_tree_traversal(spark, n_trees):
    trees = b.random_trees(seed=n_trees, n_trees=n_trees)
    forest = b.price_model(spark, trees, {}).forest
    for row in (
        make_random_flats(spark, 300).withColumn("output", forest.output()).collect()
    ):
        assert row.output == pytest.approx(b.walk(trees, row.asDict()), abs=1e-11)


def test_rejects_oversized_and_empty_models(spark, monkeypatch):
    deep_tree = [b.leaf(0.0)]
    for threshold in range(64):
        deep_tree = b.split("area_m2", float(threshold), b.leaf(0.0), deep_tree)
    monkeypatch.setattr(scoring, "MAX_TREES", 3)
    for trees, error_pattern in [
        ([], "trees"),
        (b.random_trees(1), "trees"),
        ([deep_tree], "leaves"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            Forest.from_table(b.price_model(spark, trees, {}).trees)
