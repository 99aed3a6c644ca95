"""Test fixed-effects regression against least squares with one dummy variable per group."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from flatlens.operators.regression import fit_fixed_effects
from tests.comparing import collect_sorted_tuples


def fit_regression(spark, rows: list, *terms: str) -> list[tuple]:
    df = spark.createDataFrame(rows, "place double, x double, z double, y double")
    return collect_sorted_tuples(
        fit_fixed_effects(df, col("y"), {x: expr(x) for x in terms}, ["place"])
    )


def test_coefficients_and_standard_errors_match_dummy_variable_ols(spark):
    rng = np.random.default_rng(0)
    group_ids = np.append(rng.integers(0, 6, 199), 6)
    x = rng.normal(size=200) + group_ids
    z = rng.integers(0, 2, 200)
    y = 3 * group_ids + 0.5 * x - 2 * z + rng.normal(size=200)
    design = np.column_stack([x, z, np.eye(7)[group_ids]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt(np.linalg.inv(design.T @ design).diagonal() * rss / (200 - 9))

    rows = [
        *np.column_stack([group_ids, x + 1e6, z, y]).tolist(),
        [9.0, None, 1.0, 1.0],
    ]
    assert fit_regression(spark, rows, "place / 10", "x", "z") == [
        ("place / 10", None, None, 200, 7),
        ("x", pytest.approx(coefficients[0]), pytest.approx(std_errors[0]), 200, 7),
        ("z", pytest.approx(coefficients[1]), pytest.approx(std_errors[1]), 200, 7),
    ]


def test_zero_degrees_of_freedom_gives_null_std_error_and_collinearity_gives_null_fit(
    spark,
):
    rows = [(1.0, 1.0, 0.3, 5.0), (1.0, 3.0, 0.1, 9.0), (2.0, 8.0, 0.7, 1.0)]
    assert fit_regression(spark, rows, "x") == [("x", pytest.approx(2), None, 3, 2)]
    assert fit_regression(spark, rows * 2, "x", "z") == [
        ("x", None, None, 6, 2),
        ("z", None, None, 6, 2),
    ]
    assert fit_regression(spark, [], "x") == [("x", None, None, 0, 0)]
