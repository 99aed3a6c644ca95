import numpy as np
import pyarrow as pa
import pytest

from flatlens.operators import staging
from flatlens.operators.quantiles import QUARTILES, exact_median, exact_quantiles
from tests.comparing import collect_sorted_tuples

QUANTILES = {"least": 0, "tenth": 0.1, **QUARTILES, "most": 1}


def make_sample_groups() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        "single": np.array([7.0]),
        "far apart": np.array([-1e300, 1e300]),
        "constant": np.full(500, 3.3),
        "spread": rng.lognormal(9, 0.4, 5001),
        "signed": rng.normal(0, 1e-3, 400).round(4),
        "mostly copies": np.concatenate(
            [np.full(900, 10_000.0), rng.uniform(9_999, 10_001, 300)]
        ),
        "adjacent doubles": np.append(1 + rng.permutation(600) * 2.0**-52, 1.001),
        None: rng.integers(1, 7, 100).astype(float),
    }


@pytest.mark.parametrize(
    ("sort_limit", "broadcast_limit"), [(250_000, 2**20), (2, 2**20), (50, 0)]
)
def test_quantiles_match_numpy(spark, monkeypatch, sort_limit, broadcast_limit):
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    groups = make_sample_groups()
    group_keys = [name for name, values in groups.items() for _ in values]
    df = spark.createDataFrame(
        pa.table({"g": group_keys, "x": np.concatenate([*groups.values()])})
    )
    actual = exact_quantiles(df, ["g"], "x", QUANTILES, sort_limit).collect()
    assert {row.g: row.n for row in actual} == {
        name: len(x) for name, x in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.g], list(QUANTILES.values()))
        np.testing.assert_allclose(row[2:], expected, rtol=1e-15, err_msg=str(row.g))


def test_quantiles_ignore_null_and_nan(spark):
    values = [1.0, None, 2.0, float("nan"), 4.0, 10.0]
    df = spark.createDataFrame([(x,) for x in values], "x double")
    assert collect_sorted_tuples(exact_quantiles(df, [], "x", QUARTILES)) == [
        (4, 1.75, 3.0, 5.5)
    ]
    assert (
        collect_sorted_tuples(exact_median(df.filter("x is null"), [], "x", "median"))
        == []
    )
