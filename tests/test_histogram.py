import numpy as np
import pyarrow as pa

from flatlens.operators.histogram import histograms
from tests.comparing import collect_sorted_tuples


def test_histograms_match_numpy(spark):
    cases = {
        "few": (np.array([0.0, 2, 4, 10]), 5),
        "constant": (np.array([3.0, 3]), 4),
        "one bin": (np.array([1.0, 2]), 1),
        "on the edges": (np.linspace(0.1, 0.7, 61), 60),
        "tenths": (np.arange(1, 72) / 10, 35),
        "spread": (np.random.default_rng(1).lognormal(9, 0.4, 3000), 64),
    }
    names = [name for name, (values, _) in cases.items() for _ in values]
    values = np.concatenate([values for values, _ in cases.values()])
    df = spark.createDataFrame(pa.table({"kind": names, "value": values}))
    actual = collect_sorted_tuples(
        histograms(df, "kind", {name: bins for name, (_, bins) in cases.items()})
    )
    for name, (values, bins) in cases.items():
        _, bin_indices, lo, hi, n, total = zip(
            *(row for row in actual if row[0] == name)
        )
        counts, edges = np.histogram(values, bins)
        assert (bin_indices, n, lo) == (
            tuple(range(bins)),
            tuple(counts),
            tuple(edges[:-1]),
        )
        assert set(total) == {len(values)}
        np.testing.assert_allclose(hi, edges[1:], rtol=1e-14)
