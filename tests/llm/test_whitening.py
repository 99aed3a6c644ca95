"""Test whitening against reference covariances computed with exact rational arithmetic."""

from fractions import Fraction
from math import floor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from flatlens.llm import queries, whitening
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopping_before

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_statistics(
    points: list[list[int]],
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return squared distances to the mean (scaled by n**2), centered points and covariance."""
    exact_points = np.array(points, object)
    n = len(points)
    scaled = n * exact_points - exact_points.sum(axis=0)
    covariance = (scaled.T @ scaled * Fraction(1, n**3)).astype(float)
    return (scaled**2).sum(axis=1).tolist(), (scaled / n).astype(float), covariance


def make_correlated_points(
    n_rows: int, n_dims: int, size: int, offset: int
) -> list[list[int]]:
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(n_rows, n_dims)) @ rng.normal(size=(n_dims, n_dims)) * size
    )
    return (points.astype(np.int64) + offset).tolist()


@pytest.mark.parametrize(("size", "zero"), [(9, 10**6), (9, -(2**62)), (10**13, 5)])
def test_covariance_is_exact_for_large_values(spark, monkeypatch, size, zero):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    points = make_correlated_points(200, 6, size, zero)
    vectors_df = spark.createDataFrame(enumerate(points), SCHEMA).repartition(3)
    deviations, centered, covariance = brute_force_statistics(points)
    model = whitening.fit_whitening(vectors_df, components=4)
    assert whitening.measure(vectors_df).covariance().tolist() == covariance.tolist()

    variances = np.linalg.eigvalsh(covariance)[:1:-1]
    assert model.explained == pytest.approx(variances / covariance.trace())
    assert covariance @ model.directions == pytest.approx(model.directions * variances)
    _, actual_deviations, whitened = zip(
        *collect_sorted_tuples(whitening.whiten(vectors_df, model))
    )
    assert list(actual_deviations) == deviations
    assert np.array(whitened) == pytest.approx(
        centered @ model.directions / variances**0.5
    )
    assert np.cov(whitened, rowvar=False, bias=True) == pytest.approx(
        np.eye(4), abs=1e-9
    )
    assert whitening.identity_error(vectors_df, model) < 1e-9


@pytest.mark.parametrize(("size", "zero"), [(9, -(2**62)), (10**13, 5)])
def test_incremental_moments_match_full_recompute(spark, out, size, zero):
    points = make_correlated_points(60, 5, size, zero)
    vectors_df = spark.createDataFrame(enumerate(points), SCHEMA).coalesce(2)
    whitening.save_moments(spark, whitening.measure(vectors_df.limit(0)), out)
    for batch_filter in (
        "vec_id = 0",
        "vec_id BETWEEN 1 AND 22",
        "vec_id < 0",
        "vec_id > 22",
    ):
        merged = whitening.load_moments(spark, out) + whitening.measure(
            vectors_df.where(batch_filter)
        )
        whitening.save_moments(spark, merged, out)
    with stopping_before(out):
        whitening.save_moments(spark, merged + merged, out)

    moments = whitening.load_moments(spark, out)
    assert moments.covariance().tolist() == brute_force_statistics(points)[2].tolist()
    incremental_model = moments.whitening(3)
    full_model = whitening.fit_whitening(vectors_df, 3)
    assert collect_sorted_tuples(
        whitening.whiten(vectors_df, incremental_model)
    ) == collect_sorted_tuples(whitening.whiten(vectors_df, full_model))


def test_adding_moments_with_different_dimensions_or_fixed_point_raises(spark):
    narrow_df, wide_df = (
        spark.range(1).select(lit(x).alias("embedding")) for x in ([0.5], [0.5, 1.0])
    )
    moments = whitening.measure(narrow_df)
    for other in (
        whitening.measure(wide_df),
        whitening.measure(narrow_df, whitening.FixedPoint(2)),
    ):
        with pytest.raises(ValueError, match="same dimensions and fixed point"):
            moments + other


def test_identity_error_is_computed_on_given_rows(spark):
    vectors_df = spark.createDataFrame(enumerate([[-1], [1], [7], [13]]), SCHEMA)
    model = whitening.fit_whitening(vectors_df.where("vec_id < 2"), components=1)
    assert whitening.identity_error(vectors_df.where("vec_id >= 2"), model) == 8


@pytest.mark.parametrize("kind", ["array<int>", "array<float>"])
def test_handles_edge_case_rows_and_zero_variance_directions(spark, kind):
    valid_rows = [
        (None, [2, 0, 0]),
        (2, [-2]),
        (3, [0, 2]),
        (4, [0, -2, 0]),
        (5, []),
        (5, []),
    ]
    vectors_df = spark.createDataFrame([*valid_rows, (6, None), (7, [1, None])], SCHEMA)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "vector", "whitened"], lit("extra"))
    )
    vectors_df = vectors_df.withColumn("embedding", col("embedding").cast(kind))
    model = whitening.fit_whitening(
        vectors_df, 32, whitening.FixedPoint(scale=1, zero=7)
    )
    assert (model.center.n, model.explained) == (6, [0.5, 0.5])
    actual = collect_sorted_tuples(whitening.whiten(vectors_df, model))
    assert [row[:2] for row in actual] == [
        (None, 144),
        (2, 144),
        (3, 144),
        (4, 144),
        (5, 0),
        (5, 0),
    ]
    assert [np.dot(row[2], row[2]) for row in actual] == pytest.approx(
        [3, 3, 3, 3, 0, 0]
    )


def test_int64_extremes_do_not_overflow(spark):
    vectors_df = spark.createDataFrame([(1, [-(2**63)]), (2, [2**63 - 1])], SCHEMA)
    actual = collect_sorted_tuples(
        whitening.whiten(vectors_df, whitening.fit_whitening(vectors_df, components=2))
    )
    assert actual == [(1, None, [-1.0]), (2, None, [1.0])]


def test_value_outside_int64_range_raises(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0.5]), (2, [1e30])], queries.TABLES["embeddings"]
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        whitening.fit_whitening(vectors_df, components=1)


@pytest.mark.parametrize("points", [[], [[]], [[3, 4]], [[3, 4], [3, 4]]])
def test_zero_variance_input_has_no_components(spark, points):
    vectors_df = spark.createDataFrame(list(enumerate(points)), SCHEMA)
    model = whitening.fit_whitening(vectors_df, components=2)
    assert collect_sorted_tuples(whitening.whiten(vectors_df, model)) == [
        (i, 0, []) for i in range(len(points))
    ]
    assert (model.explained, whitening.identity_error(vectors_df, model)) == ([], 0)


def test_query_whitens_all_finite_vectors(spark, small, tmp_path):
    embeddings = (
        pq.read_table(f"{small}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    invalid_rows = [
        (-1, None),
        (-2, [None] * 64),
        (-3, [float("nan")] * 64),
        (-4, [float("inf")]),
    ]
    rows = [*zip(embeddings["vec_id"], embeddings["embedding"]), *invalid_rows]
    vectors_df = spark.createDataFrame(rows, queries.TABLES["embeddings"])
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    actual = actual.sort_values(["vec_id", "component"])

    points = [
        [floor(64 * x) + 1_000_000 for x in vector]
        for vector in embeddings["embedding"]
    ]
    deviations, centered, covariance = brute_force_statistics(points)
    variances, directions = (x[..., :-33:-1] for x in np.linalg.eigh(covariance))
    expected = centered @ directions / variances**0.5
    whitened = actual.whitened.to_numpy().reshape(-1, 32)
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert actual.component.tolist() == list(range(1, 33)) * len(points)
    assert actual.deviation[::32].tolist() == deviations and set(actual.n) == {
        len(points)
    }
    assert actual.explained[:32].tolist() == pytest.approx(
        variances / covariance.trace()
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-9

    vectors_df.limit(0).write.parquet(str(tmp_path / "empty" / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path / "empty")).collect() == []


def test_subtracting_moments_matches_recompute_without_deleted_rows(spark):
    def compute_moments(vectors: list) -> whitening.Moments:
        vectors_df = spark.createDataFrame(
            [(x,) for x in vectors], "embedding array<double>"
        )
        return whitening.measure(vectors_df.coalesce(2))

    retained_vectors = np.random.default_rng(7).normal(size=(40, 3)).tolist()
    deleted_vectors = [retained_vectors[0], [1e12, -1e12, 3.0], None]
    total, deleted, expected, empty = map(
        compute_moments,
        (retained_vectors + deleted_vectors, deleted_vectors, retained_vectors, []),
    )
    remaining = total - deleted - empty
    assert (remaining.center.n, remaining.center.sums.tolist()) == (
        40,
        expected.center.sums.tolist(),
    )
    assert remaining.spreads.tolist() == expected.spreads.tolist()
    assert (deleted - deleted).whitening(2).explained == []
    assert (deleted - deleted + expected).spreads.tolist() == expected.spreads.tolist()
    for left, right in [(deleted, total), (expected, deleted), (empty, deleted)]:
        with pytest.raises(ValueError, match="were counted"):
            left - right
