"""Test nearest-neighbor searches against brute force. Small tiles make a probe visit many tiles."""

import random
from collections import defaultdict

import numpy as np
import pytest

from flatlens.operators import budgets, comparables, nearest, staging, tiles
from flatlens.operators.block_search import Blocks
from flatlens.operators.cleaning import clean_for_serving
from flatlens.operators.comparables import (
    approx_comparable_listings,
    comparable_listings,
)
from flatlens.plans import requests
from tests import builders as b
from tests.comparing import collect_sorted_tuples

REQUEST_SCHEMA = (
    "request_id long, city string, area_m2 double, rooms int, estimate double"
)
BUDGET_FIT_SCHEMA = "budget long, wanted_rooms int, city string, area_m2 double"


@pytest.fixture
def use(monkeypatch, settings):
    """Return a function that forces large-table tiling, salting and joins on small test data."""

    def configure(size: str) -> None:
        if size != "small":
            monkeypatch.setattr(tiles, "TILE_ROWS", 70 if size == "large" else 5)
            settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
        if size == "huge":
            monkeypatch.setattr(nearest, "PROBES_PER_TASK", 10)
            monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", 0)

    return configure


def make_skewed_listings() -> list[dict]:
    """Build listings where a third have identical features and many share a whole-number area."""
    rng = random.Random(6)
    rows = []
    for seq in rng.sample(range(10_000), 1500):
        area = rng.choice([50.0, float(rng.randint(30, 70)), rng.uniform(20, 120)])
        overrides = {
            "area_m2": area,
            "price": int(area * rng.uniform(6_000, 14_000)),
            "rooms": rng.choice([None, 1, 2, 2, 3, 6]),
            "url": rng.choice([None, *[f"u{seq}"] * 9]),
        }
        rows.append(b.listing(seq, **(overrides if rng.random() < 2 / 3 else {})))
    rows += [
        b.listing(-n, city="Tiny", rooms=None, area_m2=20.0 + n % 90)
        for n in range(1, 200)
    ]
    return rows + [b.listing(20_000 + n, city="Tiny", rooms=n + 1) for n in range(3)]


def make_requests() -> list[tuple]:
    rng = random.Random(7)
    flats = [("Aster", 50.0, 2, 500_000.0)] * 2
    flats += [("Tiny", 55.0, 2, 4e5), ("Nowhere", 55.0, 2, 4e5)]
    flats += [
        ("Aster", 200.0, 5, 60_000.0),
        ("Aster", 15.0, 1, 4e6),
        ("Aster", 50.1, 2, 501_000.0),
    ]
    flats += [("Aster", 50.0, 2, -0.5), ("Aster", 50.0, 2, 0.0)]
    flats += [
        (
            "Aster",
            float(rng.randint(15, 130)),
            rng.randint(1, 5),
            rng.uniform(2e5, 1.2e6),
        )
        for _ in range(60)
    ]
    return [(request_id, *flat) for request_id, flat in enumerate(flats)]


def compute_distances(request: tuple, rows: list[dict]) -> dict[int, float | None]:
    """Return the distance to every listing in the request's city, nearest first."""
    _, city, area, rooms, price = request

    def compute_distance(row: dict) -> float | None:
        if row["rooms"] is not None and price:
            return (
                0.5 * abs(row["area_m2"] - area) / area
                + 0.3 * abs(row["rooms"] - rooms) / rooms
                + 0.2 * abs(row["price"] - price) / price
            )

    distances = [
        (row["ingest_seq"], compute_distance(row))
        for row in rows
        if row["city"] == city
    ]
    return dict(
        sorted(
            distances,
            key=lambda pair: (pair[1] is None, round(pair[1] or 0, 9), pair[0]),
        )
    )


def search(
    spark, rows, request_rows, search_fn=comparable_listings, **options
) -> dict[int, list[tuple]]:
    serving_df = clean_for_serving(b.table(spark, "listings", rows))
    result_df = search_fn(
        spark.createDataFrame(request_rows, REQUEST_SCHEMA), serving_df, **options
    )
    neighbors = defaultdict(list)
    for request_id, _, *neighbor in collect_sorted_tuples(
        result_df, "request_id", "rank", "ingest_seq", "distance"
    ):
        neighbors[request_id].append(tuple(neighbor))
    return neighbors


@pytest.mark.parametrize("size", ["small", "tiled"])
def test_ties_break_by_ingest_order_and_null_rooms_rank_last(spark, use, size):
    use(size)
    overrides = [
        {},
        {"area_m2": 55.0},
        {"rooms": 3},
        {"price": 600_000},
        {"rooms": None},
    ]
    rows = [
        b.listing(n, **fields)
        for n, fields in enumerate([*overrides, {"area_m2": 45.0}], 1)
    ]
    actual = search(spark, rows, [(1, "Aster", 50.0, 2, 500_000.0)])
    assert actual == {
        1: [(1, 0.0), (4, 0.04), (2, 0.05), (6, 0.05), (3, 0.15), (5, None)]
    }


@pytest.mark.parametrize("size", ["small", "large", "huge"])
def test_comparables_match_brute_force(spark, use, size):
    use(size)
    rows = make_skewed_listings()
    request_rows = make_requests()
    actual = search(spark, rows, request_rows)
    for request in request_rows:
        assert actual[request[0]] == list(compute_distances(request, rows).items())[:6]


def test_candidate_count_is_bounded_regardless_of_partitioning(spark, use):
    use("large")
    requests_df = spark.createDataFrame(make_requests(), REQUEST_SCHEMA)
    probes_df = requests_df.toDF(
        "probe_id", "city", "wanted_area_m2", "wanted_rooms", "wanted_price"
    )
    for n_partitions in (1, 32):
        index = nearest.build_tile_index(
            b.table(spark, "listings", make_skewed_listings()).repartition(n_partitions)
        )
        candidates_df = nearest.candidates(
            probes_df, requests_df.count(), index, comparables.similar_flats_search(6)
        )
        assert candidates_df.count() < 2 * 6 * requests_df.count()


def test_approx_comparables_are_within_tolerance_and_independent_of_batch(spark, use):
    rng = random.Random(8)
    dense_rows = [
        b.listing(
            seq, area_m2=rng.uniform(50, 50.3), price=rng.randint(500_000, 502_000)
        )
        for seq in range(30_000, 30_300)
    ]
    rows = make_skewed_listings() + dense_rows
    request_rows = make_requests()
    batch_result = search(
        spark, rows, request_rows, approx_comparable_listings, tolerance=0.01
    )
    inexact_requests = []
    for request in request_rows:
        exact = compute_distances(request, rows)
        neighbors = batch_result[request[0]]
        assert len(set(neighbors)) == len(neighbors) == min(6, len(exact))
        for (seq, distance), best_distance in zip(neighbors, exact.values()):
            assert distance == exact[seq]
            assert (
                distance is None
                if best_distance is None
                else distance <= best_distance + 0.01
            )
        if neighbors != list(exact.items())[:6]:
            inexact_requests.append(request)
    assert inexact_requests
    use("large")
    single_result = search(
        spark, rows, inexact_requests[:1], approx_comparable_listings, tolerance=0.01
    )
    assert single_result == {
        inexact_requests[0][0]: batch_result[inexact_requests[0][0]]
    }


def test_approx_comparables_are_within_tolerance_on_sample_tables(spark, medium):
    columns = ["request_id", "rank", "distance"]
    exact = collect_sorted_tuples(requests.comparable_listings(spark, medium), *columns)
    approx = collect_sorted_tuples(
        requests.approx_comparable_listings(spark, medium), *columns
    )
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert [row[2] for row in approx] == pytest.approx(
        [row[2] for row in exact], abs=0.01
    )


@pytest.mark.parametrize("size", ["small", "large", "huge"])
def test_closest_affordable_listing_matches_brute_force(spark, use, size):
    use(size)
    rng = random.Random(9)
    rows = make_skewed_listings()
    budget_fits = {
        (
            rng.choice([100_000, 499_999, 500_000, rng.randint(150_000, 900_000)]),
            rng.randint(1, 5),
            rng.choice(["Aster"] * 8 + ["Tiny", "Nowhere"]),
            rng.choice([50.0, 49.5, 200.0, rng.randint(180, 1300) / 10]),
        )
        for _ in range(300)
    }

    def find_closest(budget, rooms, city, area):
        candidates = [
            (abs(row["area_m2"] - area), row["ingest_seq"])
            for row in rows
            if row["city"] == city and row["url"] and row["price"] <= budget
            if (row["rooms"] or 0) >= rooms
        ]
        return min(candidates)[1] if candidates else None

    fits_df = spark.createDataFrame(list(budget_fits), BUDGET_FIT_SCHEMA)
    result_df = budgets.closest_affordable_listing(
        fits_df, b.table(spark, "listings", rows)
    )
    expected = [(*fit, find_closest(*fit)) for fit in sorted(budget_fits)]
    assert (
        collect_sorted_tuples(result_df, *fits_df.columns, "listing.ingest_seq")
        == expected
    )


@pytest.mark.parametrize("size", ["small", "tiled"])
def test_searches_terminate_when_areas_differ_by_one_ulp(spark, use, size):
    use(size)
    rows = [
        b.listing(-n, area_m2=50 + n % 4 * 2.0**-47, price=500_000 + n % 3)
        for n in range(120)
    ]
    request = (1, "Aster", 50.0, 2, 500_000.4)
    expected = list(compute_distances(request, rows).items())[:6]
    assert search(spark, rows, [request]) == {1: expected}

    fits_df = spark.createDataFrame([(500_001, 2, "Aster", 50.0)], BUDGET_FIT_SCHEMA)
    result_df = budgets.closest_affordable_listing(
        fits_df, b.table(spark, "listings", rows)
    )
    assert collect_sorted_tuples(result_df, "listing.ingest_seq") == [(-112,)]


@pytest.mark.parametrize("n_points", [1, 5, 65, 20_000])
@pytest.mark.parametrize(
    "rule", [comparables.similar_flats_search(6), budgets.affordable_flats_search()]
)
def test_block_search_finds_nearest_neighbors_without_full_scan(rule, n_points):
    rng = np.random.default_rng(n_points)

    def make_points(n: int, rooms: list) -> np.ndarray:
        area = rng.integers(30, 240, n) / 2
        price = (area * rng.uniform(6, 14, n)).round() * 1000
        random_points = np.array([rng.choice(rooms, n), area, price])
        return np.where(rng.random(n) < 1 / 3, [[2], [50], [500_000]], random_points)

    distance_fn, evaluation_counts = rule.distance, []

    def distance_spy(*arrays: np.ndarray) -> np.ndarray:
        result = distance_fn(*arrays)
        evaluation_counts.append(result.size)
        return result

    probes = make_points(200, [1, 2, 5])
    points = make_points(n_points, [np.nan, 1, 2, 3])
    blocks = Blocks(points, points, distance_spy, rule.weighs_price)
    neighbors = blocks.nearest(probes, np.full(200, complex(np.inf)), rule.k)
    probe_ids = np.isfinite(neighbors).nonzero()[0]
    point_ids = neighbors.imag[np.isfinite(neighbors)]
    for probe_id, distances in enumerate(
        distance_fn(probes[:, :, None], points, points)
    ):
        top_k = distances.argsort(kind="stable")[: rule.k]
        assert sorted(point_ids[probe_ids == probe_id]) == sorted(
            top_k[np.isfinite(distances[top_k])]
        )
    assert sum(evaluation_counts) / 200 < 500 + n_points / 20


def test_tiles_use_under_eight_bytes_per_listing(spark):
    listings_df = spark.range(50_000).selectExpr(
        "id ingest_seq",
        "'Aster' city",
        "2 rooms",
        "20 + pmod(hash(id), 8000) / 100 area_m2",
        "1000 * pmod(hash(id, 1), 2000) price",
    )
    totals_df = nearest.build_tile_index(listings_df).tiles.selectExpr(
        "sum(n)", "sum(length(members))"
    )
    n_listings, n_bytes = totals_df.first()
    assert n_listings == 50_000 and n_bytes < 8 * n_listings


def test_details_join_does_not_shuffle_unmatched_listings(spark, monkeypatch):
    serving_df = clean_for_serving(b.table(spark, "listings", make_skewed_listings()))
    requests_df = spark.createDataFrame(make_requests()[:1], REQUEST_SCHEMA)
    original_join = nearest.salted_join
    shuffled_counts = []

    def join_spy(matches_df, details_df, *keys):
        shuffled_counts.append(details_df.count())
        return original_join(matches_df, details_df, *keys)

    monkeypatch.setattr(nearest, "salted_join", join_spy)
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", 0)
    actual = collect_sorted_tuples(
        comparable_listings(requests_df, serving_df), "rank", "ingest_seq"
    )
    assert [seq for _, seq in actual] == list(
        compute_distances(make_requests()[0], make_skewed_listings())
    )[:6]
    assert 6 <= sum(shuffled_counts) < 15
