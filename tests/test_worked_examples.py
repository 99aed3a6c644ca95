"""Query tests on small inputs, with expected results calculated by hand.

Each example covers a tie, null or boundary value, so it fails if the rule for that case changes.
"""

from datetime import date
from math import log, log1p, sqrt

import pytest
from pyspark.sql import functions as F
from pytest import approx

from flatlens.cli import COMMANDS
from tests import builders as b
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopping_before

# Predicts 400,000 for every flat. Only the listed locations have label encodings.
CONSTANT_PRICE_MODEL = b.model_tables(
    [[b.leaf(log1p(400_000))]], {"Aster": ["Mill", "Zoo"], "Birch": ["Pier"]}
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query over the given tables."""
    return lambda name, **tables: COMMANDS[name](
        spark, b.write_tables(tmp_path / "input", **tables)
    )


def listings(*overrides: dict, make=b.listing) -> list[dict]:
    return [make(seq, **fields) for seq, fields in enumerate(overrides, start=1)]


def make_scraped_listings(*overrides: dict) -> list[dict]:
    return listings(*overrides, make=b.scraped)


def neighborhoods(*groups: tuple[str | None, int, int]) -> list[dict]:
    """Build listings from (neighborhood, count, unit price) tuples."""
    return listings(
        *(
            {"neighborhood": name, "price": 50 * unit_price}
            for name, n, unit_price in groups
            for _ in range(n)
        )
    )


def test_row_accounting(run):
    existing_rows = listings(
        {"price": 50_000, "area_m2": 15.0},
        {"url": "u1", "price": None},
        {"url": None, "price": 5_000_000, "area_m2": 250.0},
        {"url": None},
        {"area_m2": float("nan"), "price": 1},
        {"price": 49_999, "area_m2": 1.0},
        {"price": 2_000_000},
    )
    new_rows = make_scraped_listings(
        {"price": None},
        {"url": "a", "area_m2": 250.1},
        {"url": "b", "price": 2_000_001},
    )
    assert collect_sorted_tuples(
        run(
            "row_accounting",
            listings=existing_rows,
            topup_listings=new_rows + new_rows[2:],
        )
    ) == [
        (1, "dedup", 7, 5, 2),
        (2, "merge", 9, 7, 2),
        (3, "complete", 7, 6, 1),
        (4, "price_range", 6, 5, 1),
        (5, "area_range", 5, 4, 1),
        (6, "unit_price_cap", 4, 3, 1),
    ]


def test_ignored_price_changes(run):
    existing_rows = listings({}, {"price": 0}, {}, {"url": None})
    new_rows = make_scraped_listings(
        {"url": "u1", "price": 1, "scraped_at": b.at(2)},
        {"url": "u1", "price": 550_000, "scraped_at": b.at(2), "city": "Birch"},
        {"url": "u1", "price": 2},
        {"url": "u2", "price": 7},
        {"url": "u3", "price": 9},
        {"url": "u3", "price": None},
        {"url": None, "price": 9},
        {"url": "new", "price": 200},
        {"url": "new", "price": 100},
    )
    changes_df = run(
        "ignored_price_changes", listings=existing_rows, topup_listings=new_rows
    )
    assert collect_sorted_tuples(changes_df.drop("last_seen")) == [
        ("new", "Aster", 200, 100, -50),
        ("u1", "Aster", 500_000, 550_000, 10),
        ("u2", "Aster", 0, 7, None),
    ]


def test_city_label_conflicts(run):
    existing_rows = [
        b.listing(9, url="x", city="Cedar"),
        b.listing(8, url=None),
        b.listing(7, url="y"),
    ]
    cities = ["Łąka", "Łąka", "Zielna", "Zielna"]
    new_rows = make_scraped_listings(
        *({"url": "x", "city": c} for c in cities),
        {"url": None, "city": "B"},
        {"url": "y"},
    )
    conflicts_df = run(
        "city_label_conflicts",
        listings=existing_rows,
        topup_listings=new_rows + new_rows[:1],
    )
    assert collect_sorted_tuples(conflicts_df) == [("x", 3, 5, "Cedar", "Zielna", 2)]


def test_time_on_market(run):
    new_rows = make_scraped_listings(
        {"url": "once"},
        {"url": "cut"},
        {"url": "cut", "scraped_at": b.at(1, 3), "price": 400_000, "city": "Birch"},
        {"url": "raised"},
        {"url": "raised", "scraped_at": b.at(1, 4), "price": 600_000},
        {"url": "raised", "scraped_at": b.at(1, 6), "price": None},
        {"url": "alone", "city": "Birch"},
        {"url": None},
    )
    result_df = run("time_on_market", topup_listings=new_rows + new_rows[:1])
    assert collect_sorted_tuples(result_df) == [
        ("Aster", 3, 1, 1, 1, 3.5),
        ("Birch", 1, 1, 0, 0, None),
    ]


def test_describe_features(run):
    rows = listings(
        *({"area_m2": area, "floor": None} for area in (20.0, 30.0, 30.0, 80.0, 251.0))
    )
    feature_stats = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(run("describe_features", listings=rows))
    }
    assert feature_stats["area_m2"] == approx(
        (4, 40, sqrt(2200 / 3), 20, 27.5, 30, 42.5, 80)
    )
    assert feature_stats["floor"] == (0, *[None] * 7) and len(feature_stats) == 6


def test_listing_preview(run):
    rows = [b.listing(seq, price=None) for seq in (7, -2, 30, 4)]
    assert [
        row.ingest_seq for row in run("listing_preview", listings=rows).collect()
    ] == [-2, 4, 7]


def test_dataset_summary(run):
    rows = listings(
        {"price": 100_000},
        {"price": 200_000, "city": "Birch"},
        {"price": 200_199, "neighborhood": None},
        {"price": 900_000},
        {"price": None, "city": "Cedar", "neighborhood": "Zoo"},
    )
    assert collect_sorted_tuples(run("dataset_summary", listings=rows)) == [
        (4, 2, 2, 4001)
    ]


def test_top_neighborhoods(run):
    low_price_groups = [(f"n{n:02}", 5, 5000 - n) for n in range(11)]
    rows = neighborhoods(
        ("Żuraw", 6, 9000),
        ("Zoo", 5, 9000),
        ("Few", 4, 9999),
        (None, 9, 9999),
        *low_price_groups,
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(run("top_neighborhoods", listings=rows))
    ] == [
        (1, "Zoo", 5, 9000),
        (2, "Żuraw", 6, 9000),
        *((rank, *group) for rank, group in enumerate(low_price_groups[:10], start=3)),
    ]


def test_neighborhood_price_gap(run):
    tied_groups = [("b", 5, 2000), ("a", 5, 2000), ("d", 5, 7000), ("c", 5, 7000)]
    rows = neighborhoods(*tied_groups, ("few", 4, 9000), (None, 5, 1000))
    gaps_df = run("neighborhood_price_gap", listings=rows)
    assert collect_sorted_tuples(gaps_df) == [("Aster", 4, "a", 2000, "c", 7000, 5000)]


def test_floor_and_seller_premiums(run):
    rows = listings(
        {"price": 100_000, "floor": 0, "is_private_owner": True, "neighborhood": None},
        {
            "price": 300_000,
            "floor": 0,
            "is_private_owner": None,
            "neighborhood": "Aster",
        },
        {"price": 900_000, "floor": None},
    )
    assert collect_sorted_tuples(run("floor_and_seller_premiums", listings=rows)) == [
        ("floor", "0", 2, 1, 1),
        ("floor", "unknown", 1, 1, 1),
        ("seller", "agency", 1, 1, 1),
        ("seller", "private", 1, 0.5, 0.5),
        ("seller", "unknown", 1, 1.5, 1.5),
    ]


def test_monthly_price_drift(run):
    new_rows = make_scraped_listings(
        {"url": "a", "price": 100_000, "scraped_at": b.at(1, 31, 23, 59)},
        {"url": "a", "price": 900_000},
        {"url": "a", "price": 150_000, "scraped_at": b.at(2, 1, 0)},
        {"url": None, "price": None, "scraped_at": b.at(3)},
        {"url": None, "scraped_at": b.at(3)},
        {"url": "b", "price": 300_000, "scraped_at": b.at(4)},
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            run("monthly_price_drift", topup_listings=new_rows)
        )
    ] == [
        (date(2025, 1, 1), 1, 2000, None, 1),
        (date(2025, 2, 1), 1, 3000, 1.5, 1.5),
        (date(2025, 4, 1), 1, 6000, None, 3),
    ]


def test_repeat_offer_price_index(run):
    observations = [
        ("a", 1, 100),
        ("b", 1, 100),
        ("a", 2, 400),
        ("b", 2, 100),
        ("c", 2, 900),
        ("a", 4, 200),
    ]
    new_rows = make_scraped_listings(
        *(
            {"url": url, "scraped_at": b.at(month), "price": 1000 * price_k}
            for url, month, price_k in observations
        ),
        {"url": "a", "scraped_at": b.at(2), "price": 70_000},
        {"url": "c", "scraped_at": b.at(3), "city": "Birch"},
    )
    assert collect_sorted_tuples(
        run("repeat_offer_price_index", topup_listings=new_rows)
    ) == [
        ("Aster", date(2025, 1, 1), 2, 0, None, 100),
        ("Aster", date(2025, 2, 1), 3, 2, approx(2), approx(200)),
        ("Aster", date(2025, 4, 1), 1, 0, None, approx(200)),
        ("Birch", date(2025, 3, 1), 1, 0, None, 100),
    ]


def test_late_arriving_record_splits_existing_price_period(spark, tmp_path, out):
    def ingest_and_collect_history(*rows: tuple[int, int, int | None]) -> list[tuple]:
        new_rows = [
            b.scraped(seq, url="a", scraped_at=b.at(1, day), price=price)
            for seq, day, price in rows
        ]
        history_df = COMMANDS["offer_price_history"](
            spark, b.write_tables(tmp_path, topup_listings=new_rows), out
        )
        day_columns = map(F.day, ("valid_from", "valid_to", "last_seen"))
        return collect_sorted_tuples(
            history_df, "period_no", "price", *day_columns, "sightings"
        )

    initial_history = ingest_and_collect_history(
        (1, 1, 100), (2, 5, 100), (3, 6, None), (4, 9, 100), (5, 9, 90)
    )
    assert initial_history == [(1, 100, 1, 9, 5, 2), (2, 90, 9, None, 9, 1)]
    with stopping_before("price_history/"):
        ingest_and_collect_history((6, 3, 80))
    assert ingest_and_collect_history((6, 3, 80), (1, 1, 100)) == [
        (1, 100, 1, 3, 1, 1),
        (2, 80, 3, 5, 3, 1),
        (3, 100, 5, 9, 5, 1),
        (4, 90, 9, None, 9, 1),
    ]


def test_affordable_supply(run):
    rows = listings(
        {"price": 300_000, "area_m2": 30.0},
        {"price": 400_000, "area_m2": 45.0, "rooms": 6},
        {"price": 400_001, "area_m2": 90.0},
        {"price": 100_000, "url": None},
        {"price": 100_000, "rooms": None, "city": "Birch"},
    )
    request_rows = [
        b.budget(1, 400_000),
        b.budget(1, 400_000),
        b.budget(2, 400_000, 5),
        b.budget(3, 99_999),
    ]
    assert collect_sorted_tuples(
        run("affordable_supply", listings=rows, budget_requests=request_rows)
    ) == [
        (1, "Aster", 2, 0.5, 37.5, 45),
        (1, "Birch", 0, 0, None, None),
        (2, "Aster", 1, 0.25, 45, 45),
        (2, "Birch", 0, 0, None, None),
    ]


def test_estimate_vs_city_median(run):
    request_rows = [b.request(1), b.request(2, city="Birch"), b.request(3, floor=11)]
    rows = listings({"price": 400_000}, {"price": 600_000})
    result_df = run(
        "estimate_vs_city_median",
        listings=rows,
        valuation_requests=request_rows,
        **CONSTANT_PRICE_MODEL,
    )
    assert collect_sorted_tuples(result_df) == [
        approx((1, 400_000, 8000, 10_000, -20)),
        approx((2, 400_000, 8000, 8000, 0)),
    ]


def test_best_fit_per_city(run):
    def make_area_split(threshold: float) -> list[dict]:
        return b.split(
            "area_m2", threshold, b.leaf(log1p(400_000)), b.leaf(log1p(9_000_000))
        )

    tree = b.split(
        "city_enc",
        3,
        b.split("city_enc", 2, make_area_split(18.0), make_area_split(60.0)),
        make_area_split(17.9),
    )
    catalog = {
        "Aster": ["Zoo", "Żuraw"],
        "Birch": ["Mill"],
        "Cedar": ["Mill"],
        "Dune": ["Mill"],
    }
    request_rows = [b.budget(1, 500_000), b.budget(2, 3_000_001)]
    result_df = run(
        "best_fit_per_city",
        budget_requests=request_rows,
        **b.model_tables([tree], catalog),
    )
    assert collect_sorted_tuples(
        result_df, "request_id", "rank", "city", "neighborhood", "area_m2"
    ) == [
        (1, 1, "Cedar", "Mill", 60),
        (1, 2, "Aster", "Zoo", 18),
        (1, 3, "Birch", "Mill", 18),
    ]


def test_residuals_by_price_band(run):
    rows = listings(
        {"price": 300_001}, {"price": 499_999}, {"price": 500_000}, {"city": "Cedar"}
    )
    assert collect_sorted_tuples(
        run("residuals_by_price_band", listings=rows, **CONSTANT_PRICE_MODEL)
    ) == [
        approx(
            (0, 2, 0, 99_999, 99_999 * sqrt(2), log(500_000 / 300_002) / sqrt(2), 1),
            abs=1e-6,
        ),
        (500_000, 1, approx(-100_000), approx(100_000), None, None, 1),
    ]


def test_error_by_tree_count(run):
    trees = [[b.leaf(log1p(400_000))], [b.leaf(log(500_001 / 400_001))]]
    result_df = run(
        "error_by_tree_count",
        listings=listings({}),
        **b.model_tables(trees, {"Aster": ["Mill"]}),
    )
    assert collect_sorted_tuples(result_df) == [
        approx((0, 1, 1, log(500_001 / 400_001), 100_000, 20)),
        approx((1, 2, 1, 0, 0, 0), abs=1e-6),
    ]


def test_model_drift_by_month(run):
    new_rows = make_scraped_listings(
        {},
        {"price": 200_000, "url": "u1"},
        {"city": "X"},
        {"city": "X", "scraped_at": b.at(2)},
    )
    assert collect_sorted_tuples(
        run(
            "model_drift_by_month",
            topup_listings=new_rows + new_rows[:1],
            **CONSTANT_PRICE_MODEL,
        )
    ) == [
        (date(2025, 1, 1), 3, 2, approx(150_000), approx(60), approx(0.875)),
        (date(2025, 2, 1), 1, 0, None, None, None),
    ]


def test_unseen_locations(run):
    locations = [
        ("Aster", "Mill"),
        ("Aster", "Pier"),
        ("Aster", "Pier"),
        ("Aster", None),
        ("X", "?"),
    ]
    rows = listings(
        *({"city": c, "neighborhood": n} for c, n in locations),
        {"neighborhood": "Zoo", "price": 1},
    )
    assert collect_sorted_tuples(
        run("unseen_locations", listings=rows, **CONSTANT_PRICE_MODEL)
    ) == [
        ("Aster", "Aster", "unknown_neighborhood", 1),
        ("Aster", "Pier", "not_in_catalog", 2),
        ("Aster", "Zoo", "no_listings", 0),
        ("Birch", "Pier", "no_listings", 0),
        ("X", "?", "unknown_city", 1),
    ]
