"""Tests for approximate and sampled statistics, and edge cases of exact statistics."""

import numpy as np
import pytest

from flatlens.operators import cleaning, evaluation, market, profiling
from flatlens.plans import offers, preparation, reports
from flatlens.sources.tables import read_table
from tests import builders as b
from tests.comparing import collect_sorted_tuples


def make_training_df(spark, rows):
    return cleaning.clean_for_training(b.table(spark, "listings", rows))


@pytest.mark.parametrize(
    ("prices", "skew"),
    [([1, 2, 4, 10], pytest.approx(1.469335)), ([3] * 7, 0.0), ([1, 2], None)],
)
def test_skewness_is_bias_corrected(spark, prices, skew):
    rows = [b.listing(seq, price=100_001 * price) for seq, price in enumerate(prices)]
    assert (
        profiling.price_skewness(make_training_df(spark, rows)).first().price_skew
        == skew
    )


def test_city_quartiles_interpolate_and_tied_medians_rank_by_name(spark):
    unit_prices_k = {
        "Birch": [1, 2, 4, 10],
        "Aster": [3],
        "Cedar": [5, 9],
        "Dune": [0, 41],
    }
    rows = [
        b.listing(x, city=c, price=50_000 * x)
        for c in unit_prices_k
        for x in unit_prices_k[c]
    ]
    result_df = market.city_quartiles(make_training_df(spark, rows))
    assert collect_sorted_tuples(
        result_df, "rank", "city", "n", "q25", "median", "q75", "iqr"
    ) == [
        (1, "Cedar", 2, 6000, 7000, 8000, 2000),
        (2, "Aster", 1, 3000, 3000, 3000, 0),
        (3, "Birch", 4, 1750, 3000, 5500, 3750),
    ]


def test_unit_price_by_rooms_skips_null_rooms_and_interpolates_median(spark):
    unit_prices_k = {None: [30, 31], 1: [7], 2: [1, 2, 5, 10], 6: [4, 4, 9]}
    rows = [
        b.listing(x, rooms=n, price=50_000 * x)
        for n in unit_prices_k
        for x in unit_prices_k[n]
    ]
    result_df = market.unit_price_by_rooms(make_training_df(spark, rows))
    assert collect_sorted_tuples(result_df, "rooms", "n", "median_ppm2") == [
        (1, 1, 7000),
        (2, 4, 3500),
        (6, 3, 4000),
    ]


def test_correlation_is_null_for_constant_and_all_null_columns(spark):
    rows = [
        b.listing(n, area_m2=20.1 + n, rooms=n, floor=None, price=333_333)
        for n in range(30)
    ]
    result_df = profiling.compute_correlations(
        make_training_df(spark, rows), reports.CORRELATED
    )
    by_pair = {(col_a, col_b): (n, r) for col_a, col_b, n, r in result_df.collect()}
    assert by_pair["area_m2", "rooms"] == (30, pytest.approx(1))
    assert by_pair["area_m2", "log_price"] == (30, None)
    assert by_pair["area_m2", "floor"] == (0, None)


def test_null_percentages_round_half_to_even(spark):
    df = spark.range(2000).selectExpr(
        *(f"if(id < {n}, null, 1) as c{n}" for n in (1, 3, 23))
    )
    actual = collect_sorted_tuples(profiling.null_profile(df), "n_missing", "null_pct")
    assert actual == [(1, 0.0), (3, 0.2), (23, 1.2)]


def test_neighborhood_medians_require_five_listings_and_non_null_name(spark):
    names = ["four"] * 4 + ["five"] * 5 + [None] * 6
    clean_df = make_training_df(
        spark, [b.listing(n, neighborhood=name) for n, name in enumerate(names)]
    )
    assert collect_sorted_tuples(market.neighborhood_medians(clean_df)) == [
        ("Aster", "five", 5, 10_000.0)
    ]
    assert (
        collect_sorted_tuples(
            market.neighborhood_medians(clean_df, cities=["Elsewhere"])
        )
        == []
    )


def test_regression_metrics(spark):
    rows = [(100, 110.0), (200, 190.0), (400, 360.0)]
    scored_df = spark.createDataFrame(rows, ["price", "predicted"])
    metrics = evaluation.regression_metrics(scored_df).first()
    assert tuple(metrics) == pytest.approx((3, 20, 0.961429, 8.33333), rel=1e-6)
    assert evaluation.regression_metrics(scored_df.limit(1)).first().r2 is None


def test_overall_error_includes_omitted_cities(spark):
    rows = [("nine", 100, 200.0)] * 9 + [("ten", 100, 110.9)] * 10
    result_df = evaluation.error_by_city(
        spark.createDataFrame(rows, ["city", "price", "predicted"])
    )
    assert collect_sorted_tuples(result_df) == [
        (False, "ten", 10, 10, 1),
        (True, "Overall", 19, 53, None),
    ]


def test_approx_quartiles_are_within_one_percent_rank_error(spark, medium):
    clean_pdf = preparation.clean_for_serving(spark, medium).toPandas()
    groups = {("city", city, ""): rows for city, rows in clean_pdf.groupby("city")}
    groups |= {
        ("neighborhood", *key): rows
        for key, rows in clean_pdf.groupby(list(market.LOCATION))
    }
    actual = reports.approx_location_quartiles(spark, medium).collect()
    assert sorted(row[:3] for row in actual) == sorted(groups)
    for row in actual:
        values = np.sort(groups[row[:3]].price_per_m2)
        assert row.n == len(values)
        for name, p in market.QUARTILES.items():
            rank_bounds = [
                np.floor((p - 0.01) * row.n),
                np.ceil((p + 0.01) * row.n + 1),
            ]
            lower, upper = values[np.clip(rank_bounds, 1, row.n).astype(int) - 1]
            assert lower <= row[name] <= upper


def test_approx_distinct_offer_counts_are_within_five_percent(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    listings_pdf = (
        read_table(spark, input_dir, "topup_listings")
        .dropna(subset="url")
        .toArrow()
        .to_pandas()
    )
    listings_pdf["period"] = listings_pdf.scraped_at.dt.strftime("%Y-%m")
    rolled_up_columns = {
        "city_month": [],
        "city": ["period"],
        "month": ["city"],
        "total": ["city", "period"],
    }
    expected = {}
    for scope, columns in rolled_up_columns.items():
        groups = listings_pdf.assign(**dict.fromkeys(columns, "all")).groupby(
            ["city", "period"]
        )
        expected |= {(scope, *key): urls for key, urls in groups.url}
    actual = offers.approx_distinct_offers(spark, input_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        assert row.n_rows == len(expected[row[:3]])
        assert row.offers == pytest.approx(expected[row[:3]].nunique(), rel=0.05, abs=3)


def test_price_area_sample_is_uniform_weighted_and_deterministic(spark, medium):
    clean_df = preparation.clean_for_training(spark, medium)
    sample_df = reports.price_area_sample(spark, medium)
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        market.price_area_sample(clean_df.repartition(5))
    )
    samples = dict(list(sample_df.toPandas().sort_values("ingest_seq").groupby("city")))
    for city, points in (
        market.price_area_points(clean_df, "city").toPandas().groupby("city")
    ):
        assert list(samples[city].sample_no) == list(
            range(1, min(len(points), 500) + 1)
        )
        assert samples[city].weight.sum() == pytest.approx(len(points))
        assert len(samples[city].merge(points)) == samples[city].ingest_seq.nunique()
        for column in ("price_k", "area_m2", "ingest_seq"):
            for value in points[column].quantile(np.linspace(0, 1, 21)):
                expected_fraction = (points[column] < value).mean()
                assert (samples[city][column] < value).mean() == pytest.approx(
                    expected_fraction, abs=0.13
                )
