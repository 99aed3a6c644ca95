"""Batch processing of valuation and budget requests with the stored model.

The model is loaded from the input tables, or from the bundle at ``bundle_dir``. Queries that search
listings either build an index on demand or load the one that ``prepare_listings`` wrote to
``prepared_dir``. A prepared index is rejected as stale if the listing table has changed since.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlens.functions.numbers import format_amount
from flatlens.operators import budgets, comparables, evaluation, supply, valuation
from flatlens.operators.joins import broadcast_if_small
from flatlens.operators.market import city_median_unit_price, coarse_unit_prices
from flatlens.operators.nearest import (
    TileIndex,
    filter_to_requested_cities,
    build_tile_index,
)
from flatlens.operators.staging import (
    StagedTable,
    checkpointed,
    run_concurrently,
    stage,
)
from flatlens.plans.preparation import clean_for_serving
from flatlens.sources.bundle import read_model
from flatlens.sources.output import Output
from flatlens.sources.prepared import PreparedListings
from flatlens.sources.tables import read_table, table_path

APPROXIMATE_DISTANCE_TOLERANCE = 0.01

_ESTIMATE = ["request_id", "estimate", "estimate_ppm2"]
_DISPLAYED = {
    "estimate_text": "estimate",
    "ppm2_text": "estimate_ppm2",
    "median_text": "city_median",
}


def valuation_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Write the full valuation report and return the estimates compared with their city medians.

    Also writes tables of benchmarks, comparable listings, price distributions, sensitivities and
    invalid requests.
    """
    model = read_model(spark, input_dir, bundle_dir)
    listings = clean_for_serving(spark, input_dir)
    requests_with_status = _read_requests_with_status(spark, input_dir, model.labels)
    estimates, (medians, price_buckets), index, _ = run_concurrently(
        spark,
        lambda: stage(
            valuation.estimate_price(requests_with_status, model.forest)
        ).rows,
        lambda: _compute_medians_and_buckets(listings),
        lambda: _load_index_for_requested_cities(spark, input_dir, prepared_dir),
        lambda: model.places,
    )
    valid_requests = valuation.filter_valid(estimates)
    formatted_estimates = (
        valuation.estimate_vs_city_median(valid_requests, medians)
        .select(*_ESTIMATE, "city_median", "delta_pct")
        .withColumns(
            {
                text_col: format_amount(col(amount_col))
                for text_col, amount_col in _DISPLAYED.items()
            }
        )
    )
    reports = Output(spark, output_dir).write_all(
        estimates=lambda: formatted_estimates,
        invalid_requests=lambda: valuation.filter_invalid(estimates).select(
            requests_with_status.columns
        ),
        cross_city_benchmark=lambda: valuation.cross_city_benchmark(
            valid_requests, model
        ),
        neighborhood_benchmark=lambda: valuation.neighborhood_benchmark(
            valid_requests, model
        ),
        comparable_listings=lambda: comparables.comparable_listings(
            valid_requests, index
        ),
        neighborhood_vs_city_histogram=lambda: valuation.neighborhood_vs_city_histogram(
            valid_requests, listings, medians, price_buckets
        ),
        price_sensitivity=lambda: valuation.price_sensitivity(
            valid_requests, model.forest
        ),
    )
    return reports["estimates"]


def budget_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Find each budget's top eight cities by affordable area, each with a matching listing.

    Invalid requests, and valid ones with no affordable flat, are written to separate tables.
    """
    model = read_model(spark, input_dir, bundle_dir)
    requests = read_table(spark, input_dir, "budget_requests")

    def validate_and_recommend() -> tuple[DataFrame, StagedTable]:
        requests_with_status, *_ = run_concurrently(
            spark,
            lambda: checkpointed(budgets.validate_budgets(requests)),
            lambda: model.forest,
            lambda: model.places,
        )
        return requests_with_status, stage(
            budgets.recommend_cities(
                valuation.filter_valid(requests_with_status), model
            )
        )

    (requests_with_status, recommendations), index = run_concurrently(
        spark,
        validate_and_recommend,
        lambda: _load_index(spark, input_dir, prepared_dir),
    )
    valid_requests = valuation.filter_valid(requests_with_status)
    output = Output(spark, output_dir)
    results = output.write(
        "budget_search", budgets.budget_search(valid_requests, recommendations, index)
    )
    top_results = results.filter(col("rank") == 1)
    output.write_all(
        invalid_budget_requests=lambda: valuation.filter_invalid(requests_with_status),
        budgets_without_fit=lambda: valid_requests.join(
            top_results, "request_id", "left_anti"
        ),
    )
    return results


def validate_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Validate valuation requests against the input form's limits and the model's vocabularies."""
    model = read_model(spark, input_dir, bundle_dir, without=["trees"])
    requests_with_status = _read_requests_with_status(spark, input_dir, model.labels)
    with_catalog_flag = valuation.mark_in_catalog(requests_with_status, model.catalog)
    output = Output(spark, output_dir)
    results = output.write("checked_requests", with_catalog_flag)
    output.write(
        "invalid_requests",
        valuation.filter_invalid(results).select(requests_with_status.columns),
    )
    return results.select(
        "request_id", "status", "city_enc", "neighborhood_enc", "in_catalog"
    )


def estimate_price(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Estimate the price of each requested flat. Invalid requests get null estimates."""
    return _estimate_request_prices(spark, input_dir, bundle_dir).select(_ESTIMATE)


def estimate_vs_city_median(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compare each valid request's estimated unit price with its city's median."""
    medians = broadcast_if_small(
        city_median_unit_price(clean_for_serving(spark, input_dir))
    )
    valid_requests = valuation.filter_valid(
        _estimate_request_prices(spark, input_dir, bundle_dir)
    )
    comparison = valuation.estimate_vs_city_median(valid_requests, medians)
    return comparison.select(*_ESTIMATE, "city_median", "delta_pct")


def estimate_ranges(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Return each estimate with an 80% prediction interval calibrated on its city's asking prices.

    The interval is derived from the model's errors on the listings, so it is too narrow if the
    model was trained on those same listings.
    """
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    scored = evaluation.score_listings(clean_for_serving(spark, input_dir), model)
    valid_requests = _read_valid_requests(spark, input_dir, model.labels)
    estimates = valuation.estimate_price(valid_requests, model.forest)
    ranges = valuation.with_estimate_range(
        estimates, broadcast_if_small(evaluation.error_factors(scored))
    )
    return ranges.select("request_id", "estimate", "low", "high")


def cross_city_benchmark(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Estimate each requested flat's price in every city for comparison."""
    model = read_model(spark, input_dir, bundle_dir)
    return valuation.cross_city_benchmark(
        _read_valid_requests(spark, input_dir, model.labels), model
    )


def neighborhood_benchmark(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Estimate each requested flat's price in every neighborhood of its city."""
    model = read_model(spark, input_dir, bundle_dir)
    return valuation.neighborhood_benchmark(
        _read_valid_requests(spark, input_dir, model.labels), model
    )


def price_sensitivity(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute each estimate's sensitivity to changes in area, room count and floor."""
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    valid_requests = _read_valid_requests(spark, input_dir, model.labels)
    return valuation.price_sensitivity(valid_requests, model.forest)


def comparable_listings(
    spark: SparkSession,
    input_dir: str,
    bundle_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Find the six listings in each request's city that are nearest in area, rooms and price."""
    valid_requests, index = _load_estimates_and_index(
        spark, input_dir, bundle_dir, prepared_dir
    )
    return comparables.comparable_listings(valid_requests, index)


def comparable_based_estimate(
    spark: SparkSession,
    input_dir: str,
    bundle_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Estimate each request's price from its comparables' unit prices to cross-check the model."""
    valid_requests, index = _load_estimates_and_index(
        spark, input_dir, bundle_dir, prepared_dir
    )
    return comparables.comparable_based_estimates(valid_requests, index)


def approx_comparable_listings(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Find six approximate nearest neighbors per request, capping candidate listings per city."""
    valid_requests = valuation.filter_valid(
        _estimate_request_prices(spark, input_dir, bundle_dir)
    )
    listings = clean_for_serving(spark, input_dir)
    return comparables.approx_comparable_listings(
        valid_requests, listings, APPROXIMATE_DISTANCE_TOLERANCE
    )


def neighborhood_vs_city_histogram(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Build unit-price histograms for each request's city and neighborhood."""
    model = read_model(spark, input_dir, bundle_dir, without=["trees", "catalog"])
    valid_requests = _read_valid_requests(spark, input_dir, model.labels)
    listings = clean_for_serving(spark, input_dir)
    return valuation.neighborhood_vs_city_histogram(
        valid_requests, listings, *_compute_medians_and_buckets(listings)
    )


def max_affordable_area(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Find the maximum affordable area for each budget in every catalog location."""
    valid_requests, affordable_areas = _load_budgets_and_affordable_areas(
        spark, input_dir, bundle_dir
    )
    return budgets.join_results_to_requests(valid_requests, affordable_areas)


def best_fit_per_city(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Find the neighborhood with the largest affordable area for each budget and city."""
    valid_requests, affordable_areas = _load_budgets_and_affordable_areas(
        spark, input_dir, bundle_dir
    )
    return budgets.join_results_to_requests(
        valid_requests, budgets.best_fit_per_city(affordable_areas)
    )


def closest_affordable_listing(
    spark: SparkSession,
    input_dir: str,
    bundle_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Match each budget's best fit per city with the affordable listing nearest in area."""
    valid_requests, affordable_areas = _load_budgets_and_affordable_areas(
        spark, input_dir, bundle_dir
    )
    best_fits, index = run_concurrently(
        spark,
        lambda: stage(
            budgets.best_fit_per_city(affordable_areas).select(
                *budgets.BUDGET_QUERY_KEYS, "city", "area_m2"
            )
        ),
        lambda: _load_index(spark, input_dir, prepared_dir),
    )
    matches = budgets.closest_affordable_listing(best_fits, index)
    return budgets.join_results_to_requests(valid_requests, matches).select(
        "request_id", "city", col("area_m2").alias("fit_area"), "listing.*"
    )


def affordable_supply(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the count and area of affordable listings for each budget and city."""
    requests = read_table(spark, input_dir, "budget_requests")
    valid_requests = valuation.filter_valid(budgets.validate_budgets(requests))
    budget_queries = budgets.distinct_budget_queries(valid_requests)
    listings = clean_for_serving(spark, input_dir)
    return budgets.join_results_to_requests(
        valid_requests, supply.affordable_supply(budget_queries, listings)
    )


def _load_index(
    spark: SparkSession, input_dir: str, prepared_dir: str | None
) -> TileIndex:
    if prepared_dir:
        prepared = PreparedListings(Output(spark, prepared_dir))
        return prepared.load(table_path(spark, input_dir, "listings"))
    return build_tile_index(clean_for_serving(spark, input_dir))


def _load_index_for_requested_cities(
    spark: SparkSession, input_dir: str, prepared_dir: str | None
) -> TileIndex:
    if prepared_dir:
        return _load_index(spark, input_dir, prepared_dir)
    cities = read_table(spark, input_dir, "valuation_requests").select("city")
    return build_tile_index(
        filter_to_requested_cities(clean_for_serving(spark, input_dir), cities)
    )


def _load_estimates_and_index(
    spark: SparkSession,
    input_dir: str,
    bundle_dir: str | None,
    prepared_dir: str | None,
) -> tuple[StagedTable, TileIndex]:
    return run_concurrently(
        spark,
        lambda: stage(
            valuation.filter_valid(
                _estimate_request_prices(spark, input_dir, bundle_dir)
            )
        ),
        lambda: _load_index_for_requested_cities(spark, input_dir, prepared_dir),
    )


def _compute_medians_and_buckets(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    price_buckets = coarse_unit_prices(listings)
    return (
        broadcast_if_small(city_median_unit_price(listings, price_buckets)),
        price_buckets,
    )


def _read_requests_with_status(
    spark: SparkSession, input_dir: str, labels: DataFrame
) -> DataFrame:
    return valuation.validate_requests(
        read_table(spark, input_dir, "valuation_requests"), labels
    )


def _read_valid_requests(
    spark: SparkSession, input_dir: str, labels: DataFrame
) -> DataFrame:
    return valuation.filter_valid(_read_requests_with_status(spark, input_dir, labels))


def _estimate_request_prices(
    spark: SparkSession, input_dir: str, bundle_dir: str | None
) -> DataFrame:
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    return valuation.estimate_price(
        _read_requests_with_status(spark, input_dir, model.labels), model.forest
    )


def _load_budgets_and_affordable_areas(
    spark: SparkSession, input_dir: str, bundle_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, input_dir, "budget_requests")
    valid_requests = valuation.filter_valid(budgets.validate_budgets(requests))
    budget_queries = budgets.distinct_budget_queries(valid_requests)
    return valid_requests, budgets.max_affordable_area(
        budget_queries, read_model(spark, input_dir, bundle_dir)
    )
