"""Budget search: the largest affordable flat per location and the closest matching listing.

Results depend only on the budget and room count, and most requests share the same values. They are
therefore computed once per distinct query and joined back by ``join_results_to_requests``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    lit,
    rint,
    struct,
    when,
)

from flatlens.functions.once import expand_struct_once
from flatlens.operators.joins import join_lookup
from flatlens.operators.leaf_index import LeafIndex
from flatlens.operators.nearest import TileIndex, find_nearest_listings
from flatlens.operators.ranking import first_row_per_group, add_row_number
from flatlens.operators.scoring import Forest, PriceModel, feature_columns
from flatlens.operators.staging import StagedTable, spread, stage
from flatlens.operators.tiles import SearchConfig
from flatlens.operators.valuation import (
    FORM_LIMITS,
    DEFAULT_SELLER_FEATURES,
    deduplicate_requests,
)

BUDGET_LIMITS = {"budget": (100_000, 3_000_000), "rooms": FORM_LIMITS["rooms"]}
SEARCH_FLOOR = 2
BISECTION_STEPS = 20
MIN_AREA = 18

BUDGET_QUERY_KEYS = ["budget", "wanted_rooms"]
FIT_COLUMNS = ["neighborhood", "area_m2", "est_price", "ppm2", "budget_used_pct"]


def validate_budgets(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``status``: ``missing_field``, ``out_of_range`` or ``ok``."""
    out_of_range = [
        ~col(name).between(*limits) for name, limits in BUDGET_LIMITS.items()
    ]
    status = coalesce(
        *(when(col(name).isNull(), "missing_field") for name in BUDGET_LIMITS),
        *(when(condition, "out_of_range") for condition in out_of_range),
        lit("ok"),
    )
    return deduplicate_requests(requests).withColumn("status", status)


def distinct_budget_queries(valid_requests: DataFrame) -> DataFrame:
    """Return the distinct (budget, room count) pairs in the valid requests."""
    return valid_requests.select("budget", "rooms").toDF(*BUDGET_QUERY_KEYS).distinct()


def join_results_to_requests(
    valid_requests: DataFrame, results: DataFrame
) -> DataFrame:
    """Join per-query results back to the requests on budget and room count."""
    request_keys = valid_requests.select("request_id", "budget", "rooms").toDF(
        "request_id", *BUDGET_QUERY_KEYS
    )
    return join_lookup(
        spread(request_keys), results, BUDGET_QUERY_KEYS, "request_id"
    ).drop(*BUDGET_QUERY_KEYS)


def max_affordable_area(queries: DataFrame, model: PriceModel) -> DataFrame:
    """Find an affordable area per query and catalog location by bisection, then rescore it.

    The model is not monotonic in area, so this is not a true maximum, and the rounded area may
    cost more than the budget. Areas below ``MIN_AREA`` are dropped.
    """
    per_city = queries.withColumn(
        "city_enc", explode(model.one_place_per_city()["city_enc"])
    )
    area, price = col("area_m2"), col("estimate")
    # Sort so that adjacent rows hit the same model cells, which are scored only once.
    sorted_queries = spread(per_city).sortWithinPartitions(
        "city_enc", "wanted_rooms", "budget"
    )
    return (
        join_lookup(sorted_queries, model.places, ["city_enc"], "budget")
        .select("*", expand_struct_once(_bisect_area(model.forest)))
        .filter(area >= MIN_AREA)
        .select(
            *BUDGET_QUERY_KEYS,
            "city",
            "neighborhood",
            area,
            price.cast("long").alias("est_price"),
            (price / area).cast("long").alias("ppm2"),
            (rint(1000 * price / col("budget")) / 10).alias("budget_used_pct"),
        )
    )


def best_fit_per_city(fits: DataFrame) -> DataFrame:
    """Keep the largest-area fit per query and city, and ``rank`` the cities by that area."""
    best_fits = first_row_per_group(
        fits, [*BUDGET_QUERY_KEYS, "city"], [desc("area_m2"), "neighborhood"]
    )
    ranked = add_row_number(best_fits, BUDGET_QUERY_KEYS, [desc("area_m2"), "city"])
    return ranked.select(*BUDGET_QUERY_KEYS, "city", "rank", *FIT_COLUMNS)


def top_affordable_cities(best_fits: DataFrame, k: int = 8) -> DataFrame:
    """Keep the top ``k`` ``best_fit_per_city`` rows per query. Rank 1 is the headline result."""
    return best_fits.filter(col("rank") <= k)


def recommend_cities(
    valid_requests: DataFrame, model: PriceModel, k: int = 8
) -> DataFrame:
    """Return each distinct query's best fits in the top ``k`` cities by affordable area."""
    fits = max_affordable_area(distinct_budget_queries(valid_requests), model)
    return top_affordable_cities(best_fit_per_city(fits), k)


def closest_affordable_listing(
    fits: DataFrame | StagedTable,
    clean_listings: DataFrame | TileIndex,
    listing_columns: Sequence[str] = ("ingest_seq", "url", "area_m2", "rooms", "price"),
) -> DataFrame:
    """Add ``listing``: the listing in the same city closest in area to the fit, or null.

    Only listings with a URL, a price within the budget and at least the requested rooms qualify.
    """
    fits = (fits if isinstance(fits, StagedTable) else stage(fits)).rows
    queries = fits.select(
        *BUDGET_QUERY_KEYS, "city", col("area_m2").alias("fit_area")
    ).distinct()
    matches = find_nearest_listings(
        queries, clean_listings, affordable_flats_search(), listing_columns
    )
    closest = matches.select(
        *BUDGET_QUERY_KEYS,
        "city",
        col("fit_area").alias("area_m2"),
        struct(*listing_columns).alias("listing"),
    )
    return fits.join(closest, [*BUDGET_QUERY_KEYS, "city", "area_m2"], "left")


def affordable_flats_search() -> SearchConfig:
    """Configure a search that ranks affordable listings with enough rooms by area difference."""

    def area_distance(query: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        rooms, area, budget = query
        (_, min_area, min_price), (max_rooms, max_area, _) = lo, hi
        distance = np.maximum(min_area - area, area - max_area).clip(0)
        return np.where((max_rooms >= rooms) & (min_price <= budget), distance, np.inf)

    query_columns = ("wanted_rooms", "fit_area", "budget")
    return SearchConfig(
        1, query_columns, area_distance, weighs_price=False, linked_only=True
    )


def budget_search(
    valid_requests: DataFrame,
    recommendations: DataFrame | StagedTable,
    clean_listings: DataFrame | TileIndex,
) -> DataFrame:
    """Join each request to its ``recommend_cities`` results, adding the closest listing's URL."""
    with_listings = closest_affordable_listing(recommendations, clean_listings, ["url"])
    results = with_listings.select(
        *BUDGET_QUERY_KEYS, "rank", "city", *FIT_COLUMNS, "listing.url"
    )
    return join_results_to_requests(valid_requests, results)


def _bisect_area(forest: Forest) -> Column:
    """Run the full bisection in one UDF call per batch, returning ``area_m2`` and ``estimate``."""
    forest_broadcast, (min_area, max_area), n_steps = (
        forest.shared,
        FORM_LIMITS["area_m2"],
        BISECTION_STEPS,
    )

    @arrow_udf("area_m2 double, estimate double")
    def bisect_area(*columns: pa.Array) -> pa.Array:
        index = LeafIndex(*forest_broadcast.value)
        budget, *features = map(np.asarray, columns)
        cell_at = index.cells_along_first_feature(features)
        lower_area = np.full(len(budget), float(min_area))
        span = float(max_area - min_area)
        lower_cell = upper_cell = np.full(len(budget), -1)
        for _ in range(n_steps):
            span /= 2
            mid_cell = cell_at(lower_area + span)
            # A midpoint in the same cell as either bound has that bound's price, so skip scoring.
            is_affordable = mid_cell == lower_cell
            needs_scoring = ~is_affordable & (mid_cell != upper_cell)
            is_affordable[needs_scoring] = (
                np.expm1(index.outputs(mid_cell[needs_scoring]))
                <= budget[needs_scoring]
            )
            lower_cell, upper_cell = np.where(
                is_affordable, (mid_cell, upper_cell), (lower_cell, mid_cell)
            )
            lower_area += span * is_affordable
        area = np.rint(lower_area * 10) / 10
        price = np.expm1(index.outputs(cell_at(area)))
        return pa.StructArray.from_arrays([area, price], ["area_m2", "estimate"])

    rooms = col("wanted_rooms")
    features = feature_columns(
        area_m2=0, rooms=rooms, floor=SEARCH_FLOOR, **DEFAULT_SELLER_FEATURES
    )
    return bisect_area("budget", *features)
