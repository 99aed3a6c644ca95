"""Nearest-neighbor search for listings comparable to a requested flat."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    median,
    rint,
    try_divide,
    zeroifnull,
)

from flatlens.operators.cleaning import RULES
from flatlens.operators.joins import join_lookup
from flatlens.operators.nearest import TileIndex, find_nearest_listings
from flatlens.operators.ranking import first_k_per_group
from flatlens.operators.staging import StagedTable, checkpointed, stage
from flatlens.operators.tiles import EXTENTS, SearchConfig

# Weight of each column's relative difference in the distance.
WEIGHTS = {"area_m2": 0.5, "rooms": 0.3, "price": 0.2}

_MATCH_COLUMNS = ["request_id", "rank", "ingest_seq", "distance"]
_DISPLAY_COLUMNS = [
    "neighborhood",
    "area_m2",
    "rooms",
    "floor",
    "price",
    "price_per_m2",
    "url",
]
_SEARCH_KEYS = ["city", "wanted_area_m2", "wanted_rooms", "wanted_price"]

# Scored requests and clean listings, optionally staged or indexed in advance.
Estimates = DataFrame | StagedTable
Listings = DataFrame | TileIndex


def comparable_listings(
    estimates: Estimates, serving: Listings, k: int = 6
) -> DataFrame:
    """Return each scored request's ``k`` nearest listings in its city by area, rooms and price.

    Differences are relative to the request and its estimate, even if the estimate is negative. A
    listing with no room count has a null distance and ranks last. If the estimate is 0, all
    distances are null.
    """
    return (
        nearest_flats(estimates, serving, ["ingest_seq", *_DISPLAY_COLUMNS], k)
        .withColumn("distance", _distance())
        .fillna({"rooms": 0, "floor": 0})
        .withColumn("price_per_m2", rint("price_per_m2").cast("long"))
        .select(*_MATCH_COLUMNS, *_DISPLAY_COLUMNS)
    )


def nearest_flats(
    estimates: Estimates, serving: Listings, listing_columns: Sequence[str], k: int = 6
) -> DataFrame:
    """Return the ``comparable_listings`` matches with rank, city and raw ``listing_columns``."""
    return _find_comparables(
        _checkpoint_query_flats(estimates), serving, k, listing_columns
    )


def comparable_based_estimates(
    estimates: Estimates, serving: Listings, k: int = 6
) -> DataFrame:
    """Price each request at its comparables' median unit price and compare with the model estimate.

    ``gap_pct`` is positive when the model estimate is higher. The median, comparable estimate and
    gap are null for requests without comparables.
    """
    queries = _checkpoint_query_flats(estimates)
    matches = find_nearest_listings(
        queries.select(_SEARCH_KEYS).distinct(),
        serving,
        similar_flats_search(k),
        ["price_per_m2"],
    )
    medians = matches.groupBy(_SEARCH_KEYS).agg(
        count("*").cast("int").alias("n"), median("price_per_m2").alias("median_ppm2")
    )
    comparable_estimate = col("median_ppm2") * col("wanted_area_m2")
    model_estimate = col("wanted_price")
    return join_lookup(queries, medians, _SEARCH_KEYS, "request_id", "left").select(
        "request_id",
        zeroifnull("n").alias("n_comparables"),
        "median_ppm2",
        comparable_estimate.alias("comparable_estimate"),
        model_estimate.alias("model_estimate"),
        (100 * (model_estimate - comparable_estimate) / comparable_estimate).alias(
            "gap_pct"
        ),
    )


def approx_comparable_listings(
    estimates: DataFrame, serving: DataFrame, tolerance: float, k: int = 6
) -> DataFrame:
    """Find approximate comparables, within ``tolerance`` of the exact distance at each rank.

    Only the first ``k`` listings in each cell of a fixed grid are searched, which bounds the index
    size as the table grows. The grid is fine enough for any request whose area and estimate meet
    the cleaning rules' minimums. Other requests fall back to searching all listings.
    """
    min_values = {"area_m2": RULES.area_m2[0], "price": RULES.price[0]}
    cell = array(
        *(
            floor(col(name) / (tolerance / 2 * x / WEIGHTS[name]))
            for name, x in min_values.items()
        )
    )
    listing_columns = ["ingest_seq", *EXTENTS]
    listings = serving.select("city", *listing_columns)
    binned = listings.withColumn("cell", cell)
    first_k_per_cell = first_k_per_group(
        binned, ["city", "rooms", "cell"], ["ingest_seq"], k
    )
    downsampled = checkpointed(first_k_per_cell.select(listings.columns))
    meets_minimums = (col("wanted_area_m2") >= min_values["area_m2"]) & (
        col("wanted_price") >= min_values["price"]
    )
    queries = stage(_select_query_flats(estimates), others=count_if(~meets_minimums))
    matches = _find_comparables(
        queries.rows.filter(meets_minimums), downsampled, k, listing_columns
    )
    if queries.metrics["others"]:
        matches = matches.unionByName(
            _find_comparables(
                queries.rows.filter(~meets_minimums), listings, k, listing_columns
            )
        )
    return matches.withColumn("distance", _distance()).select(_MATCH_COLUMNS)


def similar_flats_search(k: int) -> SearchConfig:
    """Configure a search that ranks listings by distance. Distances equal to nine decimals tie."""
    weights = [WEIGHTS[name] for name in EXTENTS]

    def term_lower_bound(
        weight: float, value: np.ndarray, lo: np.ndarray, hi: np.ndarray
    ) -> np.ndarray:
        gap = np.maximum(lo - value, value - hi).clip(0)
        return (
            weight
            * (np.where(value < 0, hi - value, gap) if (value < 0).any() else gap)
            / value
        )

    def rounded_distance(
        query: np.ndarray, lo: np.ndarray, hi: np.ndarray
    ) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            rooms, area, price = map(term_lower_bound, weights, query, lo, hi)
        # A listing with a NaN distance still qualifies, but ranks last.
        return np.fmin(
            np.floor((area + rooms + price) * 1e9 + 0.5), np.finfo(float).max
        )

    return SearchConfig(
        k, tuple(f"wanted_{name}" for name in EXTENTS), rounded_distance, True
    )


def _select_query_flats(estimates: DataFrame) -> DataFrame:
    return estimates.select(
        "request_id",
        "city",
        col("area_m2").alias("wanted_area_m2"),
        col("rooms").cast("long").alias("wanted_rooms"),
        col("estimate").alias("wanted_price"),
    )


def _checkpoint_query_flats(estimates: Estimates) -> DataFrame:
    if isinstance(estimates, StagedTable):
        return _select_query_flats(estimates.rows)
    return checkpointed(_select_query_flats(estimates))


def _find_comparables(
    queries: DataFrame, listings: Listings, k: int, listing_columns: Sequence[str]
) -> DataFrame:
    """Search once per distinct query, then join the matches back to the requests."""
    nearest = find_nearest_listings(
        queries.select(_SEARCH_KEYS).distinct(),
        listings,
        similar_flats_search(k),
        listing_columns,
    )
    return join_lookup(queries, nearest, _SEARCH_KEYS, "request_id")


def _distance() -> Column:
    area, rooms, price = (
        try_divide(weight * F.abs(col(name) - col(f"wanted_{name}")), f"wanted_{name}")
        for name, weight in WEIGHTS.items()
    )
    return area + rooms + price
