"""Price estimates and market benchmarks for valuation requests.

A request's alternatives are priced and ranked in an array column before being exploded. This
avoids shuffling the many result rows and prevents skew from popular cities or flats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    isnan,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from flatlens.operators.features import LABEL_KINDS, encode_labels, flatten_catalog
from flatlens.operators.histogram import histograms
from flatlens.operators.joins import join_lookup, broadcast_if_small, salted_join
from flatlens.operators.ranking import add_row_number
from flatlens.operators.scoring import Forest, PriceModel
from flatlens.operators.staging import spread

# The request form's valid ranges and default values.
FORM_LIMITS = {"area_m2": (15, 200), "rooms": (1, 5), "floor": (0, 10)}
DEFAULT_FLAT = {"area_m2": 55, "rooms": 2, "floor": 2}
# The form has no seller type field. Default to an agency, the most common type.
DEFAULT_SELLER_FEATURES = {"is_private_owner": 0}

AREA_SCALE_FACTORS = (0.8, 1.2)
HISTOGRAM_BINS = {"city": 35, "neighborhood": 20}
MIN_NEIGHBORHOOD_LISTINGS = 10


def estimate(forest: Forest, **overrides: Column | float) -> Column:
    """Return the predicted price of a requested flat, with optional feature overrides."""
    return forest.price(**DEFAULT_SELLER_FEATURES, **overrides)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, since a request may be delivered more than once."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate requests and add location codes and a ``status``, which is ``ok`` if valid."""
    null_checks = [
        col(name).isNull() for name in ("city", "neighborhood", *FORM_LIMITS)
    ]
    range_checks = [~col(name).between(*limits) for name, limits in FORM_LIMITS.items()]
    status = coalesce(
        *(
            when(condition, "missing_field")
            for condition in (*null_checks, isnan("area_m2"))
        ),
        *(when(condition, "out_of_range") for condition in range_checks),
        when(col("city_enc").isNull(), "unknown_city"),
        when(col("neighborhood_enc").isNull(), "unknown_neighborhood"),
        lit("ok"),
    )
    return encode_labels(deduplicate_requests(requests), labels).withColumn(
        "status", status
    )


def filter_valid(requests: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return requests.filter(col("status") == "ok")


def filter_invalid(requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return requests.filter(col("status") != "ok")


def mark_in_catalog(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``in_catalog``: whether the catalog lists the neighborhood under the request's city."""
    joined = requests.join(flatten_catalog(catalog), ["city", "neighborhood"], "left")
    return joined.withColumn("in_catalog", col("list_pos").isNotNull()).drop("list_pos")


def estimate_price(requests: DataFrame, forest: Forest) -> DataFrame:
    """Add ``estimate`` and ``estimate_ppm2`` to validated requests; both are null if invalid."""
    priced = requests.withColumn(
        "estimate", when(col("status") == "ok", estimate(forest))
    )
    return priced.withColumn("estimate_ppm2", try_divide("estimate", "area_m2"))


def estimate_vs_city_median(estimates: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``city_median`` and the estimated unit price's percentage difference from it.

    A city without listings uses the estimate as its median, so the difference is zero.
    """
    unit_price = col("estimate_ppm2")
    median = col("city_median")
    return (
        estimates.join(medians, "city", "left")
        .withColumn("city_median", coalesce(median, unit_price))
        .withColumn("delta_pct", try_divide(100 * (unit_price - median), median))
    )


def with_estimate_range(estimates: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``low`` and ``high``: the estimate times its city's error factors (null if missing)."""
    bounds = {bound: col("estimate") * col(bound) for bound in ("low", "high")}
    return estimates.join(factors, "city", "left").withColumns(bounds)


def cross_city_benchmark(valid_requests: DataFrame, model: PriceModel) -> DataFrame:
    """Price each flat in every city's first catalog neighborhood, ranked cheapest first."""
    flats = spread(valid_requests).withColumn("places", model.one_place_per_city())
    return _rank_locations(flats, model.forest, "city", "neighborhood")


def neighborhood_benchmark(valid_requests: DataFrame, model: PriceModel) -> DataFrame:
    """Price each flat in every catalog neighborhood of its city, ranked cheapest first.

    A city missing from the catalog uses its own name as its only neighborhood, if that name has a
    label code. A catalog too large to broadcast uses a salted join instead of per-city arrays.
    """
    cities = model.labels.filter(col("label_kind") == "city").select(
        *(col("label_text").alias(kind) for kind in LABEL_KINDS)
    )
    uncataloged = encode_labels(
        cities.join(model.catalog, "city", "left_anti"), model.labels
    )
    cataloged = model.places.rows.drop("list_pos")
    locations = cataloged.unionByName(uncataloged.dropna(subset="neighborhood_enc"))
    if model.places.is_small:
        location = struct("neighborhood", "city_enc", "neighborhood_enc")
        per_city = broadcast_if_small(
            locations.groupBy("city").agg(collect_list(location).alias("places"))
        )
        return _rank_locations(
            spread(valid_requests).join(per_city, "city"), model.forest, "neighborhood"
        )

    flats = valid_requests.select(
        "request_id", "city", *FORM_LIMITS, col("neighborhood").alias("own")
    )
    priced = (
        salted_join(flats, locations, ["city"], "request_id")
        .withColumn("estimate", estimate(model.forest))
        .withColumn("estimate_ppm2", col("estimate") / col("area_m2"))
        .withColumn("is_requested", col("neighborhood") == col("own"))
    )
    return add_row_number(
        priced, ["request_id"], ["estimate_ppm2", "neighborhood"]
    ).select(
        "request_id",
        "neighborhood",
        "estimate",
        "estimate_ppm2",
        "rank",
        "is_requested",
    )


def _rank_locations(
    flats: DataFrame, forest: Forest, key_col: str, *extra_cols: str
) -> DataFrame:
    def build_entry(location: Column, price: Column) -> Column:
        fields = (location[name].alias(name) for name in (key_col, *extra_cols))
        unit_price = (price / col("area_m2")).alias("estimate_ppm2")
        return struct(unit_price, *fields, price.alias("estimate"))

    priced = flats.withColumn(
        "prices", forest.prices_at(col("places"), **DEFAULT_SELLER_FEATURES)
    )
    return _explode_ranked(priced, zip_with("places", "prices", build_entry)).select(
        "request_id",
        *(
            f"entry.{name}"
            for name in (key_col, *extra_cols, "estimate", "estimate_ppm2")
        ),
        "rank",
        (col(f"entry.{key_col}") == col(key_col)).alias("is_requested"),
    )


def _explode_ranked(df: DataFrame, entries: Column) -> DataFrame:
    """Sort an array of structs and explode it into ``entry`` and a 1-based ``rank``."""
    exploded = df.select("*", posexplode(sort_array(entries)).alias("rank", "entry"))
    return exploded.withColumn("rank", col("rank") + 1)


def price_default_flat(locations: DataFrame, forest: Forest) -> DataFrame:
    """Add the ``estimate`` of the form's default flat at each encoded location."""
    return locations.withColumn("estimate", estimate(forest, **DEFAULT_FLAT))


def price_sensitivity(valid_requests: DataFrame, forest: Forest) -> DataFrame:
    """Compute each estimate's change, in thousands, when a feature is decreased or increased."""
    perturbations = {
        "area_m2": [col("area_m2") * factor for factor in AREA_SCALE_FACTORS]
    }
    for name in ("rooms", "floor"):
        lower, upper = map(lit, FORM_LIMITS[name])
        perturbations[name] = [
            greatest(col(name) - 1, lower),
            least(col(name) + 1, upper),
        ]
    prices = {
        f"{name}_{bound}": estimate(forest, **{name: value})
        for name, values in perturbations.items()
        for bound, value in zip(("low", "high"), values)
    }

    def build_entry(name: str) -> Column:
        low, high = (
            (col(f"{name}_{bound}") - col("own")) / 1000 for bound in ("low", "high")
        )
        feature = lit(name).alias("feature")
        return struct(
            F.abs(high).alias("size"), feature, low.alias("low"), high.alias("high")
        )

    priced = valid_requests.withColumns({"own": estimate(forest), **prices})
    return _explode_ranked(priced, array(*map(build_entry, perturbations))).select(
        "request_id", "entry.feature", "entry.low", "entry.high", "rank"
    )


def neighborhood_vs_city_histogram(
    valid_requests: DataFrame,
    listings: DataFrame,
    medians: DataFrame,
    coarse_prices: DataFrame,
) -> DataFrame:
    """Build unit-price histograms for each request's city and, given enough data, neighborhood.

    Each location's histogram is built once and shared across requests. Bin edges come from
    ``coarse_prices``, the result of ``market.coarse_unit_prices``.
    """
    join_keys = ["scope", "city", "district"]
    scopes = inline(
        array(
            struct(lit("city").alias("scope"), lit("").alias("district")),
            struct(
                lit("neighborhood").alias("scope"),
                col("neighborhood").alias("district"),
            ),
        )
    )
    values = listings.select("city", scopes, col("price_per_m2").alias("value"))
    extents = coarse_prices.select("city", scopes, "total", "low", "high")
    bins = (
        histograms(values, "scope", HISTOGRAM_BINS, ["city", "district"], extents)
        .filter((col("scope") == "city") | (col("total") >= MIN_NEIGHBORHOOD_LISTINGS))
        .join(medians, "city")
    )
    request_scopes = spread(valid_requests).select("request_id", "city", scopes)
    return join_lookup(request_scopes, bins, join_keys, "request_id").select(
        "request_id", "scope", "bin", "lo", "hi", "n", "city_median"
    )
