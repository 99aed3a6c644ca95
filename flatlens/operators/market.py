"""Market statistics over clean listings. Medians are exact unless the name says otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    grouping,
    inline,
    lag,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from flatlens.functions.numbers import format_amount, deterministic_uniform, round_down
from flatlens.functions.utc import utc_month
from flatlens.operators.cleaning import RULES, CleaningRules, filter_valid_listings
from flatlens.operators.histogram import histograms
from flatlens.operators.joins import join_lookup
from flatlens.operators.merging import dedup_by_url
from flatlens.operators.quantiles import (
    QUARTILES,
    build_coarse_histogram,
    exact_median,
    exact_quantiles,
)
from flatlens.operators.ranking import first_k_per_group, add_row_number, top_k
from flatlens.operators.staging import checkpointed, stage

UNIT_PRICE = "price_per_m2"
LOCATION = ("city", "neighborhood")

# Market-wide histograms: name -> (SQL expression to bin, number of bins).
PRICE_HISTOGRAMS = {
    "price_k_60": ("price / 1000", 60),
    "ppm2_60": (UNIT_PRICE, 60),
    "ppm2_50": (UNIT_PRICE, 50),
}


def dataset_summary(listings: DataFrame) -> DataFrame:
    """Count listings, cities and neighborhood names, and add the truncated median unit price."""
    median = exact_median(listings, [], UNIT_PRICE, "median").agg(
        F.max("median").cast("long")
    )
    return (
        listings.groupBy(*LOCATION)
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("listings"),
            count_distinct("city").alias("cities"),
            count_distinct("neighborhood").alias("neighborhoods"),
        )
        .withColumn("median_ppm2", median.scalar())
    )


def coarse_unit_prices(listings: DataFrame) -> DataFrame:
    """Bucket unit prices per location as a shared first pass for medians and histograms."""
    return checkpointed(build_coarse_histogram(listings, LOCATION, UNIT_PRICE))


def city_median_unit_price(
    listings: DataFrame, coarse_histogram: DataFrame | None = None
) -> DataFrame:
    """Return each city's median unit price as ``city_median``."""
    return exact_median(
        listings, ["city"], UNIT_PRICE, "city_median", coarse_histogram
    ).drop("n")


def city_summary(listings: DataFrame) -> DataFrame:
    """Return each city's listing count and median price, unit price and area.

    Cities are ranked by median unit price, highest first.
    """
    measures = {
        "median_price": "price",
        "median_ppm2": UNIT_PRICE,
        "median_area": "area_m2",
    }
    unpivoted = listings.select(
        "city", posexplode(array(*measures.values())).alias("measure", "v")
    )
    medians = (
        F.max(when(col("measure") == position, col("median"))).alias(name)
        for position, name in enumerate(measures)
    )
    city_stats = (
        exact_median(unpivoted, ["city", "measure"], "v", "median")
        .groupBy("city")
        .agg(F.max("n").alias("listings"), *medians)
    )
    return add_row_number(city_stats, [], [desc("median_ppm2"), "city"]).select(
        "city",
        "rank",
        "listings",
        *measures,
        format_amount(col("median_price")).alias("price_text"),
        format_amount(col("median_ppm2")).alias("ppm2_text"),
    )


def city_quartiles(listings: DataFrame) -> DataFrame:
    """Return each city's unit-price quartiles and IQR, ranked by descending median."""
    quartiles = exact_quantiles(listings, ["city"], UNIT_PRICE, QUARTILES)
    return add_row_number(quartiles, [], [desc("median"), "city"]).select(
        "city", "rank", "n", *QUARTILES, (col("q75") - col("q25")).alias("iqr")
    )


def approx_location_quartiles(
    listings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate unit-price quartiles per city and per neighborhood from sketches in one scan."""
    sketch = percentile_approx(
        UNIT_PRICE, list(QUARTILES.values()), round(1 / rank_error)
    )
    scope = when(grouping("neighborhood") == 1, "city").otherwise("neighborhood")
    return (
        listings.groupingSets([["city"], list(LOCATION)], *LOCATION)
        .agg(scope.alias("scope"), count("*").alias("n"), sketch.alias("quartiles"))
        .select(
            "scope",
            "city",
            coalesce("neighborhood", lit("")).alias("neighborhood"),
            "n",
            *(
                col("quartiles")[position].alias(name)
                for position, name in enumerate(QUARTILES)
            ),
        )
    )


def room_distribution(listings: DataFrame) -> DataFrame:
    """Count listings per non-null room count."""
    return (
        listings.filter(col("rooms").isNotNull())
        .groupBy("rooms")
        .agg(count("*").alias("n"))
    )


def unit_price_by_rooms(listings: DataFrame) -> DataFrame:
    """Return the listing count and median unit price per non-null room count."""
    with_rooms = listings.filter(col("rooms").isNotNull())
    return exact_median(with_rooms, ["rooms"], UNIT_PRICE, "median_ppm2")


def neighborhood_medians(
    listings: DataFrame, cities: Sequence[str] | None = None, min_listings: int = 5
) -> DataFrame:
    """Return the median unit price per non-null neighborhood with at least ``min_listings``."""
    filtered = listings.filter(col("neighborhood").isNotNull())
    if cities is not None:
        filtered = filtered.filter(col("city").isin(list(cities)))
    medians = exact_median(filtered, LOCATION, UNIT_PRICE, "median_ppm2")
    return medians.filter(col("n") >= min_listings)


def top_neighborhoods(medians: DataFrame, k: int = 12) -> DataFrame:
    """Return each city's ``k`` most expensive neighborhoods from ``neighborhood_medians``."""
    top = first_k_per_group(medians, ["city"], [desc("median_ppm2"), "neighborhood"], k)
    return top.select("city", "rank", "neighborhood", "n", "median_ppm2")


def neighborhood_price_gap(medians: DataFrame) -> DataFrame:
    """Return each city's lowest and highest ``neighborhood_medians`` and the gap between them."""
    median = col("median_ppm2")
    return medians.groupBy("city").agg(
        count("*").alias("neighborhoods"),
        min_by("neighborhood", struct(median, "neighborhood")).alias("cheapest"),
        F.min(median).alias("low_ppm2"),
        min_by("neighborhood", struct(-median, "neighborhood")).alias("dearest"),
        F.max(median).alias("high_ppm2"),
        (F.max(median) - F.min(median)).alias("gap"),
    )


def price_histograms(
    listings: DataFrame, names: Sequence[str] = tuple(PRICE_HISTOGRAMS)
) -> DataFrame:
    """Compute the named ``PRICE_HISTOGRAMS`` using two shared scans."""
    series = (
        struct(
            lit(name).alias("histogram"), expr(PRICE_HISTOGRAMS[name][0]).alias("value")
        )
        for name in names
    )
    bins = {name: PRICE_HISTOGRAMS[name][1] for name in names}
    return histograms(listings.select(inline(array(*series))), "histogram", bins).drop(
        "total"
    )


def price_area_points(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the points for the price-versus-area scatter plot, with prices in thousands."""
    price_k = (col("price") / 1000).alias("price_k")
    return listings.select(*extra_cols, "ingest_seq", "area_m2", price_k, UNIT_PRICE)


def price_area_grid(
    listings: DataFrame, area_step: int = 5, price_step: int = 100_000
) -> DataFrame:
    """Bin listings by area and price, returning each cell's count and mean unit price."""
    return listings.groupBy(
        round_down(col("area_m2"), area_step).cast("int").alias("area_start"),
        round_down(col("price"), price_step).alias("price_start"),
    ).agg(count("*").alias("n"), avg(UNIT_PRICE).alias("mean_ppm2"))


def price_area_sample(
    listings: DataFrame, per_city: int = 500, seed: int = 17
) -> DataFrame:
    """Take a deterministic uniform sample per city, with weights that sum to its listing count."""
    points = price_area_points(listings, "city")
    random_order = [
        deterministic_uniform(col("ingest_seq"), seed, "chart sample"),
        "ingest_seq",
    ]
    sampled = top_k(points, ["city"], random_order, per_city)
    weight = count("*") / least(count("*"), lit(per_city))
    return (
        add_row_number(sampled, ["city"], ["ingest_seq"], "sample_no")
        .join(listings.groupBy("city").agg(weight.alias("weight")), "city")
        .select("city", "sample_no", *points.columns[1:], "weight")
    )


def floor_and_seller_premiums(listings: DataFrame) -> DataFrame:
    """Summarize the ratio of unit price to neighborhood median by floor and by seller type."""
    medians = exact_median(listings, LOCATION, UNIT_PRICE, "median").drop("n")
    is_private = col("is_private_owner")
    ratios = (
        join_lookup(listings, medians, LOCATION, "ingest_seq")
        .select(
            (col(UNIT_PRICE) / col("median")).alias("ratio"),
            col("floor").cast("string"),
            when(is_private, "private").when(~is_private, "agency").alias("seller"),
        )
        .unpivot("ratio", ["floor", "seller"], "factor", "factor_level")
        .fillna({"factor_level": "unknown"})
    )
    group_cols = ["factor", "factor_level"]
    return (
        ratios.groupBy(group_cols)
        .agg(avg("ratio").alias("mean_ratio"))
        .join(exact_median(ratios, group_cols, "ratio", "median_ratio"), group_cols)
        .select(*group_cols, "n", "mean_ratio", "median_ratio")
    )


def monthly_price_drift(scraped: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Compare each city's monthly median unit price with the previous month and its first month.

    An offer counts once in every month in which it was scraped.
    """
    month = col("month_start")
    required_cols = ["url", "ingest_seq", "city", "price", "area_m2"]
    sightings = scraped.select(
        utc_month("scraped_at").alias("month_start"), *required_cols
    )
    offers = filter_valid_listings(
        dedup_by_url(sightings, within=["month_start"]), rules
    )
    prices = stage(offers.select("city", month, UNIT_PRICE)).rows
    city_window = Window.partitionBy("city").orderBy(month)
    median = col("median_ppm2")
    is_consecutive = lag(month).over(city_window) == add_months(month, -1)
    return exact_median(
        prices, ["city", "month_start"], UNIT_PRICE, "median_ppm2"
    ).withColumns(
        {
            "ratio_to_previous": when(
                is_consecutive, median / lag(median).over(city_window)
            ),
            "ratio_to_first": median / first(median).over(city_window),
        }
    )


def time_on_market(lifetimes: DataFrame) -> DataFrame:
    """Return each city's counts of all, seen-once and repriced offers, and median days listed.

    A single sighting gives no duration, so the median covers only offers seen again later, and is
    null if there are none.
    """
    first_price = col("first_price")
    last_price = col("last_price")
    days = col("days_listed")
    was_seen_again = (col("last_seen") > col("first_seen")).alias("seen_again")
    offers = stage(
        lifetimes.select("city", was_seen_again, days, first_price, last_price)
    ).rows
    counts = offers.groupBy("city").agg(
        count("*").alias("n_offers"),
        count_if(~col("seen_again")).alias("n_seen_once"),
        count_if(last_price < first_price).alias("n_cut"),
        count_if(last_price > first_price).alias("n_raised"),
    )
    seen_again = offers.filter("seen_again")
    medians = exact_median(
        seen_again, ["city"], "days_listed", "median_days_seen_again"
    )
    return counts.join(medians.drop("n"), "city", "left")
