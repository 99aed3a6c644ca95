"""Market reports over the clean listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from flatlens.operators import market, profiling, regression
from flatlens.operators.cleaning import clean_for_serving, clean_for_training
from flatlens.operators.merging import union_batches
from flatlens.operators.ranking import sort_report
from flatlens.operators.staging import run_concurrently, stage
from flatlens.plans import preparation
from flatlens.plans.inputs import read_parsed_csv_lines
from flatlens.sources.csv_lines import accepted_lines, rejected_lines
from flatlens.sources.output import Output
from flatlens.sources.tables import read_validated_table, read_table

CORRELATED = {
    "area_m2": "area_m2",
    "rooms": "rooms",
    "floor": "floor",
    "price": "price",
    "ppm2": "price_per_m2",
    "log_price": "log_price",
}


def exploration_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the listings once, write the seven exploratory reports, and return their row counts."""
    listings = read_validated_table(spark, input_dir, "listings")
    output = Output(spark, output_dir, in_place=True)
    cleaned = output.write("explored_listings", clean_for_training(listings))
    reports = output.write_all(
        null_profile=lambda: profiling.profile_nulls_by_stage(
            raw=listings, clean=cleaned
        ),
        price_skewness=lambda: profiling.price_skewness(cleaned),
        price_histograms=lambda: market.price_histograms(cleaned),
        city_quartiles=lambda: market.city_quartiles(cleaned),
        price_area_points=lambda: market.price_area_points(cleaned),
        unit_price_by_rooms=lambda: market.unit_price_by_rooms(cleaned),
        top_neighborhoods=lambda: market.top_neighborhoods(
            market.neighborhood_medians(cleaned)
        ),
    )
    report_row_counts = (
        df.agg(lit(name).alias("report"), count("*").alias("n_rows"))
        for name, df in reports.items()
    )
    n_read, n_clean = run_concurrently(spark, listings.count, cleaned.count)
    listing_counts = {"read": n_read, "clean": n_clean, "dropped": n_read - n_clean}
    return union_batches(*report_row_counts).withColumns(
        {f"listings_{name}": lit(n).cast("long") for name, n in listing_counts.items()}
    )


def market_overview(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Write the market dashboard tables from the CSV exports and return the dataset summary."""
    lines = read_parsed_csv_lines(spark, input_dir, csv_path)
    report_columns = [
        "city",
        "neighborhood",
        "rooms",
        "price",
        "area_m2",
        "price_per_m2",
    ]
    cleaned = stage(
        clean_for_serving(accepted_lines(lines)).select(report_columns)
    ).rows
    reports = Output(spark, output_dir).write_all(
        dataset_summary=lambda: market.dataset_summary(cleaned),
        city_summary=lambda: market.city_summary(cleaned),
        room_distribution=lambda: market.room_distribution(cleaned),
        unit_price_histogram=lambda: market.price_histograms(cleaned, ["ppm2_50"]),
        csv_rejects=lambda: rejected_lines(lines),
    )
    return reports["dataset_summary"]


def listing_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first three listings in ingestion order as a preview of the table."""
    return sort_report(
        read_table(spark, input_dir, "listings"), ["ingest_seq"], limit=3
    )


def listings_per_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each city's listings before and after cleaning."""
    return profiling.count_listings_per_city(read_table(spark, input_dir, "listings"))


def dataset_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the listing, city and neighborhood counts and the median unit price."""
    return market.dataset_summary(preparation.clean_for_serving(spark, input_dir))


def city_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank cities by price per square metre, with median price and area, formatted for display."""
    return market.city_summary(preparation.clean_for_serving(spark, input_dir))


def city_median_unit_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each city's median unit price (the baseline for estimates) in ascending order."""
    medians = market.city_median_unit_price(
        preparation.clean_for_serving(spark, input_dir)
    )
    return sort_report(medians, ["city_median", "city"])


def city_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact quartiles and interquartile range of the unit price in each city."""
    return market.city_quartiles(preparation.clean_for_training(spark, input_dir))


def approx_location_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the unit-price quartiles of every city and neighborhood in a single scan."""
    return market.approx_location_quartiles(
        preparation.clean_for_serving(spark, input_dir)
    )


def room_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count listings by number of rooms."""
    counts = market.room_distribution(preparation.clean_for_serving(spark, input_dir))
    return sort_report(counts, ["rooms"])


def unit_price_by_rooms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the listing count and median unit price by number of rooms."""
    medians = market.unit_price_by_rooms(
        preparation.clean_for_training(spark, input_dir)
    )
    return sort_report(medians, ["rooms"])


def neighborhood_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the median unit price of every neighborhood with at least five listings."""
    return market.neighborhood_medians(preparation.clean_for_training(spark, input_dir))


def top_neighborhoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the twelve most expensive neighborhoods of each city."""
    return market.top_neighborhoods(neighborhood_medians(spark, input_dir))


def neighborhood_price_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the unit-price gap between each city's most and least expensive neighborhoods."""
    return market.neighborhood_price_gap(neighborhood_medians(spark, input_dir))


def price_skewness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the skewness of price and log price, which motivates training on log price."""
    return profiling.price_skewness(preparation.clean_for_training(spark, input_dir))


def price_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the market-wide histograms of price and unit price."""
    return market.price_histograms(preparation.clean_for_training(spark, input_dir))


def price_area_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the data points for the price vs. area scatter plot."""
    return market.price_area_points(preparation.clean_for_training(spark, input_dir))


def price_area_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin listings by price and area so the plot scales to any number of listings."""
    return market.price_area_grid(preparation.clean_for_training(spark, input_dir))


def price_area_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a deterministic sample of listings, stratified by city, for scatter plots."""
    return market.price_area_sample(preparation.clean_for_training(spark, input_dir))


def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations between area, rooms, floor and the price columns."""
    return profiling.compute_correlations(
        preparation.clean_for_training(spark, input_dir), CORRELATED
    )


def floor_and_seller_premiums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute unit-price premiums by floor and seller type, controlling for location."""
    return market.floor_and_seller_premiums(
        preparation.clean_for_serving(spark, input_dir)
    )


def hedonic_price_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the effects of area, rooms, floor and seller type on price, all else held equal."""
    return regression.fit_hedonic_regression(
        preparation.assemble_features(spark, input_dir)
    )


def monthly_price_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track each city's median unit price across monthly re-scrapes."""
    return market.monthly_price_drift(read_table(spark, input_dir, "topup_listings"))
