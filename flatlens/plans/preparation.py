"""Queries that clean the listings and build the price model's features."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.operators import cleaning, features, profiling
from flatlens.operators.joins import broadcast_if_small
from flatlens.operators.staging import stage
from flatlens.schemas import FEATURES
from flatlens.sources.output import Output
from flatlens.sources.tables import read_table


def clean_for_serving(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the cleaned listing table for valuation and market reports."""
    return cleaning.clean_for_serving(read_table(spark, input_dir, "listings"))


def clean_for_training(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the cleaned listing table for exploration and training, including the log price."""
    return cleaning.clean_for_training(read_table(spark, input_dir, "listings"))


def cleaning_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected listings, each with the first cleaning rule that it fails."""
    output = Output(spark, output_dir)
    invalid_listings = cleaning.cleaning_rejects(
        read_table(spark, input_dir, "listings")
    )
    columns = ["ingest_seq", "city", "price", "area_m2", "url", "reason"]
    rejects = output.write("cleaning_rejects", invalid_listings.select(columns))
    output.write("rejects_per_reason", rejects.groupBy("reason").count())
    return rejects


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the share of missing values in each column, before and after cleaning."""
    listings = read_table(spark, input_dir, "listings")
    return profiling.profile_nulls_by_stage(
        raw=listings, clean=cleaning.clean_for_training(listings)
    )


def impute_city_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing room counts and floors with the median of the listing's city."""
    imputed = features.impute_city_median(clean_for_training(spark, input_dir))
    return imputed.select(
        "ingest_seq", "city", "rooms", "floor", "rooms_imputed", "floor_imputed"
    )


def fit_label_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the label encodings that map city and neighborhood names to integer codes."""
    return features.fit_label_codes(clean_for_training(spark, input_dir))


def assemble_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the six features and the log-price target for every clean listing."""
    clean = clean_for_training(spark, input_dir)
    aggregates = stage(features.aggregate_listings(clean)).rows
    assembled = features.assemble_features(
        clean, broadcast_if_small(features.fit_label_codes(aggregates)), aggregates
    )
    return assembled.select("ingest_seq", *FEATURES, "log_price")


def describe_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each model feature by count, mean, spread and exact quartiles."""
    return profiling.describe_features(assemble_features(spark, input_dir), FEATURES)


def location_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalog of neighborhoods per city, and write it as JSON with a list per city."""
    catalog = features.location_catalog(clean_for_training(spark, input_dir))
    Output(spark, output_dir).write_json("catalog_json", features.nest_catalog(catalog))
    return catalog


def feature_ranges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature order and the ranges of rooms, floor and area as JSON."""
    ranges = features.feature_ranges(clean_for_training(spark, input_dir))
    return Output(spark, output_dir).write_json("feature_ranges_json", ranges)


def split_train_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hold out a reproducible random 20% of the clean listings as the test set."""
    split = features.split_train_test(clean_for_training(spark, input_dir))
    return split.select("ingest_seq", "city", "is_test")
