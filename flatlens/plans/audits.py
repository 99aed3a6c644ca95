"""Queries for data quality issues that remain in the listings after deduplication and cleaning."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.operators import audits
from flatlens.plans.preparation import clean_for_serving, clean_for_training
from flatlens.sources.tables import read_table


def neighborhood_spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the spelling variants that split a neighborhood across several label codes."""
    return audits.spelling_variants(clean_for_training(spark, input_dir))


def stray_neighborhoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the neighborhoods that a city's crawl picked up from another city."""
    return audits.stray_neighborhoods(clean_for_training(spark, input_dir))


def stale_unit_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure per city how often the advertised unit price is inconsistent with price and area."""
    return audits.stale_unit_prices(read_table(spark, input_dir, "listings"))


def relisted_flats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate flats listed under different URLs, which deduplication by URL misses."""
    return audits.relisted_flats(clean_for_serving(spark, input_dir))
