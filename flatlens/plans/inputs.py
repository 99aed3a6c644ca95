"""Input readers and parsing steps shared by several queries and jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flatlens.operators.crawl import CRAWL_ORDER, crawled_listings
from flatlens.operators.merging import dedup_by_url
from flatlens.operators.staging import ensure_min_partitions
from flatlens.schemas import RECORD_COLUMNS
from flatlens.session import PAGE_DECODING_SETTINGS, set_if_unset
from flatlens.sources.csv_files import read_csv_records
from flatlens.sources.csv_lines import parse_lines, parse_records
from flatlens.sources.tables import read_table


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored pages, applying any page decoding settings the session has not set."""
    set_if_unset(spark, PAGE_DECODING_SETTINGS)
    return ensure_min_partitions(read_table(spark, input_dir, "listing_pages"))


def read_parsed_csv_lines(
    spark: SparkSession, input_dir: str, csv_path: str | None
) -> DataFrame:
    """Parse the CSV files at ``csv_path`` if given, otherwise the ``listing_csv_lines`` table."""
    if csv_path:
        return parse_records(read_csv_records(spark, csv_path))
    return parse_lines(
        ensure_min_partitions(read_table(spark, input_dir, "listing_csv_lines"))
    )


def read_full_crawl_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the first flat per URL across full crawls, with its occurrence count (``sightings``)."""
    flats = _read_crawled_flats(
        spark, input_dir, "full", read_table(spark, input_dir, "crawl_targets")
    )
    return dedup_by_url(flats, CRAWL_ORDER, sightings=count("*"))


def read_topup_flats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the flats from top-up crawls, limited to targets flagged ``in_topup``."""
    topup_targets = read_table(spark, input_dir, "crawl_targets").filter("in_topup")
    return _read_crawled_flats(spark, input_dir, "topup", topup_targets)


def _read_crawled_flats(
    spark: SparkSession, input_dir: str, run_kind: str, targets: DataFrame
) -> DataFrame:
    pages = read_pages(spark, input_dir).filter(col("run_kind") == run_kind)
    flats = crawled_listings(pages, targets)
    return flats.select(*CRAWL_ORDER, *RECORD_COLUMNS)
