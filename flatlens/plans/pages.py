"""Queries that extract listings from the stored search pages and report on crawl outcomes."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.operators import crawl, crawl_plan, extraction
from flatlens.plans.inputs import read_pages
from flatlens.schemas import RECORD_COLUMNS
from flatlens.sources.tables import read_table


def page_payload_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each fetched page as usable, failed, blocked, malformed or empty."""
    fetches = _read_fetches(spark, input_dir).select(
        "fetch_id", "status", "n_items", "n_flats"
    )
    return extraction.deduplicate_fetches(fetches)


def explode_listing_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every search result in page order, including items filtered out as non-flats."""
    return extraction.describe_items(_read_fetches(spark, input_dir))


def extract_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every flat on a known crawl target's pages into a typed listing record."""
    fetches = extraction.deduplicate_fetches(_read_fetches(spark, input_dir))
    with_city = crawl.attach_target_city(fetches, _read_crawl_targets(spark, input_dir))
    return extraction.extract_listings(with_city).select(
        "fetch_id", "item_pos", *RECORD_COLUMNS
    )


def extraction_loss_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing and unparseable fields per crawl batch to detect page format changes."""
    return extraction.count_extraction_outcomes(_read_fetches(spark, input_dir))


def accepted_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep each crawl's consecutive pages with flats, from page 1, and add the target's city."""
    accepted = crawl.accepted_page_prefix(_read_fetches(spark, input_dir))
    return crawl.attach_target_city(
        accepted, _read_crawl_targets(spark, input_dir)
    ).select(*crawl.CRAWL_KEYS, "page", "fetch_id", "city", "target_ord", "n_flats")


def crawl_stop_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each crawl's page counts and stop reason."""
    summary = crawl.summarize_crawls(_read_fetches(spark, input_dir))
    return crawl.attach_target_city(
        summary, _read_crawl_targets(spark, input_dir)
    ).select(
        *crawl.CRAWL_KEYS,
        "city",
        "pages_accepted",
        "flats",
        "stop_reason",
        "pages_ignored"
    )


def district_crawl_gain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how many more offers a city's district targets find than its city-wide search."""
    crawled = crawl.crawled_listings(
        read_pages(spark, input_dir), _read_crawl_targets(spark, input_dir)
    )
    return crawl.district_gain(crawled)


def target_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the crawl targets that return the same offers."""
    targets = _read_crawl_targets(spark, input_dir)
    crawled = crawl.crawled_listings(read_pages(spark, input_dir), targets)
    return crawl.target_overlap(crawled, targets)


def plan_crawl_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank targets greedily by new offers per page, with cumulative coverage and page counts."""
    targets = _read_crawl_targets(spark, input_dir)
    crawled = crawl.crawled_listings(read_pages(spark, input_dir), targets)
    return crawl_plan.plan_targets(crawled, targets)


def _read_fetches(spark: SparkSession, input_dir: str) -> DataFrame:
    return extraction.extract_page_payload(read_pages(spark, input_dir))


def _read_crawl_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "crawl_targets")
