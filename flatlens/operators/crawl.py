"""Select the accepted pages of each crawl and compute crawl statistics.

A crawl is the set of fetches for one target in one crawler run. It may contain multiple fetches of
the same page, as well as pages fetched after it should have stopped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from flatlens.operators.extraction import extract_listings, extract_page_payload
from flatlens.operators.joins import join_lookup
from flatlens.operators.ranking import first_row_per_group, add_row_number
from flatlens.operators.staging import stage

MAX_PAGES = 25

CRAWL_KEYS = ("batch_id", "slug")
CRAWL_ORDER = ("batch_id", "target_ord", "page", "item_pos")


def attach_target_city(fetches: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the fetches of known targets, adding the target's ``city`` and ``target_ord``."""
    target_lookup = first_row_per_group(
        targets.select("slug", "city", "target_ord"), ["slug"], ["target_ord"]
    )
    return join_lookup(fetches, target_lookup, ["slug"], "batch_id")


def decode_target_pages(
    pages: DataFrame, targets: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Decode only the fetches of known targets that have HTML and are within the page limit."""
    candidates = pages.filter(
        col("html").isNotNull() & col("page").between(1, max_pages)
    )
    return extract_page_payload(attach_target_city(candidates, targets))


def select_fetch_per_page(fetches: DataFrame) -> DataFrame:
    """Deduplicate decoded fetches by crawl and page, preferring the first successful fetch."""
    return first_row_per_group(
        fetches, [*CRAWL_KEYS, "page"], [col("status") == "failed", "fetch_id"]
    )


def accepted_page_prefix(fetches: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Keep one fetch per page, from page 1 until a crawl's page is missing, failed or has no flats."""
    in_range = fetches.filter(col("page").between(1, max_pages))
    valid_pages = select_fetch_per_page(in_range).filter(col("n_flats") > 0)
    # A page's rank equals its page number if and only if no earlier page is invalid or missing.
    return (
        add_row_number(valid_pages, CRAWL_KEYS, ["page"])
        .filter(col("rank") == col("page"))
        .drop("rank")
    )


def accepted_wide_pages(
    successful_fetches: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Compute ``accepted_page_prefix`` in one shuffle, for successful fetches that include items.

    Each crawl is aggregated into one slot per page, so a task shuffles at most one fetch per page
    regardless of refetches or duplicate deliveries.
    """
    fetch = struct(*successful_fetches.drop(*CRAWL_KEYS).columns)
    page_slots = (
        min_by("fetch", when(col("page") == page, col("fetch_id")))
        for page in range(1, max_pages + 1)
    )
    has_flats = transform(
        "pages", lambda page: coalesce(page["n_flats"] > 0, lit(False))
    )
    n_accepted = array_position(array_append(has_flats, False), False).cast("int") - 1
    return (
        successful_fetches.withColumn("fetch", fetch)
        .groupBy(*CRAWL_KEYS)
        .agg(array(*page_slots).alias("pages"))
        .select(*CRAWL_KEYS, inline(F.slice("pages", 1, n_accepted)))
    )


def crawled_listings(
    pages: DataFrame, targets: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Extract listings from accepted pages, keeping duplicates and the ``CRAWL_ORDER`` columns."""
    decoded = decode_target_pages(pages, targets, max_pages)
    return extract_listings(accepted_wide_pages(decoded, max_pages))


def summarize_crawls(fetches: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return each crawl's accepted page and flat counts, stop reason and ignored page count."""
    page = col("page")
    n_accepted = col("pages_accepted")
    within_limit = when(page.between(1, max_pages), struct("page", "status", "n_flats"))
    crawls = (
        select_fetch_per_page(fetches)
        .groupBy(*CRAWL_KEYS)
        .agg(
            collect_list(within_limit).alias("pages"),
            count_if(page >= 1).alias("stored"),
        )
    )
    valid_pages = F.filter("pages", lambda p: p["n_flats"] > 0)["page"]
    first_invalid_page = array_min(
        array_except(sequence(lit(1), lit(max_pages + 1)), valid_pages)
    )
    flat_counts = F.filter("pages", lambda p: p["page"] <= n_accepted)["n_flats"]
    stop_page = get(F.filter("pages", lambda p: p["page"] == n_accepted + 1), 0)
    limit_reason = when(n_accepted == max_pages, "page_limit")
    return crawls.withColumn("pages_accepted", first_invalid_page - 1).select(
        *CRAWL_KEYS,
        "pages_accepted",
        aggregate(flat_counts, lit(0).cast("long"), lambda total, n: total + n).alias(
            "flats"
        ),
        coalesce(limit_reason, stop_page["status"], lit("missing")).alias(
            "stop_reason"
        ),
        (col("stored") - n_accepted).cast("int").alias("pages_ignored"),
    )


def district_gain(listings: DataFrame) -> DataFrame:
    """Count each city's distinct offers from city-wide targets, district targets and overall."""
    is_district = col("slug").contains("/")
    return (
        listings.groupBy("city", "url")
        .agg(
            bool_or(~is_district).alias("citywide"),
            bool_or(is_district).alias("district"),
        )
        .filter(col("url").isNotNull())
        .groupBy("city")
        .agg(
            count_if("citywide").alias("citywide_urls"),
            count_if("district").alias("district_urls"),
            count("*").alias("all_urls"),
        )
        .withColumn("gain", try_divide("all_urls", "citywide_urls"))
    )


def offers_by_target_set(listings: DataFrame) -> DataFrame:
    """Count distinct offers by the exact set of ``targets`` they appear in, as a sorted array."""
    return (
        listings.filter(col("url").isNotNull())
        .groupBy("url")
        .agg(sort_array(collect_set("target_ord")).alias("targets"))
        .groupBy("targets")
        .count()
    )


def target_overlap(listings: DataFrame, targets: DataFrame) -> DataFrame:
    """Return shared and per-target offer counts for each pair of overlapping targets.

    Offers are pre-aggregated by target set, so pairs are generated once per distinct set rather
    than once per offer. The size of a set is bounded by the number of targets.
    """
    target_sets = stage(offers_by_target_set(listings)).rows
    exploded = target_sets.withColumn("a", explode("targets"))
    offer_counts = (
        exploded.groupBy(col("a").alias("target_ord"))
        .agg(F.sum("count").alias("urls"))
        .join(targets, "target_ord")
        .select("target_ord", "slug", "urls")
    )
    return (
        exploded.withColumn("b", explode(F.filter("targets", lambda b: b > col("a"))))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared_urls"))
        .join(offer_counts.toDF("a", "slug_a", "urls_a"), "a")
        .join(offer_counts.toDF("b", "slug_b", "urls_b"), "b")
        .select("slug_a", "slug_b", "urls_a", "urls_b", "shared_urls")
        .withColumn("share_of_b", col("shared_urls") / col("urls_b"))
    )
