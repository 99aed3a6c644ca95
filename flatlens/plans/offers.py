"""Jobs that deduplicate and merge offers from new crawls, and queries over the full scrape data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from flatlens.operators import market, merging, price_history, profiling
from flatlens.operators.joins import join_lookup
from flatlens.operators.staging import run_concurrently, stage
from flatlens.schemas import MERGED_LISTING
from flatlens.sources.monthly import MonthlyTable
from flatlens.sources.offer_table import OfferTable
from flatlens.sources.output import Output
from flatlens.sources.tables import TableState, read_table, table_path, get_table_state
from flatlens.sources.versions import Folder, resolve_current_version

MERGED = "merged_listings"
HISTORY = "price_history"
SIGHTINGS = "price_sightings"


def dedup_by_url(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate all crawl batches by URL, keeping each offer's first row and sighting count."""
    scraped = read_table(spark, input_dir, "topup_listings").drop("scraped_at")
    offers = merging.deduplicate_by_url(scraped)
    before = coalesce(F.sum("deliveries"), lit(0))
    after = count("*")
    metrics = {"before": before, "after": after, "removed": before - after}
    return Output(spark, output_dir).write_counted(
        "offers", offers, metrics, ["deliveries"]
    )


def topup_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge later crawls into the listings, insert-only. Do nothing if either input is empty.

    The first run writes the merged table, bucketed by URL. While the input listings are unchanged,
    later runs only append new offers. If the listings change, the table is rebuilt.
    """
    existing, scraped = _read_existing_and_scraped(spark, input_dir)
    scraped = scraped.select(existing.columns)
    merged = merging.merge_insert_only(existing, scraped)
    listings_state, topup_state, is_empty = run_concurrently(
        spark,
        lambda: _get_input_table_state(spark, input_dir, "listings"),
        lambda: _get_input_table_state(spark, input_dir, "topup_listings"),
        lambda: existing.isEmpty() or scraped.isEmpty(),
    )
    if is_empty:
        return merged.select(MERGED_LISTING.names).filter(lit(False))
    output = Output(spark, output_dir)
    table = OfferTable(output[MERGED], MERGED_LISTING)
    if output[MERGED].current_tag() == listings_state.tag:
        n_existing = table.read().count()
        n_scraped = scraped.count()
        table.add_unknown(
            merging.dedup_by_url(scraped).withColumn("origin", lit(merging.NEW))
        )
        n_merged = table.read().count()
        counts = {
            "existing": n_existing,
            "new": n_scraped,
            "kept": n_merged,
            "removed": n_existing + n_scraped - n_merged,
        }
    else:
        observation = Observation()
        metrics = (
            metric.alias(name) for name, metric in merging.merge_totals().items()
        )
        size_bytes = listings_state.size_bytes + topup_state.size_bytes
        table.start(
            merged.observe(observation, *metrics), size_bytes, listings_state.tag
        )
        counts = observation.get
    output.report(f"{MERGED}_counts", **counts)
    return table.read()


def preview_topup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview a batch before merging it, showing new offers and changes to existing ones.

    The latest record for each non-null URL is compared with the ``topup_merge`` table in the output
    directory, which is not modified. Many ``cleared`` fields suggest that the page format changed.
    Counts of new, changed and unchanged offers are also reported.
    """
    output = Output(spark, output_dir)
    latest = merging.get_latest_sightings(
        read_table(spark, input_dir, "topup_listings")
    )
    changes = merging.detect_offer_changes(
        _get_or_create_offer_table(input_dir, output).with_stored(latest)
    )
    metrics = {
        status: count_if(col("status") == status)
        for status in (merging.NEW, "changed", "unchanged")
    }
    return output.write_counted("topup_preview", changes, metrics, [])


def look_up_offers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored listing for each requested URL, one row per lookup.

    Listings come from the ``topup_merge`` table in the output directory. For an unmatched or null
    URL, ``origin`` and the listing's columns are null.
    """
    output = Output(spark, output_dir)
    lookups = read_table(spark, input_dir, "price_lookups").select("lookup_id", "url")
    joined = _get_or_create_offer_table(input_dir, output).with_stored(
        lookups.select("url").distinct()
    )
    listings = joined.filter(col("stored").isNotNull()).select("stored.*")
    results = join_lookup(lookups.distinct(), listings, ["url"], "lookup_id", "left")
    return output.write(
        "looked_up_offers", results.select("lookup_id", *MERGED_LISTING.names)
    )


def upsert_latest_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each offer's latest record. The first run initializes the table from the listings.

    The table is bucketed by URL, and only re-scraped offers are shuffled.
    """
    existing, scraped = _read_existing_and_scraped(spark, input_dir)
    versions = Output(spark, output_dir)["latest_listings"]
    initial = merging.init_upsert_table(existing)
    table = OfferTable(versions, initial.schema)
    if not versions.has("start"):
        table.start(
            initial,
            _get_input_table_state(spark, input_dir, "listings").size_bytes,
            "start",
        )
    table.revise(scraped, merging.upsert_latest)
    return table.read().drop("last_seq")


def resumable_monthly_topup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the listing table incrementally by month and return the ledger of monthly row counts.

    The first run writes the deduplicated listings. Months already in the ledger are skipped.
    """
    existing, scraped = _read_existing_and_scraped(spark, input_dir)
    table = MonthlyTable(Output(spark, output_dir))
    if not table.is_started():
        table.start(existing)
    table.top_up(scraped)
    return table.ledger()


def ignored_price_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the offers whose latest price is discarded by the insert-only merge."""
    return merging.ignored_price_changes(*_read_existing_and_scraped(spark, input_dir))


def city_label_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the offers that were crawled under more than one city."""
    return merging.city_label_conflicts(*_read_existing_and_scraped(spark, input_dir))


def offer_lifetimes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each offer's listing duration and its first and last price across re-scrapes."""
    return merging.compute_offer_lifetimes(
        read_table(spark, input_dir, "topup_listings")
    )


def time_on_market(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report time on market and counts of offers with price cuts or increases, per city."""
    return market.time_on_market(offer_lifetimes(spark, input_dir))


def offer_price_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each offer's asking price for point-in-time lookups.

    The underlying price observations are also stored, so later runs only need new batches and
    late-arriving data can split an existing period. If a batch has few enough URLs to broadcast,
    the observations and periods of unaffected offers are copied without a shuffle.
    """
    output = Output(spark, output_dir)
    scraped = read_table(spark, input_dir, "topup_listings")
    batch_urls = (
        stage(scraped.select("url").distinct())
        if _last_delivery_in_history(output)
        else None
    )

    def refresh_table(
        name: str, source: DataFrame, transform: Callable, tag: str
    ) -> DataFrame:
        if batch_urls is None or not batch_urls.is_small:
            return output.write(name, transform(source), tag)
        recomputed = transform(source.join(batch_urls.for_join, "url", "left_semi"))
        unaffected = output.read(name).join(batch_urls.for_join, "url", "left_anti")
        return output.write(name, recomputed.unionByName(unaffected), tag)

    if output[SIGHTINGS].current_tag():
        scraped = merging.union_batches(scraped, output.read(SIGHTINGS))
    batch_tag = _get_input_table_state(spark, input_dir, "topup_listings").tag
    sightings = refresh_table(
        SIGHTINGS, scraped, price_history.price_sightings, batch_tag
    )
    return refresh_table(
        HISTORY,
        sightings,
        price_history.price_periods,
        output[SIGHTINGS].current().name,
    )


def price_on_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Look up offer prices as of the requested timestamps in the stored price history.

    If ``history_dir`` is set, read the history from there; the input then needs only the lookups.
    Otherwise use the output's history, first applying the input's re-scrapes if not yet applied.
    """
    output = Output(spark, output_dir)
    if history_dir:
        periods = spark.read.parquet(
            resolve_current_version(Folder(spark, history_dir)).path
        )
    elif (
        _last_delivery_in_history(output)
        == _get_input_table_state(spark, input_dir, "topup_listings").tag
    ):
        periods = output.read(HISTORY)
    else:
        periods = offer_price_history(spark, input_dir, output.folder.path)
    lookups = read_table(spark, input_dir, "price_lookups")
    return output.write(
        "prices_on_dates", price_history.prices_on_dates(lookups, periods)
    )


def repeat_offer_price_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a mix-adjusted price index per city from offers seen in consecutive months."""
    return price_history.compute_repeat_offer_index(
        read_table(spark, input_dir, "topup_listings")
    )


def row_accounting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile row counts across deduplication, the merge and each cleaning rule."""
    return profiling.row_accounting(*_read_existing_and_scraped(spark, input_dir))


def approx_distinct_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct offer count per city and month without deduplicating the rows."""
    return profiling.approx_distinct_offers(
        read_table(spark, input_dir, "topup_listings")
    )


def _get_or_create_offer_table(input_dir: str, output: Output) -> OfferTable:
    """Return the merged listings table, initializing it from the input listings if missing."""
    table = OfferTable(output[MERGED], MERGED_LISTING)
    if output[MERGED].current_tag() is None:
        listings_state = _get_input_table_state(output.spark, input_dir, "listings")
        deduplicated = merging.dedup_by_url(
            read_table(output.spark, input_dir, "listings")
        )
        initial = deduplicated.withColumn("origin", lit(merging.EXISTING))
        table.start(initial, listings_state.size_bytes, listings_state.tag)
    return table


def _last_delivery_in_history(output: Output) -> str | None:
    """Return the tag of the last batch applied to the price history.

    Return None if the history is missing or lags the sightings table after an interrupted run.
    """
    latest = next(output[SIGHTINGS].newest_first(), None)
    return (
        latest.tag
        if latest and output[HISTORY].current_tag() == latest.folder.name
        else None
    )


def _get_input_table_state(
    spark: SparkSession, input_dir: str, name: str
) -> TableState:
    return get_table_state(spark, table_path(spark, input_dir, name))


def _read_existing_and_scraped(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "listings"), read_table(
        spark, input_dir, "topup_listings"
    )
