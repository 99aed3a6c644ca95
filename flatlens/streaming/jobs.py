"""Streaming jobs. Each processes all available data, stops, and returns its output table.

When rerun with the same output folder, a job resumes from its checkpoint. Late data is never
dropped, and results are unaffected by arrival order, duplicate rows or restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from flatlens.functions.utc import utc_day, utc_hour
from flatlens.operators import merging, valuation
from flatlens.operators.cleaning import RULES, clean_for_serving, unit_price
from flatlens.operators.crawl import decode_target_pages
from flatlens.operators.extraction import deduplicate_fetches, extract_page_payload
from flatlens.operators.joins import broadcast_if_small
from flatlens.operators.market import city_median_unit_price
from flatlens.session import PAGE_DECODING_SETTINGS, set_if_unset
from flatlens.sources.bundle import read_model
from flatlens.sources.output import Output
from flatlens.sources.tables import read_table
from flatlens.streaming.keyed_table import KeyedTable
from flatlens.streaming.page_ingest import LiveListings
from flatlens.streaming.running import read_static_as_stream, read_stream, run_available


def stream_page_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the deduplicated listing table up to date as search pages arrive."""
    output = Output(spark, output_dir)
    pages_df = _read_page_stream(spark, input_dir, output)
    decoded_df = decode_target_pages(
        pages_df, read_table(spark, input_dir, "crawl_targets")
    )
    listings = LiveListings(output)
    writer = decoded_df.writeStream.foreachBatch(listings.apply)
    run_available(spark, writer, output.folder / "live_listings_checkpoint")
    return listings.read()


def stream_topup_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each scraped offer that is not already in the listings, exactly once.

    Existing listing URLs are loaded into the state store once and indexed by hash. After that,
    each micro-batch only looks up its own URLs.
    """
    output = Output(spark, output_dir)
    existing_urls_df = read_static_as_stream(spark, input_dir, "listings").select("url")
    scraped_df = read_stream(spark, input_dir, "topup_listings", output).drop(
        "batch_id"
    )
    additions = KeyedTable(output["additions"], scraped_df.schema, ["url"])

    def insert_new_offers(batch_df: DataFrame, batch_id: int) -> None:
        additions.apply(batch_df.filter(col("origin") == merging.NEW), batch_id)

    writer = merging.merge_insert_only(
        existing_urls_df, scraped_df
    ).writeStream.outputMode("update")
    run_available(
        spark,
        writer.foreachBatch(insert_new_offers),
        output.folder / "additions_checkpoint",
    )
    return additions.read()


def stream_valuations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score each valuation request once, with its estimate and deviation from the city median."""
    output = Output(spark, output_dir)
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    serving_df = clean_for_serving(read_table(spark, input_dir, "listings"))
    medians_df = broadcast_if_small(city_median_unit_price(serving_df))
    requests_df = read_stream(spark, input_dir, "valuation_requests", output)
    validated_df = valuation.validate_requests(requests_df, model.labels)
    valuations_df = valuation.estimate_vs_city_median(
        valuation.estimate_price(validated_df, model.forest), medians_df
    ).select(
        "request_id",
        (col("status") == "ok").alias("is_valid"),
        "estimate",
        "estimate_ppm2",
        "delta_pct",
    )
    sink_path = (output.folder / "answers").path
    writer = valuations_df.writeStream.format("parquet").option("path", sink_path)
    run_available(spark, writer, output.folder / "answers_checkpoint")
    return spark.read.schema(valuations_df.schema).parquet(sink_path)


def stream_daily_city_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily observation counts and unit price statistics per city from scraped rows."""
    output = Output(spark, output_dir)
    scraped_df = read_stream(spark, input_dir, "topup_listings", output)
    observations_df = scraped_df.select(
        "ingest_seq",
        "city",
        utc_day("scraped_at").alias("scrape_day"),
        when(RULES.is_clean(), unit_price()).alias("ppm2"),
    )
    keys = ["city", "scrape_day"]
    daily_df = (
        merging.deduplicate_deliveries(observations_df)
        .groupBy(keys)
        .agg(
            count("*").alias("sightings"),
            count("ppm2").alias("n_clean"),
            avg("ppm2").alias("mean_ppm2"),
            F.min("ppm2").alias("min_ppm2"),
            F.max("ppm2").alias("max_ppm2"),
        )
    )
    return _upsert_aggregates(daily_df, keys, output, "daily_city_prices")


def stream_crawl_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly crawl metrics to detect failed fetches, bot checks and page format changes."""
    output = Output(spark, output_dir)
    pages_df = _read_page_stream(spark, input_dir, output)
    fetches_df = extract_page_payload(pages_df).select(
        "fetch_id", utc_hour("fetched_at").alias("hour_start"), "status", "n_flats"
    )
    keys = ["hour_start", "status"]
    hourly_df = (
        deduplicate_fetches(fetches_df)
        .groupBy(keys)
        .agg(count("*").alias("fetches"), F.sum("n_flats").alias("flats"))
    )
    share = col("fetches") / F.sum("fetches").over(Window.partitionBy("hour_start"))
    return _upsert_aggregates(hourly_df, keys, output, "crawl_health").withColumn(
        "share", share
    )


def _read_page_stream(spark: SparkSession, input_dir: str, output: Output) -> DataFrame:
    """Read the page stream, applying page decoding defaults to any unset session configs."""
    set_if_unset(spark, PAGE_DECODING_SETTINGS)
    return read_stream(spark, input_dir, "listing_pages", output)


def _upsert_aggregates(
    aggregates_df: DataFrame, keys: Sequence[str], output: Output, name: str
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation into a keyed table."""
    table = KeyedTable(output[name], aggregates_df.schema, keys)
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(table.apply)
    run_available(output.spark, writer, output.folder / f"{name}_checkpoint")
    return table.read()
