"""Jobs that ingest listings from crawled pages and CSV exports, and export them as CSV.

CSV input comes from the files at ``csv_path`` if given, otherwise from ``listing_csv_lines``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, xxhash64

from flatlens.operators import merging, profiling
from flatlens.operators.crawl import CRAWL_ORDER
from flatlens.operators.staging import checkpointed, run_concurrently, stage
from flatlens.plans.inputs import (
    read_full_crawl_offers,
    read_parsed_csv_lines,
    read_topup_flats,
)
from flatlens.schemas import RECORD_COLUMNS
from flatlens.sources import csv_files, csv_lines
from flatlens.sources.csv_files import CITY_CSVS, COMBINED_CSV
from flatlens.sources.output import Output
from flatlens.sources.tables import read_table


def ingest_listing_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse full-crawl pages into deduplicated listings and export combined and per-city CSVs.

    Also reports the row counts, the null rate per column and the rows per city. Nothing is written
    if the pages contain no flats.
    """
    offers = stage(read_full_crawl_offers(spark, input_dir), before=F.sum("sightings"))
    listings = offers.rows.select(*RECORD_COLUMNS)
    if not offers.count:
        return listings
    output = Output(spark, output_dir)
    city_slugs = read_table(spark, input_dir, "city_slugs")
    (exported, _), *_ = run_concurrently(
        spark,
        lambda: csv_files.export_csvs(listings, city_slugs, output),
        lambda: output.write("ingest_null_profile", profiling.null_profile(listings)),
        lambda: output.write("ingest_rows_per_city", listings.groupBy("city").count()),
    )
    before = offers.metrics["before"]
    after = offers.count
    output.report("ingest_counts", before=before, after=after, removed=before - after)
    return exported


def topup_from_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Merge flats from top-up crawls into the CSV listings (insert-only) and re-export them.

    The output is left unchanged if there are no existing rows or no new rows.
    """
    output = Output(spark, output_dir)
    # The CSV input may be this job's own export, left partially replaced by an earlier run.
    csv_files.recover_csv_exports(output)
    lines = read_parsed_csv_lines(spark, input_dir, csv_path)
    existing = csv_lines.accepted_lines(lines)
    new = read_topup_flats(spark, input_dir)
    merged = stage(
        merging.merge_insert_only(existing, new, ["line_id", *CRAWL_ORDER]),
        **merging.merge_totals(),
    )
    listings = merged.rows.select(*RECORD_COLUMNS)
    if not (merged.metrics["existing"] and merged.metrics["new"]):
        return listings.filter(lit(False))
    city_slugs = read_table(spark, input_dir, "city_slugs")
    # Write the rejects first, since the export may overwrite the files they are read from.
    output.write("csv_rejects", csv_lines.rejected_lines(lines))
    exported, _ = csv_files.export_csvs(listings, city_slugs, output)
    output.report("topup_counts", **merged.metrics)
    return exported


def read_listings_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Import the CSV exports into the ``listings`` table and quarantine malformed lines."""
    lines = read_parsed_csv_lines(spark, input_dir, csv_path)
    written = Output(spark, output_dir).write_all(
        listings=lambda: csv_lines.accepted_lines(lines).withColumnRenamed(
            "line_id", "ingest_seq"
        ),
        csv_rejects=lambda: csv_lines.rejected_lines(lines),
    )
    return written["listings"].drop("ingest_seq")


def csv_rejects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Quarantine malformed CSV lines, and count accepted and rejected lines per file."""
    lines = read_parsed_csv_lines(spark, input_dir, csv_path)
    written = Output(spark, output_dir).write_all(
        csv_rejects=lambda: csv_lines.rejected_lines(lines),
        lines_per_file=lambda: csv_lines.lines_per_file(lines),
    )
    return written["csv_rejects"]


def write_listings_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all listings as one CSV output, and return the rows read back from it."""
    target = Output(spark, output_dir).export(COMBINED_CSV)
    return csv_files.write_combined_csv(
        read_table(spark, input_dir, "listings"), target
    )


def write_listings_by_city(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one CSV output per city, and return per-city statistics of the rows read back."""
    target = Output(spark, output_dir).export(CITY_CSVS)
    listings, city_slugs = (
        read_table(spark, input_dir, x) for x in ("listings", "city_slugs")
    )
    written = csv_files.write_city_csvs(listings, city_slugs, target, keep_others=True)
    return written.groupBy("city", "file_slug").agg(
        *_counts(), F.max("price").alias("max_price")
    )


def publish_csv_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the offers as CSV at fixed paths, before and after the top-up, and count each export.

    The paths are ``listings_csv`` and ``listings_by_city/file_slug=NAME`` in the output directory.
    Each release's counts come from reading the files back. Empty releases are skipped.
    """
    existing, scraped, city_slugs = (
        read_table(spark, input_dir, name)
        for name in ("listings", "topup_listings", "city_slugs")
    )
    output = Output(spark, output_dir)
    merged = stage(
        merging.merge_insert_only(existing, scraped, is_stored=True),
        cities=csv_files.city_sizes(),
        **merging.merge_totals(),
    )
    city_sizes = merged.metrics["cities"]
    releases = [merged.rows.filter(col("origin") == merging.EXISTING), merged.rows]
    n_releases = bool(merged.metrics["existing"]) * (1 + bool(merged.metrics["new"]))

    schema = "release_no int, scope string, file_slug string, n long, n_priced long, n_urls long"
    stats = spark.createDataFrame([], schema)
    for release_no, offers in enumerate(releases[:n_releases], start=1):
        combined, per_city = csv_files.export_csvs(
            offers, city_slugs, output, city_sizes
        )
        exports = merging.union_batches(
            combined.withColumns({"scope": lit("combined"), "file_slug": lit("all")}),
            per_city.withColumn("scope", lit("city")),
        )
        stats = stats.unionByName(
            _count_exports(exports).withColumn("release_no", lit(release_no))
        )
    return stats


def _count_exports(records: DataFrame) -> DataFrame:
    """Materialize ``_counts`` for the current contents of each export.

    Distinct hashes imply distinct URLs, so the full URLs are shuffled only if an export contains
    a duplicate hash.
    """
    group_keys = ["scope", "file_slug"]
    count_cols = {"n": "*", "n_priced": "price", "n_urls": "url"}
    per_hash = records.groupBy(*group_keys, _url_hash()).agg(
        *(count(column).alias(name) for name, column in count_cols.items())
    )
    totals = per_hash.groupBy(group_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.max("n_urls").alias("alike"),
    )
    staged_totals = stage(totals, in_doubt=count_if(col("alike") > 1))
    if staged_totals.metrics["in_doubt"]:
        return checkpointed(records.groupBy(group_keys).agg(*_counts()))
    return staged_totals.rows.drop("alike")


def _url_hash() -> Column:
    return xxhash64("url")


def _counts() -> list[Column]:
    url_count = count_distinct("url").alias("n_urls")
    return [count("*").alias("n"), count("price").alias("n_priced"), url_count]
