"""End-to-end refresh pipeline, from stored pages to a new model, resumable between stages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, xxhash64

from flatlens.operators.boosting import BoostingSettings
from flatlens.operators.cleaning import clean_for_serving
from flatlens.operators.crawl import CRAWL_ORDER
from flatlens.operators.features import encode_labels
from flatlens.operators.market import LOCATION, neighborhood_medians
from flatlens.operators.merging import merge_insert_only
from flatlens.operators.staging import run_concurrently
from flatlens.operators.valuation import price_default_flat
from flatlens.plans.inputs import read_full_crawl_offers, read_topup_flats
from flatlens.plans.modelling import TrainingData, no_predictions, train_and_export
from flatlens.schemas import RECORD_COLUMNS
from flatlens.sources import csv_files
from flatlens.sources.bundle import BUNDLE, load_model_bundle
from flatlens.sources.csv_files import CITY_CSVS, COMBINED_CSV
from flatlens.sources.output import Output
from flatlens.sources.tables import read_table

log = logging.getLogger(__name__)

INGESTED = "refresh_ingested"
MERGED = "refresh_merged"
CLEAN = "refresh_clean"
PRICES = "default_flat_prices"


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Ingest, merge top-ups, clean, retrain, export, and price the default flat in every location.

    Each stage publishes one output, tagged with the refresh number. After an interruption, the next
    run reuses that number and skips stages already tagged with it; after a completed refresh, it
    increments the number. The CSV exports run concurrently with cleaning and training.
    """
    output = Output(spark, output_dir)
    tag = f"refresh-{int((output[PRICES].current_tag() or '0').removeprefix('refresh-')) + 1}"
    combined_export = output.export(COMBINED_CSV)
    city_export = output.export(CITY_CSVS)

    def ingest_listings() -> None:
        output.write(
            INGESTED,
            read_full_crawl_offers(spark, input_dir).select(*RECORD_COLUMNS),
            tag,
        )

    def merge_topups() -> None:
        merged = merge_insert_only(
            output.read(INGESTED), read_topup_flats(spark, input_dir), CRAWL_ORDER
        )
        output.write(MERGED, merged.select(*RECORD_COLUMNS), tag)

    def export_combined_csv() -> None:
        csv_files.write_combined_csv(output.read(MERGED), combined_export, tag)

    def export_city_csvs() -> None:
        city_slugs = read_table(spark, input_dir, "city_slugs")
        csv_files.write_city_csvs(output.read(MERGED), city_slugs, city_export, tag)

    def clean_listings() -> None:
        # URLs are deduplicated by now, so their hash can be the train/test split key. Empty
        # neighborhood names become null for consistency with the CSVs.
        keyed_listings = output.read(MERGED).withColumns(
            {
                "ingest_seq": xxhash64("url"),
                "neighborhood": nullif("neighborhood", lit("")),
            }
        )
        output.write(CLEAN, clean_for_serving(keyed_listings), tag)

    def train_model() -> None:
        training_data = TrainingData.prepare(output.read(CLEAN))
        if not training_data.is_empty:
            train_and_export(training_data, settings, output[BUNDLE], tag)

    def estimate_prices() -> None:
        medians = neighborhood_medians(output.read(CLEAN), min_listings=1)
        if output[BUNDLE].current_tag() == tag:
            model = load_model_bundle(output[BUNDLE])
            estimates = price_default_flat(
                encode_labels(medians, model.labels), model.forest
            )
        else:
            estimates = no_predictions(medians, "estimate")
        columns = [*LOCATION, col("n").alias("listings"), "median_ppm2", "estimate"]
        output.write(PRICES, estimates.select(columns), tag)

    stage_outputs = {
        ingest_listings: output[INGESTED],
        merge_topups: output[MERGED],
        export_combined_csv: combined_export,
        export_city_csvs: city_export,
        clean_listings: output[CLEAN],
        train_model: output[BUNDLE],
        estimate_prices: output[PRICES],
    }

    def run_stages(*stages: Callable[[], None]) -> None:
        for stage in stages:
            if stage_outputs[stage].current_tag() == tag:
                log.info(
                    "%s: %s is already done", tag, stage_outputs[stage].folder.name
                )
            else:
                stage()

    run_stages(ingest_listings, merge_topups)
    run_concurrently(
        spark,
        lambda: run_stages(export_combined_csv, export_city_csvs),
        lambda: run_stages(clean_listings, train_model),
    )
    # The prices table marks the refresh as complete, so write it only after the exports finish too.
    run_stages(estimate_prices)
    return output.read(PRICES)
