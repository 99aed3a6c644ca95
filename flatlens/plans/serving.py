"""Jobs that match batches of requests against a reusable index of prepared listings.

The prepared listings are stored in the output folder. Each job first checks them against the files
of the listing table and rebuilds them if the table has changed. That table is read from the input
folder, or from ``listings_dir``, e.g. the ``merged_listings`` table that top-ups add to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flatlens.functions.utc import utc_month
from flatlens.operators import budgets, comparables, valuation
from flatlens.operators.merging import union_batches
from flatlens.operators.nearest import ADDRESS, TileIndex, fetch_listings
from flatlens.operators.scoring import PriceModel
from flatlens.operators.staging import (
    StagedTable,
    checkpointed,
    run_concurrently,
    stage,
)
from flatlens.plans import offers
from flatlens.sources.bundle import read_model
from flatlens.sources.output import Output
from flatlens.sources.prepared import PreparedListings
from flatlens.sources.tables import read_table, table_path
from flatlens.sources.versions import Folder, resolve_current_version

_REQUESTS = ("valuation_requests", "budget_requests")
_LISTING = ["origin", "ingest_seq", "url", "area_m2", "price"]


def prepare_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    listings_dir: str | None = None,
) -> DataFrame:
    """Build the search index of clean listings if missing or stale, and return counts per city."""
    prepared = PreparedListings(Output(spark, output_dir))
    tiles = prepared.renewed(
        _resolve_listings_path(spark, input_dir, listings_dir)
    ).tiles
    return tiles.groupBy("city").agg(
        F.sum("n").alias("n"), F.sum("n_linked").alias("n_linked")
    )


def answer_request_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    listings_dir: str | None = None,
) -> DataFrame:
    """Match the input valuation and budget requests against the prepared listings."""
    output = Output(spark, output_dir)
    model = read_model(spark, input_dir, bundle_dir)
    index = PreparedListings(output).renewed(
        _resolve_listings_path(spark, input_dir, listings_dir)
    )
    batch = (read_table(spark, input_dir, name) for name in _REQUESTS)
    return output.write(
        "answers", _answer_requests(*batch, model, stage(model.labels), index)
    )


def serve_prepared_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Answer requests in quarterly batches, merging the top-up listings at midyear.

    Each quarter's answers are written to a separate table. The listings are prepared twice: before
    Q1, and again in Q3 when the change to the listing table is detected.
    """
    output = Output(spark, output_dir)
    model = read_model(spark, input_dir, bundle_dir)
    prepared = PreparedListings(output)
    listings_path = table_path(spark, input_dir, "listings")
    quarter_col = F.quarter(utc_month("requested_at"))
    quarterly_answers = []
    labels = stage(model.labels)
    for quarter in range(1, 5):
        if (
            quarter == 3
            and not offers.topup_merge(spark, input_dir, output.folder.path).isEmpty()
        ):
            listings_path = output[offers.MERGED].current().path
        batch = (
            read_table(spark, input_dir, name).filter(quarter_col == quarter)
            for name in _REQUESTS
        )
        answers = _answer_requests(
            *batch, model, labels, prepared.renewed(listings_path)
        )
        columns = [
            *answers.columns[:3],
            lit(quarter).alias("batch_no"),
            "city",
            *_LISTING,
        ]
        quarterly_answers.append(
            output.write(f"answers_of_quarter_{quarter}", answers.select(columns))
        )
    return union_batches(*quarterly_answers)


def _resolve_listings_path(
    spark: SparkSession, input_dir: str, listings_dir: str | None
) -> str:
    if listings_dir:
        return resolve_current_version(Folder(spark, listings_dir)).path
    return table_path(spark, input_dir, "listings")


def _answer_requests(
    valuation_df: DataFrame,
    budget_df: DataFrame,
    model: PriceModel,
    labels: StagedTable,
    index: TileIndex,
) -> DataFrame:
    """Return comparables for valid valuation requests and a listing per budget recommendation.

    Both searches return only index addresses; the listings are then fetched in a single lookup.
    """

    def find_comparables() -> DataFrame:
        valid_df = valuation.filter_valid(
            valuation.validate_requests(valuation_df, labels)
        )
        estimates = valuation.estimate_price(valid_df, model.forest)
        return comparables.nearest_flats(estimates, index, ADDRESS)

    def find_budget_matches() -> DataFrame:
        valid_df = valuation.filter_valid(budgets.validate_budgets(budget_df))
        valid_df = checkpointed(valid_df.select("request_id", "budget", "rooms"))
        closest_df = budgets.closest_affordable_listing(
            budgets.recommend_cities(valid_df, model), index, ADDRESS
        )
        return budgets.join_results_to_requests(
            valid_df,
            closest_df.select(*budgets.BUDGET_QUERY_KEYS, "rank", "city", "listing.*"),
        )

    search_results = run_concurrently(
        valuation_df.sparkSession, find_comparables, find_budget_matches
    )
    matches = union_batches(
        *(
            df.select(
                lit(kind).alias("request_kind"), "request_id", "rank", "city", *ADDRESS
            )
            for kind, df in zip(("valuation", "budget"), search_results)
        )
    )
    return fetch_listings(matches, index, _LISTING).drop(*ADDRESS)
