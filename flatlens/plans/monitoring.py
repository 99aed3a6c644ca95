"""Performance monitoring and explainability for the stored model on current listings.

The model is loaded from the bundle at ``bundle_dir`` if given, otherwise from the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlens.operators import audits, evaluation, explanation, features
from flatlens.operators.cleaning import filter_valid_listings
from flatlens.operators.merging import deduplicate_deliveries
from flatlens.operators.scoring import Forest
from flatlens.operators.valuation import price_default_flat
from flatlens.plans.preparation import clean_for_serving
from flatlens.sources.bundle import (
    BUNDLE,
    load_model_bundle,
    read_model,
    save_model_bundle,
)
from flatlens.sources.output import Output
from flatlens.sources.tables import read_table


def actual_vs_predicted(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compare the stored model's prediction with the asking price of every clean listing."""
    return evaluation.actual_vs_predicted(
        _load_scored_listings(spark, input_dir, bundle_dir)
    )


def regression_metrics(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's mean absolute error, R-squared and mean percentage error."""
    return evaluation.regression_metrics(
        _load_scored_listings(spark, input_dir, bundle_dir)
    )


def error_by_city(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's error per city, plus an overall row."""
    return evaluation.error_by_city(_load_scored_listings(spark, input_dir, bundle_dir))


def error_by_tree_count(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's error after each tree, to help choose the number of trees."""
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    feature_rows = features.assemble_features(
        clean_for_serving(spark, input_dir), model.labels
    )
    return evaluation.error_by_tree_count(feature_rows, model)


def residuals_by_price_band(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's bias and error spread per price band."""
    return evaluation.residuals_by_price_band(
        _load_scored_listings(spark, input_dir, bundle_dir)
    )


def underpriced_listings(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Find the 20 listings per city priced furthest below the model's prediction."""
    return evaluation.underpriced_listings(
        _load_scored_listings(spark, input_dir, bundle_dir)
    )


def model_drift_by_month(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Track the stored model's error and coverage by month, to detect when it needs retraining."""
    scraped = deduplicate_deliveries(
        filter_valid_listings(read_table(spark, input_dir, "topup_listings"))
    )
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    return evaluation.drift_by_month(scraped, model)


def unseen_locations(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """List the locations that the stored model cannot price, and those without listings."""
    model = read_model(spark, input_dir, bundle_dir, without=["trees"])
    listings = clean_for_serving(spark, input_dir)
    return features.unseen_locations(listings, model.labels, model.catalog)


def indistinct_neighborhoods(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """List the neighborhoods the stored model cannot distinguish, and how their prices differ."""
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    return audits.indistinct_neighborhoods(clean_for_serving(spark, input_dir), model)


def shap_values(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute the exact SHAP values of the six features for every listing."""
    explanations = explanation.shap_values(
        *_load_features_and_forest(spark, input_dir, bundle_dir)
    )
    return explanations.select("ingest_seq", *explanation.EXPLANATION_COLUMNS)


def shap_importance(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Rank the stored model's features by mean absolute SHAP value."""
    cells = explanation.explain_cells(
        *_load_features_and_forest(spark, input_dir, bundle_dir)
    )
    return explanation.shap_importance(cells, col("weight"))


def shap_points(
    spark: SparkSession, input_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Pair each SHAP value with its feature value, to show the direction of the price effect."""
    explanations = explanation.shap_values(
        *_load_features_and_forest(spark, input_dir, bundle_dir)
    )
    return explanation.shap_points(explanations)


def model_bundle_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stored model as a bundle, reload it and price the default flat at every location."""
    bundle = Output(spark, output_dir)[BUNDLE]
    save_model_bundle(read_model(spark, input_dir), bundle)
    model = load_model_bundle(bundle)
    return price_default_flat(model.places.rows, model.forest).select(
        "city", "neighborhood", "list_pos", "city_enc", "neighborhood_enc", "estimate"
    )


def _load_scored_listings(
    spark: SparkSession, input_dir: str, bundle_dir: str | None
) -> DataFrame:
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    return evaluation.score_listings(clean_for_serving(spark, input_dir), model)


def _load_features_and_forest(
    spark: SparkSession, input_dir: str, bundle_dir: str | None
) -> tuple[DataFrame, Forest]:
    model = read_model(spark, input_dir, bundle_dir, without=["catalog"])
    listings = clean_for_serving(spark, input_dir)
    return features.assemble_features(listings, model.labels), model.forest
