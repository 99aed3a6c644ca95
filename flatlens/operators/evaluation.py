"""Evaluate predictions against asking prices. All errors are in currency units unless noted."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    log1p,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from flatlens.functions.numbers import round_down
from flatlens.functions.utc import utc_month
from flatlens.operators.features import assemble_features
from flatlens.operators.leaf_index import LeafIndex
from flatlens.operators.quantiles import exact_quantiles
from flatlens.operators.ranking import add_row_number, top_k
from flatlens.operators.scoring import PriceModel, feature_columns
from flatlens.operators.staging import stage
from flatlens.schemas import FEATURES


def score_listings(clean_listings: DataFrame, model: PriceModel) -> DataFrame:
    """Add features and a ``predicted`` price, keeping only locations known to the model."""
    return assemble_features(clean_listings, model.labels).withColumn(
        "predicted", model.forest.price()
    )


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """Return the accuracy chart's points with ``axis_max``, the largest value on either axis."""
    points = stage(
        scored.select("ingest_seq", "city", "price", "predicted"),
        axis_max=F.max(greatest("price", "predicted")),
    )
    return points.rows.withColumn(
        "axis_max", lit(points.metrics["axis_max"]).cast("double")
    )


def regression_metrics(scored: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, MAE, R-squared and MAPE over rows with a prediction."""
    price = when(col("predicted").isNotNull(), col("price"))
    unexplained_variance_ratio = try_divide(avg(_error() * _error()), var_pop(price))
    return scored.groupBy(*group_keys).agg(
        count(price).alias("n"),
        _mae().alias("mae"),
        when(F.min(price) < F.max(price), 1 - unexplained_variance_ratio).alias("r2"),
        _mape().alias("mape_pct"),
    )


def error_by_tree_count(feature_rows: DataFrame, model: PriceModel) -> DataFrame:
    """Compute error metrics for the model truncated after each tree, in a single scan."""
    forest_broadcast = model.forest.shared

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = LeafIndex(*forest_broadcast.value)
        sums = np.zeros((4, index.reachable[0].shape[1]))
        for batch in batches:
            prices, *features = map(np.asarray, batch.columns)
            for block, leaves in index.leaves(index.cells(features)):
                log_predictions = index.values.take(leaves).cumsum(axis=1)
                price = prices[block, None]
                abs_errors = np.abs(np.expm1(log_predictions) - price)
                sums[0] += len(price)
                squared_log_errors = (log_predictions - np.log1p(price)) ** 2
                sums[1:] += np.sum(
                    [squared_log_errors, abs_errors, abs_errors / price], axis=1
                )
        n_trees = np.arange(1, sums.shape[1] + 1, dtype=np.int32)
        yield pa.record_batch(
            [n_trees, *sums], ["n_trees", "n", "squares", "misses", "shares"]
        )

    partial_sums = (
        feature_rows.select("price", *feature_columns())
        .toDF("price", *FEATURES)
        .mapInArrow(
            sum_partition_errors,
            "n_trees int, n double, squares double, misses double, shares double",
        )
    )
    msle, mae, mape = (
        try_divide(F.sum(name), F.sum("n")) for name in ("squares", "misses", "shares")
    )
    errors = partial_sums.groupBy("n_trees").agg(
        F.sum("n").cast("long").alias("n"),
        sqrt(msle).alias("rmse_log"),
        mae.alias("mae"),
        (100 * mape).alias("mape_pct"),
    )
    trees = add_row_number(model.trees.select("tree_id"), [], ["tree_id"], "n_trees")
    return (
        trees.join(errors, "n_trees", "left")
        .fillna({"n": 0})
        .select("tree_id", *errors.columns)
    )


def mae_per_city_and_overall(scored: DataFrame, **errors: Column) -> DataFrame:
    """Compute each error column's MAE per city, plus an overall row even for empty input."""
    sums = scored.groupBy("city").agg(
        count("*").alias("n"),
        *(F.sum(F.abs(error)).alias(name) for name, error in errors.items()),
    )
    # A rollup of empty input has no grand total row, so add a null city with n = 0 to force one.
    placeholder_row = scored.sparkSession.range(1).toDF("n")
    return (
        sums.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("city")
        .agg(
            (grouping("city") == 1).alias("is_total"),
            F.sum("n").alias("n"),
            *(try_divide(F.sum(name), F.sum("n")).alias(name) for name in errors),
        )
        .filter(col("is_total") | (col("n") > 0))
        .select(
            "is_total", coalesce("city", lit("Overall")).alias("city"), "n", *errors
        )
    )


def error_by_city(scored: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return the integer-truncated MAE overall and per city with at least ``min_rows`` rows."""
    is_total = col("is_total")
    city_errors = (
        mae_per_city_and_overall(scored, mae=_error())
        .filter(is_total | (col("n") >= min_rows))
        .withColumn("mae", col("mae").cast("long"))
    )
    ranked = add_row_number(city_errors, ["is_total"], ["mae", "city"])
    return ranked.withColumn("rank", when(~is_total, col("rank")))


def residuals_by_price_band(
    scored: DataFrame, band_width: int = 500_000, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute residual bias and dispersion per price band; ``n_under`` counts underestimates."""
    return scored.groupBy(
        *group_keys, round_down(col("price"), band_width).alias("band_start")
    ).agg(
        count("*").alias("n"),
        avg(_error()).alias("mean_error"),
        _mae().alias("mae"),
        stddev_samp(_error()).alias("error_std"),
        stddev_samp(log1p("predicted") - log1p("price")).alias("log_error_std"),
        count_if(_error() < 0).alias("n_under"),
    )


def error_factors(
    scored: DataFrame, tail_fraction: float = 0.1, min_rows: int = 10
) -> DataFrame:
    """Compute price-to-prediction ratio quantiles per city with at least ``min_rows`` rows.

    ``tail_fraction`` of the asking prices fall below ``low`` times the prediction, and the same
    fraction fall above ``high`` times the prediction.
    """
    ratios = stage(
        scored.select("city", try_divide("price", "predicted").alias("ratio"))
    ).rows
    factors = exact_quantiles(
        ratios, ["city"], "ratio", {"low": tail_fraction, "high": 1 - tail_fraction}
    )
    return factors.filter(col("n") >= min_rows).drop("n")


def underpriced_listings(scored: DataFrame, k: int = 20) -> DataFrame:
    """Return each city's ``k`` most underpriced listings with a URL, relative to the prediction."""
    columns = ["ingest_seq", "url", "area_m2", "price", "predicted"]
    offers = scored.filter(col("url").isNotNull()).select(
        "city", *columns, try_divide("price", "predicted").alias("price_ratio")
    )
    ranked = top_k(offers, ["city"], ["price_ratio", "ingest_seq"], k)
    return ranked.filter(col("price_ratio") < 1).select(
        "city", "rank", *columns, "price_ratio"
    )


def drift_by_month(clean_listings: DataFrame, model: PriceModel) -> DataFrame:
    """Compute clean and scored row counts and model error metrics per scrape month."""
    input_columns = [
        "city",
        "neighborhood",
        "price",
        "area_m2",
        "rooms",
        "floor",
        "is_private_owner",
    ]
    staged = stage(
        clean_listings.select(
            utc_month("scraped_at").alias("month_start"), *input_columns
        )
    ).rows
    monthly_metrics = (
        score_listings(staged, model)
        .groupBy("month_start")
        .agg(
            count("*").alias("n_scored"),
            _mae().alias("mae"),
            _mape().alias("mape_pct"),
            avg(try_divide("price", "predicted")).alias("mean_ratio"),
        )
    )
    monthly_counts = staged.groupBy("month_start").agg(count("*").alias("n_clean"))
    return monthly_counts.join(monthly_metrics, "month_start", "left").fillna(
        {"n_scored": 0}
    )


def _error() -> Column:
    return col("predicted") - col("price")


def _mae() -> Column:
    return avg(F.abs(_error()))


def _mape() -> Column:
    return 100 * avg(F.abs(_error()) / col("price"))
