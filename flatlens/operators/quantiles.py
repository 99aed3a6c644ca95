"""Exact quantiles of groups that are too large to sort or hold in one task.

Spark's ``percentile`` collects every distinct value of a group in one reducer's memory. This module
instead builds a histogram over narrow value ranges (spans). Cumulative counts identify the few
spans that contain the target positions, and only those are refined until each is a single value.
The table is scanned two or three times and never shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, log1p, signum, try_divide, when

from flatlens.operators.joins import (
    ROWS_PER_SALT,
    SALT,
    join_null_safe,
    salt_skewed_keys,
)
from flatlens.operators.staging import StagedTable, stage

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

BUCKETS_PER_LOG_UNIT = 256
SLICES_PER_SPAN = 16_384
SORT_LIMIT = 250_000


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
    weight: str | None = None,
    coarse: DataFrame | None = None,
) -> DataFrame:
    """Compute the count ``n`` and named, linearly interpolated quantiles of ``column`` per group.

    Only finite values are used; groups without any are omitted. No task sorts more than
    ``sort_limit`` values of one span. ``weight`` names an optional frequency weight column. To skip
    the first scan, pass ``build_coarse_histogram`` output for the same or a finer grouping as
    ``coarse``.
    """
    bucketed = _assign_buckets(df, by, column, weight)
    coarse = (
        build_coarse_histogram(df, by, column, weight) if coarse is None else coarse
    )
    positions = {name: (col("n") - 1) * float(p) for name, p in quantiles.items()}
    contains_target = reduce(
        or_,
        (
            _span_contains(floor(p)) | _span_contains(ceil(p))
            for p in positions.values()
        ),
    )
    max_unresolved_size = F.max(when(col("_lo") < col("_hi"), col("_size")))

    spans = _build_initial_spans(coarse, by).filter(contains_target)
    while True:
        staged = stage(spans, largest=max_unresolved_size)
        if staged.metrics["largest"] is None:
            spans = staged.rows
            break
        spans = _split_spans(bucketed, staged, by, sort_limit).filter(contains_target)
        if staged.metrics["largest"] <= sort_limit:
            break
    return spans.groupBy(*by, "n").agg(
        *(_value_at(p).alias(name) for name, p in positions.items())
    )


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    output_col: str,
    coarse: DataFrame | None = None,
) -> DataFrame:
    """Compute the count ``n`` and the median of ``column`` (as ``output_col``) per group."""
    return exact_quantiles(df, by, column, {output_col: 0.5}, coarse=coarse)


def build_coarse_histogram(
    df: DataFrame, by: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Aggregate finite values to ``total``, ``low`` and ``high`` per group and log ``bucket``."""
    histogram = (
        _assign_buckets(df, by, column, weight)
        .groupBy(*by, "_bucket")
        .agg(*_span_aggregates())
    )
    return histogram.toDF(*by, "bucket", "total", "low", "high")


def _assign_buckets(
    df: DataFrame, by: Sequence[str], column: str, weight: str | None
) -> DataFrame:
    value = col("_value")
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    frequency = (col(weight) if weight else lit(1)).alias("_times")
    return (
        df.select(*by, col(column).cast("double").alias("_value"), frequency)
        .filter(F.abs(value) < float("inf"))
        .withColumn("_bucket", bucket)
    )


def _span_aggregates() -> list[Column]:
    size = F.sum("_times").alias("_size")
    return [size, F.min("_value").alias("_lo"), F.max("_value").alias("_hi")]


def _build_initial_spans(coarse: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build one span per logarithmic bucket; ``_start`` counts the group's values below it."""
    window = Window.partitionBy(*by).orderBy("_bucket")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "_start": F.sum("_size").over(window) - col("_size"),
        "n": F.sum("_size").over(full_window),
    }
    aggs = (
        F.sum("total").alias("_size"),
        F.min("low").alias("_lo"),
        F.max("high").alias("_hi"),
    )
    return (
        coarse.groupBy(*by, col("bucket").alias("_bucket"))
        .agg(*aggs)
        .withColumns(totals)
    )


def _split_spans(
    bucketed: DataFrame, spans: StagedTable, by: Sequence[str], sort_limit: int
) -> DataFrame:
    """Split small spans into their distinct values and large spans into equal-width slices."""
    value = col("_value")
    lo = col("_lo")
    hi = col("_hi")
    slice_no = floor(try_divide(value - lo, hi - lo) * SLICES_PER_SPAN)
    split_key = when(col("_size") <= sort_limit, value).otherwise(slice_no)
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*by, "_start").orderBy("_lo")
    )
    sides = (bucketed, spans.for_join)
    keys = [*by, "_bucket"]
    if not spans.is_small:
        sides = salt_skewed_keys(*sides, keys, "_value", ROWS_PER_SALT)
        keys = [*keys, SALT]
    return (
        join_null_safe(*sides, keys, "inner")
        .filter(value.between(lo, hi))
        .groupBy(*by, "_bucket", "n", "_start", split_key.alias("_part"))
        .agg(*_span_aggregates())
        .withColumn("_start", col("_start") + cumulative_size - col("_size"))
        .drop("_part")
    )


def _span_contains(position: Column) -> Column:
    return (position - col("_start")).between(0, col("_size") - 1)


def _value_at(position: Column) -> Column:
    lower = F.max(when(_span_contains(floor(position)), col("_lo")))
    upper = F.max(when(_span_contains(ceil(position)), col("_lo")))
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
