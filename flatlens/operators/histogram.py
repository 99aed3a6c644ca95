"""Equal-width histograms with per-group bin edges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    sequence,
    when,
)

from flatlens.operators.joins import join_lookup
from flatlens.operators.staging import stage


def histograms(
    df: DataFrame,
    kind_col: str,
    bins: Mapping[str, int],
    group_cols: Sequence[str] = (),
    partial_stats: DataFrame | None = None,
) -> DataFrame:
    """Bin the ``value`` column from its minimum to its maximum, per ``kind_col`` and ``group_cols``.

    ``bins`` maps each value of ``kind_col`` to its number of bins. The result has one row per group
    and ``bin``, including empty bins, with the edges ``lo`` and ``hi``, the count ``n`` and the
    group's ``total``. Bins cover lo <= value < hi, and the last bin also includes the maximum.
    Constant data uses a range of its value +- 0.5. Keys and values must not be null.

    Only one scan is needed if ``partial_stats`` provides partial aggregates (``total``, ``low`` and
    ``high``) for each group.
    """
    keys = [kind_col, *group_cols]
    n_bins = create_map(*(lit(x) for entry in bins.items() for x in entry))[
        col(kind_col)
    ]
    if partial_stats is None:
        value = col("value")
        partial_stats = df.withColumns({"total": lit(1), "low": value, "high": value})
    margin = when(F.min("low") == F.max("high"), 0.5).otherwise(0.0)
    start = F.min("low") - margin
    end = F.max("high") + margin
    bin_specs = stage(
        partial_stats.groupBy(*keys).agg(
            F.sum("total").alias("total"),
            n_bins.alias("_bins"),
            start.alias("_start"),
            ((end - start) / n_bins).alias("_width"),
        )
    )
    binned = _with_bin(join_lookup(df, bin_specs, keys, "value"), max(bins.values()))
    counts = binned.groupBy(*keys, "bin").count()
    all_bins = bin_specs.rows.withColumn(
        "bin", explode(sequence(lit(0), col("_bins") - 1))
    )
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        _bin_edge(col("bin")).alias("lo"),
        _bin_edge(col("bin") + 1).alias("hi"),
        coalesce("count", lit(0)).alias("n"),
        "total",
    )


def _bin_edge(index: Column) -> Column:
    return col("_start") + index * col("_width")


def _with_bin(df: DataFrame, max_bins: int) -> DataFrame:
    """Assign bins by binary search, as dividing by the width would misplace values on an edge."""
    df = df.withColumn("bin", lit(0))
    for bit in reversed(range((max_bins - 1).bit_length())):
        candidate = col("bin") + 2**bit
        can_advance = (candidate < col("_bins")) & (
            _bin_edge(candidate) <= col("value")
        )
        df = df.withColumn("bin", when(can_advance, candidate).otherwise(col("bin")))
    return df
