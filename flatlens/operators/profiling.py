"""Data quality metrics: missing values, row count reconciliation and distribution statistics."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    skewness,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from flatlens.functions.numbers import nan_to_null, percent
from flatlens.functions.utc import utc_month
from flatlens.operators.cleaning import RULES, CleaningRules
from flatlens.operators.merging import merge_insert_only, union_batches
from flatlens.operators.quantiles import QUARTILES, exact_quantiles
from flatlens.operators.ranking import add_row_number
from flatlens.operators.staging import checkpointed

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def null_profile(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values in each column."""
    non_null_counts = (
        count(nan_to_null(col(name)) if dtype == "double" else name).alias(name)
        for name, dtype in df.dtypes
    )
    return (
        df.agg(count("*").alias("n_rows"), *non_null_counts)
        .unpivot("n_rows", df.columns, "column_name", "present")
        .select(
            "column_name", "n_rows", (col("n_rows") - col("present")).alias("n_missing")
        )
        .withColumn("null_pct", percent(col("n_missing"), col("n_rows")))
    )


def profile_nulls_by_stage(**stages: DataFrame) -> DataFrame:
    """Return the ``null_profile`` of the listing columns at each named ``stage``."""
    return union_batches(
        *(
            null_profile(df.drop("ingest_seq")).select(lit(name).alias("stage"), "*")
            for name, df in stages.items()
        )
    )


def row_accounting(
    existing: DataFrame, new: DataFrame, rules: CleaningRules = RULES
) -> DataFrame:
    """Count rows in and out of deduplication, the merge and each cleaning rule, in one pass."""
    filters = dict(zip(rules.checks(), accumulate(rules.checks().values(), and_)))
    columns = ["url", "ingest_seq", "price", "area_m2"]
    counts = merge_insert_only(existing.select(columns), new.select(columns)).agg(
        coalesce(F.sum("n_existing"), lit(0)).alias("read"),
        coalesce(F.sum("n_new"), lit(0)).alias("new"),
        count_if(col("n_existing") > 0).alias("distinct"),
        count("*").alias("merged"),
        *(
            count_if(condition).alias(f"after_{check}")
            for check, condition in filters.items()
        ),
    )
    stage_counts = {
        "dedup": (col("read"), col("distinct")),
        "merge": (col("distinct") + col("new"), col("merged")),
        "complete": (col("merged"), col("after_incomplete")),
        "price_range": (col("after_incomplete"), col("after_price_range")),
        "area_range": (col("after_price_range"), col("after_area_range")),
        "unit_price_cap": (col("after_area_range"), col("after_unit_price_cap")),
    }
    stages = (
        struct(
            lit(stage_no).alias("stage_no"),
            lit(name).alias("stage"),
            rows_in.alias("rows_in"),
            rows_out.alias("rows_out"),
            (rows_in - rows_out).alias("removed"),
        )
        for stage_no, (name, (rows_in, rows_out)) in enumerate(
            stage_counts.items(), start=1
        )
    )
    return counts.select(inline(array(*stages)))


def count_listings_per_city(
    listings: DataFrame, rules: CleaningRules = RULES
) -> DataFrame:
    """Count each city's rows before and after cleaning, ranked by descending raw count."""
    counts = listings.groupBy("city").agg(
        count("*").alias("n_raw"), count_if(rules.is_clean()).alias("n_clean")
    )
    return add_row_number(counts, [], [desc("n_raw"), "city"])


def price_skewness(training_df: DataFrame) -> DataFrame:
    """Compute the bias-corrected sample skewness of price and log price; null below three rows."""
    n = count("*").cast("double")

    def sample_skewness(column: str) -> Column:
        corrected = try_divide(skewness(column) * sqrt(n * (n - 1)), n - 2)
        return when(n >= 3, when(_is_non_constant(column), corrected).otherwise(0.0))

    return training_df.agg(
        count("*").alias("n"),
        sample_skewness("price").alias("price_skew"),
        sample_skewness("log_price").alias("log_price_skew"),
    )


def describe_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per feature.

    Nulls are ignored.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in features))
    stats = (
        struct(
            lit(name).alias("feature"),
            count(name).alias("n"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in features
    )
    unpivoted = numeric_df.unpivot([], list(features), "feature", "value")
    counts = checkpointed(unpivoted.groupBy("feature", "value").count())
    quartiles = exact_quantiles(counts, ["feature"], "value", QUARTILES, weight="count")
    return (
        numeric_df.agg(array(*stats).alias("moments"))
        .select(inline("moments"))
        .join(quartiles.drop("n"), "feature", "left")
        .select("feature", "n", "mean", "std", "min_value", *QUARTILES, "max_value")
    )


def compute_correlations(df: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    """Compute the Pearson correlation of each variable pair over rows where both are non-null.

    ``variables`` maps display names to column names. A constant variable yields null.
    """

    def correlate_pair(name_a: str, name_b: str) -> Column:
        x, y = (col(variables[name]).cast("double") for name in (name_a, name_b))
        a = when(y.isNotNull(), x)
        b = when(x.isNotNull(), y)
        pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        return struct(
            lit(name_a).alias("variable_a"),
            lit(name_b).alias("variable_b"),
            count(a).alias("n"),
            when(_is_non_constant(a) & _is_non_constant(b), pearson).alias(
                "correlation"
            ),
        )

    pairs = array(*(correlate_pair(*pair) for pair in combinations(variables, 2)))
    return df.agg(pairs.alias("pairs")).select(inline("pairs"))


def approx_distinct_offers(scraped: DataFrame) -> DataFrame:
    """Estimate the distinct URL count per city and month, per city, per month and in total.

    HyperLogLog sketches are built once per city and month, then merged for the coarser groupings.
    """
    sketch = hll_sketch_agg(xxhash64("url"), SKETCH_BITS)
    sketches = (
        scraped.filter(col("url").isNotNull())
        .groupBy("city", utc_month("scraped_at").alias("month"))
        .agg(count("*").alias("n"), sketch.alias("urls"))
    )
    scope = lit(["city_month", "city", "month", "total"])[grouping_id().cast("int")]
    return (
        sketches.cube("city", "month")
        .agg(
            scope.alias("scope"),
            F.sum("n").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("urls")).alias("offers"),
        )
        .select(
            "scope",
            coalesce("city", lit("all")).alias("city"),
            coalesce(col("month").cast("string").substr(1, 7), lit("all")).alias(
                "period"
            ),
            "n_rows",
            "offers",
        )
    )


def _is_non_constant(column: Column | str) -> Column:
    """Check that min < max, since rounding error can give a constant column a nonzero variance."""
    return F.min(column) < F.max(column)
