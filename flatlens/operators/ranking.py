"""Rank rows within groups without sending a skewed group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number, spark_partition_id

from flatlens.operators.joins import broadcast_if_small
from flatlens.operators.staging import stage

Order = Sequence[Column | str]

TOP_K_SALTS = 256


def add_row_number(
    df: DataFrame, by: Sequence[str], order: Order, output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number per group. Use only for bounded groups, such as one row per city."""
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def first_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    Spark applies the limit before the shuffle too, so a task sends at most ``k`` rows per group.
    """
    return add_row_number(df, by, order).filter(col("rank") <= k)


def first_row_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return each group's first row, limiting before the shuffle like ``first_k_per_group``."""
    return (
        add_row_number(df, by, order, "_rank").filter(col("_rank") == 1).drop("_rank")
    )


def top_k(df: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Apply ``first_k_per_group`` in two phases: per salted group, then per group.

    Intended for a few very large groups, where even ``k`` rows per task would overload a reducer.
    The salt assignment does not affect the result.
    """
    salted = df.withColumn("_salt", spark_partition_id() % TOP_K_SALTS)
    partial_top_k = first_k_per_group(salted, [*by, "_salt"], order, k).drop(
        "_salt", "rank"
    )
    return first_k_per_group(partial_top_k, by, order, k)


def sort_report(df: DataFrame, order: Order, limit: int | None = None) -> DataFrame:
    """Sort a report for display, with an optional limit. String keys sort ascending, nulls last."""
    sorted_df = df.orderBy(
        *(asc_nulls_last(k) if isinstance(k, str) else k for k in order)
    )
    return sorted_df if limit is None else sorted_df.limit(limit)


def add_sorted_position(
    df: DataFrame, by: str, column: str, output_col: str
) -> DataFrame:
    """Add each row's 0-based position in its group, sorted by ``column``, for groups of any size.

    Large tables are range-partitioned. Rows are numbered within each partition, then offset by the
    group's row count in the preceding partitions.
    """
    staged = stage(df)
    if staged.is_small:
        return add_row_number(staged.rows, [by], [column], output_col).withColumn(
            output_col, col(output_col) - 1
        )
    partitioned = staged.rows.repartitionByRange(by, column)
    ranges = stage(partitioned.withColumn("_range", spark_partition_id())).rows
    offset = F.sum("count").over(Window.partitionBy(by).orderBy("_range")) - col(
        "count"
    )
    offsets = (
        ranges.groupBy(by, "_range")
        .count()
        .select(by, "_range", offset.alias("_earlier"))
    )
    return (
        add_row_number(ranges, [by, "_range"], [column], output_col)
        .join(broadcast_if_small(offsets), [by, "_range"])
        .select(
            *df.columns,
            (col("_earlier") + col(output_col) - 1).cast("int").alias(output_col)
        )
    )
