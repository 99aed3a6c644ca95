"""A skew-tolerant as-of join: each left row matches only the latest prior right row for its key.

Both sides are unioned and evenly range-partitioned, so a hot key with a third of both tables simply
spans more partitions, even if all its left rows share a timestamp. Each left row takes the last
preceding right row in its partition, or else the one carried forward from earlier partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flatlens.operators.joins import broadcast_if_small
from flatlens.operators.staging import checkpointed


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time_col: str, row_id_col: str
) -> DataFrame:
    """Join each left row to the latest right row for its key at or before its ``time_col``.

    Adds the remaining columns of ``right``, or nulls if there is no match. Both sides must have
    ``key`` and ``time_col``, and ``right`` must be unique on that pair. Null timestamps sort first,
    and null keys never match. ``row_id_col`` identifies the rows of ``left``.
    """
    key_cols = (
        F.hash(key).alias("hash"),
        col(key).alias("key"),
        col(time_col).alias("moment"),
    )
    left_events = left.select(
        *key_cols, xxhash64(row_id_col).alias("turn"), struct("*").alias("row")
    )
    right_events = right.filter(col(key).isNotNull()).select(
        *key_cols, struct("*").alias("entry")
    )
    # Right rows have a null "turn", so they sort before left rows with the same timestamp.
    events = left_events.unionByName(right_events, allowMissingColumns=True)
    sort_cols = ["hash", "key", "moment", "turn"]
    partitioned_df = events.repartitionByRange(*sort_cols)
    checkpointed_df = checkpointed(
        partitioned_df.withColumn("range", spark_partition_id())
    )

    last_in_partition = max_by(
        "entry", when(col("entry").isNotNull(), struct(*sort_cols))
    )
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        checkpointed_df.groupBy("range")
        .agg(last_in_partition.alias("closing"))
        .select(
            "range", last("closing", True).over(preceding_partitions).alias("opening")
        )
    )
    key_window = Window.partitionBy("hash", "key", "range").orderBy("moment", "turn")
    latest_entry = last("entry", True).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    carried_entry = when(col("opening")[key] == col("key"), col("opening"))
    right_cols = (
        coalesce("entry", carried_entry)[x].alias(x)
        for x in right.drop(key, time_col).columns
    )
    return (
        checkpointed_df.withColumn("entry", latest_entry)
        .filter(col("turn").isNotNull())
        .join(broadcast_if_small(carryover_df), "range")
        .select("row.*", *right_cols)
    )
