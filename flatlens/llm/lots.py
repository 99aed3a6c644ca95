"""Content-based hashing of texts into evenly sized partitions, even with many duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from flatlens.llm.frames import to_utf8_bytes
from flatlens.operators.staging import spread, stage

ROW_BYTES = 32
COPIES_PER_RUN = 4096


def assign_partition_hashes(
    df: DataFrame, partition_bytes: int
) -> tuple[DataFrame, int]:
    """Add a row hash ``lot`` and compute the partition count from the total size of ``text``.

    Duplicate rows share a hash unless together they exceed ``partition_bytes``, in which case each
    is salted. Hashes do not depend on row order, so task retries are deterministic.
    """
    hash_cols = (
        df[x.name] if isinstance(x.dataType, AtomicType) else df[x.name].cast("string")
        for x in df.schema
    )
    hashed_df = df.withColumn("lot", xxhash64(*hash_cols))
    size = F.sum(octet_length(to_utf8_bytes("text")) + ROW_BYTES).alias("bytes")
    hash_stats = hashed_df.groupBy("lot").agg(size, count("*").alias("copies"))
    skewed_hash = when(
        (col("copies") > 1) & (col("bytes") > partition_bytes), col("lot")
    )
    skew_stats = stage(
        hash_stats.groupBy(skewed_hash.alias("lot")).agg(F.sum("bytes").alias("bytes")),
        total=F.sum("bytes"),
        heavy=count("lot"),
    )
    if skew_stats.metrics["heavy"]:
        regular_df, skewed_df = (
            hashed_df.join(skew_stats.for_join, "lot", how) for how in ("anti", "semi")
        )
        hashed_df = regular_df.unionByName(_salt_duplicate_rows(skewed_df))
    return hashed_df, (skew_stats.metrics["total"] or 0) // partition_bytes + 1


def _salt_duplicate_rows(df: DataFrame) -> DataFrame:
    """Collapse duplicates to counts, re-expand them across tasks and salt ``lot`` by copy index."""
    last, first = col("count") - 1, col("first")
    row_counts = df.groupBy(df.columns).count()
    batches = row_counts.withColumn(
        "first", explode(sequence(lit(0), last, lit(COPIES_PER_RUN)))
    )
    copy_idx = explode(sequence(first, least(first + COPIES_PER_RUN - 1, last)))
    copies = spread(batches, "lot", "first").withColumn("copy", copy_idx)
    return copies.withColumn("lot", xxhash64("lot", "copy")).select(df.columns)
