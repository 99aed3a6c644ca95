"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from flatlens.operators.staging import StagedTable, checkpointed, stage

ROWS_PER_SALT = 10_000
SALT = "_salt"

# The Bloom filter is built from Spark bitmaps of 4 KB each, so at most 16 MB is broadcast.
BITS_PER_HASH, MAX_BITMAPS = 64, 4096
_BITMAP_BITS = 2**15


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Stage a derived table for a join with a large table, and broadcast it if it is small.

    Spark cannot predict that an aggregate of a huge table will be tiny, and would start shuffling
    the large side on a skewed key before the actual size is known.
    """
    return stage(rows).for_join


def join_lookup(
    rows: DataFrame,
    table: DataFrame | StagedTable,
    keys: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a lookup table, using a broadcast if it is small and salting otherwise.

    ``row_id`` is any column of ``rows`` that varies within a join key. Streams are not salted
    because they cannot be counted in advance; their micro-batches are bounded in size.
    """
    staged = table if isinstance(table, StagedTable) else stage(table)
    if staged.is_small or rows.isStreaming:
        return rows.join(staged.for_join, list(keys), how)
    return salted_join(rows, staged.rows, keys, row_id, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting each hot key of ``rows`` in proportion to its frequency.

    Adaptive query execution only splits partitions by input bytes, so it misses keys with a few
    narrow rows that each fan out to hundreds of matches.
    """
    salted, replicated = salt_skewed_keys(rows, table, keys, row_id, ROWS_PER_SALT)
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)


def salt_skewed_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    rows_per_salt: int,
) -> list[DataFrame]:
    """Add a ``SALT`` column to both sides, replicating rows of ``table`` only for hot keys."""
    salt_counts = rows.groupBy(*keys).agg(
        F.ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter(col("_salts") > 1))
    n_salts = coalesce("_salts", lit(1))
    return [
        join_null_safe(side, hot_keys, keys, "left")
        .withColumn(SALT, salt)
        .drop("_salts")
        for side, salt in (
            (rows, pmod(xxhash64(row_id), n_salts)),
            (table, explode(sequence(lit(0), n_salts - 1))),
        )
    ]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match each other."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, key: str, hashes: StagedTable
) -> list[DataFrame]:
    """Split rows into possible matches and definite misses of ``xxhash64(key)`` in ``hashes``.

    The filter sets one bit per hash and is broadcast, so ``rows`` is not shuffled. Once the hashes
    exceed its capacity, the first result contains more false positives, which an exact join or
    aggregation must resolve.
    """
    n_bitmaps = min(ceil(hashes.count * BITS_PER_HASH / _BITMAP_BITS) or 1, MAX_BITMAPS)

    def locate_bit(hash_value: Column) -> dict[str, Column]:
        slot = pmod(hash_value, lit(n_bitmaps * _BITMAP_BITS)) + 1
        return {
            "_bitmap_no": bitmap_bucket_number(slot),
            "_bit": bitmap_bit_position(slot),
        }

    by_bitmap = hashes.rows.withColumns(locate_bit(hashes.rows[0])).groupBy(
        "_bitmap_no"
    )
    bitmaps = checkpointed(by_bitmap.agg(bitmap_construct_agg("_bit").alias("_bitmap")))
    probe_rows = rows.withColumns(locate_bit(xxhash64(key)))
    probe_rows = probe_rows.join(broadcast(bitmaps), "_bitmap_no", "left")
    bit = col("_bit").cast("int")
    byte = conv(F.hex(substring("_bitmap", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_set = getbit(byte, bit % 8).eqNullSafe(1)
    return [
        probe_rows.filter(condition).select(rows.columns)
        for condition in (is_set, ~is_set)
    ]


def isin_numbers(column: str, numbers: Sequence[int]) -> Column:
    """Build an ``IN`` predicate from one SQL string, avoiding ``isin``'s JVM call per value."""
    return expr(
        f"{column} IN ({', '.join(map(str, sorted(numbers)))})" if numbers else "false"
    )
