"""Build corpus-wide word or n-gram count tables and sum their values per text.

These tables grow with the corpus and are heavily skewed: a few keys occur in nearly every text.
Counts are therefore pre-aggregated in each task before the shuffle. For lookups, a bounded number
of hot keys is broadcast, and only occurrences of the remaining keys are joined.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from flatlens.llm.arrays import (
    distinct,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    iter_text_batches,
    text_slices,
)
from flatlens.operators.joins import salted_join
from flatlens.operators.staging import checkpointed

COMBINED_KEYS = 1_000_000
BROADCAST_KEYS = 500_000
BROADCAST_KEY_BYTES = 40


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys from texts. ``of`` returns all keys in order and each text's offset into them.

    Set ``context`` to split long texts into overlapping chunks. This requires that keys look back
    no further than the pattern's match, and that the end of a text adds exactly one key.
    """

    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    sql_type: str
    context: re.Pattern | None = None

    @property
    def arrow_type(self) -> pa.DataType:
        return {"binary": pa.binary(), "bigint": pa.int64()}[self.sql_type]

    def in_strides(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
        """Yield (row slice, keys, offsets) in batches of a few MB. Long texts span batches."""
        if self.context is None:
            yield from (
                (row_slice, *self.of(texts[row_slice]))
                for row_slice in text_slices(texts)
            )
            return
        for row_slice, chunk, overlap, has_more in iter_text_batches(
            texts, self.context
        ):
            keys, offsets = self.of(chunk)
            if overlap or has_more:
                n_overlap_keys = len(self.of(pc.binary_slice(chunk, 0, overlap))[0]) - 1
                keys = keys[n_overlap_keys : len(keys) - has_more]
                offsets = np.array([0, len(keys)])
            yield row_slice, keys, offsets


@dataclass(frozen=True)
class KeyTable:
    """A lookup table. ``rows`` has ``key``, ``uses`` and a numeric column per ``unseen`` entry.

    ``unseen`` maps each value column to its default for keys missing from the table.
    """

    keys: KeyExtractor
    rows: DataFrame
    unseen: dict[str, float]
    sql_type: str = "double"


def count_keys(
    df: DataFrame, text: Column, extractor: KeyExtractor, **subsets: Column
) -> DataFrame:
    """Count occurrences of each ``key`` overall (``uses``) and in each named subset of rows."""
    count_cols = ["uses", *subsets]

    def count_batch(
        batch: pa.RecordBatch, keys: pa.Array, offsets: np.ndarray
    ) -> pa.Table:
        unique, inverse = distinct(keys)
        counts = {"uses": np.bincount(inverse, minlength=len(unique))}
        for name in count_cols[1:]:
            mask = np.repeat(
                batch[name].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts[name] = np.bincount(inverse[mask], minlength=len(unique))
        return pa.table({"key": unique.cast(extractor.arrow_type), **counts})

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_key = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = by_key.aggregate([(name, "sum") for name in count_cols])
        return sums.rename_columns(["key", *count_cols]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for row_slice, keys, offsets in extractor.in_strides(batch["text"]):
                pending.append(count_batch(batch[row_slice], keys, offsets))
                if sum(map(len, pending)) > COMBINED_KEYS:
                    yield from merge_counts(pending)
                    pending = []
                pa.default_memory_pool().release_unused()
        if pending:
            yield from merge_counts(pending)

    flags = (coalesce(flag, lit(False)).alias(name) for name, flag in subsets.items())
    schema = ", ".join(
        [f"key {extractor.sql_type}", *(f"{name} bigint" for name in count_cols)]
    )
    partial_counts = df.select(text.alias("text"), *flags).mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def sum_key_values(
    df: DataFrame, text: Column, passthrough_cols: Sequence[Column], *tables: KeyTable
) -> DataFrame:
    """Return each row's ``passthrough_cols`` and every table value summed over its text's keys.

    Texts are read once and never shuffled. The sums do not depend on which keys are broadcast.
    """
    hot_lookups, tail_dfs = zip(*map(_split_hot_keys, tables))
    lookups_bc = df.sparkSession.sparkContext.broadcast(hot_lookups)
    specs = [(table.keys, list(table.unseen)) for table in tables]

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                columns = {"carried": batch["carried"][row_slice]}
                for i, ((extractor, names), lookup) in enumerate(
                    zip(specs, lookups_bc.value)
                ):
                    sums, rare_keys = _sum_hot_keys(
                        batch["text"][row_slice], extractor, *lookup
                    )
                    columns |= {**dict(zip(names, sums)), f"rare_{i}": rare_keys}
                yield pa.record_batch(columns)
                pa.default_memory_pool().release_unused()

    input_df = df.select(struct(*passthrough_cols).alias("carried"), text.alias("text"))
    fields = [col("carried")]
    for i, (extractor, names) in enumerate(specs):
        fields += [lit(None).cast(tables[i].sql_type).alias(name) for name in names]
        fields.append(lit(None).cast(f"array<{extractor.sql_type}>").alias(f"rare_{i}"))
    hot_sums = input_df.mapInArrow(lookup_partition, input_df.select(*fields).schema)
    partial_sums = checkpointed(
        hot_sums.withColumn("row", monotonically_increasing_id())
    )

    value_cols = [name for _, names in specs for name in names]
    result = partial_sums.select("row", "carried", *value_cols)
    for i, (table, tail_df) in enumerate(zip(tables, tail_dfs)):
        rare_keys = partial_sums.select("row", explode(f"rare_{i}").alias("key"))
        sums = [
            F.sum(coalesce(name, lit(x))).alias(name)
            for name, x in table.unseen.items()
        ]
        joined = salted_join(rare_keys, tail_df, ["key"], "row", "left")
        rare_sums = joined.groupBy("row").agg(struct(*sums).alias("rest"))
        totals = {
            name: col(name) + coalesce(f"rest.{name}", lit(0)) for name in table.unseen
        }
        result = result.join(rare_sums, "row", "left").withColumns(totals).drop("rest")
    return result.select("carried.*", *value_cols)


def _split_hot_keys(table: KeyTable) -> tuple[tuple[pd.Index, np.ndarray], DataFrame]:
    """Split a table into a local lookup of up to ``BROADCAST_KEYS`` hot keys and the other rows."""
    is_short = octet_length(col("key").cast("string")) <= BROADCAST_KEY_BYTES
    binned = table.rows.withColumn("grade", when(is_short, floor(8 * log2("uses"))))
    sizes = sorted(
        binned.dropna(subset="grade").groupBy("grade").count().collect(), reverse=True
    )
    cumulative = np.cumsum([size for _, size in sizes])
    hot_bins = [
        bin_id
        for (bin_id, _), total in zip(sizes, cumulative)
        if total <= BROADCAST_KEYS
    ]
    is_hot = coalesce(col("grade") >= min(hot_bins, default=2**31), lit(False))
    value_cols = (col(name).cast(table.sql_type) for name in table.unseen)
    hot_rows = binned.where(is_hot).select("key", *value_cols).toArrow()
    # Append a zero so that missing keys (index -1) add nothing to the sums.
    values = np.array(
        [np.append(hot_rows[name].to_numpy(), 0) for name in table.unseen]
    )
    return (pd.Index(hot_rows["key"].to_numpy()), values), binned.where(~is_hot).drop(
        "grade", "uses"
    )


def _sum_hot_keys(
    texts: pa.Array, extractor: KeyExtractor, index: pd.Index, values: np.ndarray
) -> tuple[list[np.ndarray], pa.Array]:
    """Return each text's sums over the keys in ``index`` and a list of its unmatched keys."""
    sums = np.zeros((len(values), len(texts)), values.dtype)
    rare_keys = []
    n_rare = np.zeros(len(texts), np.int64)
    for row_slice, keys, offsets in extractor.in_strides(texts):
        unique, inverse = distinct(keys)
        key_idx = index.get_indexer(unique.to_numpy(zero_copy_only=False))
        missing = np.flatnonzero((key_idx < 0)[inverse])
        rare_keys.append(keys.take(missing).cast(extractor.arrow_type))
        n_rare[row_slice] += np.diff(np.searchsorted(missing, offsets))
        sums[:, row_slice] += [
            segment_sums(column[key_idx][inverse], offsets) for column in values
        ]
    return list(sums), to_list_array(
        pa.concat_arrays(rare_keys), lengths_to_offsets(n_rare)
    )
