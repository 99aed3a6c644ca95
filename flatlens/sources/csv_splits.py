"""Read large CSV files in parallel, including records with newlines inside quoted fields.

Spark splits a text file at any newline, but a task cannot tell whether its first line is inside a
quoted field. A first pass therefore summarizes each split for both quote states. Chaining the
summaries resolves each split's initial quote state and first record ID, and a second pass assembles
lines into records within each split. If any records span split boundaries, an extra scan extracts
their fragments, and only those fragments are shuffled.
"""

from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    contains,
    lit,
    make_valid_utf8,
    rtrim,
    sort_array,
    struct,
    when,
)

from flatlens.session import set_if_unset
from flatlens.sources import csv_lexing
from flatlens.sources.csv_lexing import PIECE, SPLIT, SUMMARY, Split

# Serialize the module with its tasks so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(csv_lexing)

# Only a leading quote opens a quoted field, so a stray inch mark cannot corrupt other records.
_QUOTED_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PATTERN}\z'
)


class Header(NamedTuple):
    """The first line of a file."""

    file_name: str
    line_id: int
    text: str


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``text`` (without the line terminator), ``file_name`` and ``line_id``.

    IDs are consecutive from 0 across all files, ordered by file name. An unclosed quote ends at the
    end of its file. Input files are not modified, and no intermediate data is persisted.
    """
    return read_record_texts_with_headers(spark, path)[0]


def read_record_texts_with_headers(
    spark: SparkSession, path: str, header_keyword: bytes | None = None
) -> tuple[DataFrame, list[Header]]:
    """Like ``read_record_texts``, but also return first lines that contain ``header_keyword``."""
    lines_df = _read_lines(spark, path)
    line = col("line")
    is_header_candidate = (col("start") == 0) & contains(
        line, lit(header_keyword).cast("binary")
    )
    line_metadata_df = lines_df.withColumn(
        "header", when(is_header_candidate, line).otherwise(b"")
    ).drop("line")
    # Safe to collect: one row per split, the same scale as Spark's own task list.
    summaries = line_metadata_df.mapInArrow(csv_lexing.summarize, SUMMARY).toArrow()
    start_states, boundary_splits = _resolve_split_boundaries(summaries)
    headers = [
        Header(
            split[0],
            start_states[split][0],
            row["header"].decode("utf-8-sig", "replace"),
        )
        for row in summaries.to_pylist()
        if row["header"]
        for split in [itemgetter(*SPLIT)(row)]
    ]
    broadcast_states = spark.sparkContext.broadcast(start_states)

    def assemble_fragments(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: csv_lexing.assemble_records(
                batches, broadcast_states.value
            ),
            PIECE,
        )

    records_df = (
        assemble_fragments(lines_df).filter("is_whole").drop("start", "is_whole")
    )
    if len(boundary_splits):
        boundary_lines_df = lines_df.join(
            broadcast(spark.createDataFrame(boundary_splits)), [*SPLIT], "left_semi"
        )
        sorted_fragments = sort_array(collect_list(struct("start", "text")))["text"]
        record_text = array_join(sorted_fragments.cast("array<string>"), "\n").cast(
            "binary"
        )
        grouped_fragments = (
            assemble_fragments(boundary_lines_df)
            .filter(~col("is_whole"))
            .groupBy("line_id", "file_name")
        )
        records_df = records_df.union(grouped_fragments.agg(record_text))
    text = rtrim(make_valid_utf8(col("text").cast("string")), lit("\r"))
    return records_df.withColumn("text", text), headers


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # Both passes need identical splits, but by default splits depend on the current core count.
    parallelism = str(spark.sparkContext.defaultParallelism)
    set_if_unset(spark, {"spark.sql.files.minPartitionNum": parallelism})
    line = col("value")
    split_fields = ("file_path", "file_block_start", "file_block_length")
    return spark.read.text(path, lineSep="\n").select(
        *(
            col("_metadata")[field].alias(name)
            for field, name in zip(split_fields, SPLIT)
        ),
        (line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)).alias("opens"),
        (
            ~line.contains('"')
            | concat(lit('"'), line).rlike(_ENDS_INSIDE_QUOTES_PATTERN)
        ).alias("stays"),
        line.cast("binary").alias("line"),
    )


def _resolve_split_boundaries(
    summaries: pa.Table,
) -> tuple[dict[Split, tuple[int, bool]], pa.Table]:
    """Return each split's initial record ID and quote state, and the splits with partial records."""
    sorted_summaries = summaries.sort_by([(name, "ascending") for name in SPLIT])
    start_states, boundary_mask, record_id = {}, [], 0
    for _, splits in groupby(sorted_summaries.to_pylist(), itemgetter("file_name")):
        in_quotes = False
        for split in splits:
            start_states[itemgetter(*SPLIT)(split)] = record_id, in_quotes
            boundary_mask.append(in_quotes or split["inside"][in_quotes])
            record_id = record_id + split["ended"][in_quotes]
            in_quotes = split["inside"][in_quotes]
        record_id += in_quotes
    return start_states, sorted_summaries.select(SPLIT).filter(
        pa.array(boundary_mask, pa.bool_())
    )
