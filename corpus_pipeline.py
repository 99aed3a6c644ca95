"""Pipeline that converts raw documents into packed training sequences.

Each stage reads the previous stage's output and writes its own as Parquet, so losing an executor
only requires recomputing the current stage. Every stage ignores columns outside ``COLUMNS``,
regardless of their names, and returns an empty result for empty input.

Run it with ``python corpus_pipeline.py --input FOLDER --output FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    nullif,
    octet_length,
    when,
)

from flatlens.llm import language_id, packing, simhash, suffix_dedup
from flatlens.llm.queries import END_ID, PACKING_TOKENIZER
from flatlens.llm.word_cache import resolve_tokenizer_path
from flatlens.session import build_session
from flatlens.sources.output import Output
from flatlens.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the labelled languages or contain no letters.

    The declared language comes from the markup, falling back to the label. ``source`` is used as
    the hostname, with a domain and suffix if it contains dots. Null and empty texts are dropped,
    and long texts are scored without truncation. If two languages tie, the document is kept only
    if no third language is possible. If no document has both a label and letters, there is no
    training data and all documents are kept. Other nulls do not affect the score, and duplicate
    rows are kept or dropped together.
    """
    docs = docs.select(COLUMNS)
    model = language_id.train_language_model(docs)
    if model.languages == [language_id.UNDETERMINED]:
        return docs
    markup_lang = language_id.declared_language(
        when(col("text").contains("<"), col("text"))
    )
    declared_lang = coalesce(nullif(markup_lang, lit("")), "lang")
    return language_id.filter_by_language(docs, model, col("source"), declared_lang)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate documents.

    Null and empty texts also form a cluster, as do duplicate rows. Null ids sort last, and ties
    are broken by the remaining columns. Long texts are fingerprinted without truncation.
    """
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a smaller id.

    Only whole characters are removed, and ``n_chars`` is recomputed. Documents whose text is null,
    empty or entirely removed are dropped. Null ids sort last. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Long texts are searched in full.
    """
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        docs.select(COLUMNS), width=50, whole_characters=True
    )
    text = col("kept").cast("string")
    non_empty_df = deduped_df.filter(octet_length("kept") > 0)
    return non_empty_df.withColumns(
        {"text": text, "n_chars": length(text).cast("long")}
    ).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the segments of the packed sequences with their token ids.

    A null or empty text produces only ``END_ID``, and a long text spans multiple sequences. Null
    ids and duplicate rows are packed normally. Segments of equal length are ordered by their ids.
    """
    segments_df = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under its stage name.

    Columns outside ``COLUMNS`` are ignored, and empty input produces empty results.
    """
    output = Output(spark, output_dir)
    docs = spark.read.parquet(table_path(spark, sf_dir, "documents"))
    for name, stage_fn in PIPELINE_STAGES:
        docs = output.write(name, stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.input, arguments.output)
