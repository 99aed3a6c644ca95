"""Score texts with a context tree weighting model of the corpus and a word-unigram baseline."""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from flatlens.llm.arrays import (
    to_binary_array,
    sliding_8byte_windows,
    word_overlap_pattern,
    split_normalized_words,
)
from flatlens.llm.context_tree import gram_code_lengths
from flatlens.llm.frames import to_utf8_bytes
from flatlens.llm.key_tables import KeyExtractor, KeyTable, sum_key_values, count_keys
from flatlens.operators.staging import checkpointed, stage

END_BYTE = ord("\n")


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score every text in full.

    Both models tokenize a text into words, with A-Z lower-cased, followed by an end token. The
    context trees use ``depth`` bytes of context, with a space after each word and a line feed as
    the end token. Training counts are not updated during scoring.

    Each output row has the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigram log10 probability with add-one smoothing), ``score``
    (context tree log10 probability), ``n_bytes`` (number of bytes scored) and ``bits_per_byte``.

    Null or empty texts contain only the end token. A null ``held_out`` is treated as false. Null
    ids are preserved, and duplicate rows are each counted and scored. With no training rows, every
    byte costs eight bits. Other columns are ignored, and empty input gives an empty result.
    Very long texts are counted and scored in word-aligned chunks, with the same result.
    """
    if not 2 <= depth <= 6:
        raise ValueError("The context depth must be 2 to 6 bytes")
    text = to_utf8_bytes(text_col)
    held_out = coalesce(held_out, lit(False))
    word_extractor = KeyExtractor(_tokens, "binary", word_overlap_pattern(0))
    ngram_extractor = KeyExtractor(
        partial(_extract_ngrams, depth=depth), "bigint", word_overlap_pattern(depth)
    )

    is_known = col("trained") > 0
    word_counts = stage(
        count_keys(docs, text, word_extractor, trained=~held_out),
        tokens=F.sum("trained"),
        distinct=count_if(is_known),
    )
    train_tokens = word_counts.metrics["tokens"] or 0
    normalizer = train_tokens + word_counts.metrics["distinct"] + 1
    word_values = word_counts.rows.select(
        "key",
        "uses",
        lit(1).alias("n_tokens"),
        is_known.cast("int").alias("n_known"),
        F.log10((col("trained") + 1) / normalizer).alias("base_score"),
    )
    ngram_counts = stage(count_keys(docs, text, ngram_extractor, trained=~held_out))
    code_lengths = checkpointed(gram_code_lengths(ngram_counts, depth))
    ngram_values = code_lengths.withColumn("n_bytes", lit(1))

    sums = sum_key_values(
        docs,
        text,
        [col(id_col).alias("id"), held_out.alias("held_out")],
        KeyTable(
            word_extractor,
            word_values,
            {"n_tokens": 1, "n_known": 0, "base_score": -log10(normalizer)},
        ),
        KeyTable(ngram_extractor, ngram_values, {"bits": 8.0, "n_bytes": 1}),
    )
    return sums.select(
        col("id").alias(id_col),
        "held_out",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (col("bits") * -log10(2)).alias("score"),
        col("n_bytes").cast("long"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty end token."""
    data, word_offsets, text_offsets = split_normalized_words(texts)
    token_offsets = np.insert(
        word_offsets, text_offsets[1:], word_offsets[text_offsets[1:]]
    )
    return to_binary_array(data, token_offsets), text_offsets + np.arange(
        len(text_offsets)
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return each normalized byte with its ``depth`` preceding bytes, zero-padded at text start."""
    data, word_offsets, text_offsets = split_normalized_words(texts)
    data = np.insert(data, word_offsets[text_offsets[1:]], END_BYTE)
    offsets = word_offsets[text_offsets] + np.arange(len(text_offsets))
    ngrams = sliding_8byte_windows(data, "<i8", before=depth) & 256 ** (depth + 1) - 1
    for pos in range(depth):
        ngrams[offsets[:-1][np.diff(offsets) > pos] + pos] &= -(256 ** (depth - pos))
    return pa.array(ngrams), offsets
