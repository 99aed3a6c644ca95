"""Test token links and value transfer against a byte-by-byte reference alignment."""

from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import pytest

from flatlens.llm.alignment import Alignment
from flatlens.llm.bpe import RankFileModel
from flatlens.llm.word_cache import resolve_tokenizer_path
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    random_prose,
    texts_table,
)
from tests.llm.test_alignment import tokenizers

VALUES_SCHEMA = "doc_id long, position long, value double, row string"


def compute_links_by_bytes(rows: list[tuple], models: tuple) -> list[tuple]:
    """Return each link's document ID and byte span, plus both tokens' position, ID and overlap ratio."""
    links = []
    vocabs = [model.surfaces for model in models]
    for doc_id, text in rows:
        prefixed_text = f" {text}".encode()
        id_lists = [
            model.encode(pa.array([prefixed_text], pa.large_binary()))[0]
            for model in models
        ]
        token_lists = [[vocab[x] for x in ids] for vocab, ids in zip(vocabs, id_lists)]
        if not text or any(b"".join(tokens) != prefixed_text for tokens in token_lists):
            continue
        byte_to_token = [
            [i for i, token in enumerate(tokens) for _ in token]
            for tokens in token_lists
        ]
        start = 0
        for positions, run in groupby(zip(*byte_to_token)):
            overlap_bytes, link = len(list(run)), []
            for position, ids, tokens in zip(positions, id_lists, token_lists):
                link += [
                    position,
                    int(ids[position]),
                    overlap_bytes / len(tokens[position]),
                ]
            links.append((doc_id, start, start + overlap_bytes, *link))
            start += overlap_bytes
    return links


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**16])
def test_links_are_independent_of_chunk_boundaries(spark, chunk_bytes):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *generate_fuzz_texts(8, 60)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = texts_table(spark, rows, "row", "origin", "links")
    links_df = Alignment(docs_df, *tokenizers(), chunk_bytes).links().drop("row")
    assert Counter(collect_sorted_tuples(links_df)) == Counter(
        compute_links_by_bytes(rows, tokenizers())
    )


def test_aligns_long_text_with_rank_file_tokenizer(spark):
    models = tokenizers()[0], RankFileModel(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    rows = [(1, random_prose(2, 30_000, "etaoinżß漢")), (2, "short")]
    alignment = Alignment(texts_table(spark, rows), *models)
    links = alignment.links().drop("row").toArrow()
    assert sorted(zip(*links.to_pydict().values())) == compute_links_by_bytes(
        rows, models
    )
    assert sum(
        count for (count,) in collect_sorted_tuples(alignment.pair_counts(), "count")
    ) == len(links)


@pytest.mark.parametrize("source", ["a", "b"])
def test_values_are_split_in_proportion_to_byte_overlap(spark, source):
    rows = [
        (1, "Unbelievably größer 😀 12345"),
        (2, "no values"),
        (None, "no id"),
        (3, None),
    ]
    values = [(1, i, -1.0 - i, "extra") for i in range(40)]
    values += [(1, 0, -0.5, "extra"), (2, 0, None, "extra"), (None, 0, 1.0, "extra")]
    expected = defaultdict(lambda: None)
    for doc_id, _, _, *link in compute_links_by_bytes(rows, tokenizers()):
        (source_pos, _, weight), (target_pos, _, _) = (link[:3], link[3:])[
            :: 1 if source == "a" else -1
        ]
        subtotal = expected[doc_id, target_pos] or 0
        if doc_id == 1:
            expected[doc_id, target_pos] = subtotal + weight * (
                -1.0 - source_pos - 0.5 * (source_pos == 0)
            )

    alignment = Alignment(texts_table(spark, rows), *tokenizers(), chunk_bytes=9)
    actual = alignment.carry(
        spark.createDataFrame(values, VALUES_SCHEMA), source
    ).collect()
    assert len(actual) == len(expected)
    assert {(x.doc_id, x.position): x.value for x in actual} == pytest.approx(
        dict(expected)
    )


def test_input_without_tokens_has_no_links(spark):
    for rows in ([], [(1, None), (2, "")]):
        alignment = Alignment(texts_table(spark, rows), *tokenizers())
        assert alignment.carry(spark.createDataFrame([], VALUES_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="one of the sides"):
        alignment.carry(spark.createDataFrame([], VALUES_SCHEMA), "c")
