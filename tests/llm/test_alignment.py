"""Test alignment against a token-by-token reference that runs library tokenizers on full texts."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, chain, pairwise

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flatlens.llm import arrays, key_tables, queries
from flatlens.llm.alignment import Alignment, parse_groups
from flatlens.llm.bpe import BpeModel
from flatlens.llm.token_chunks import PieceTokenizer
from flatlens.llm.word_cache import resolve_tokenizer_path
from tests.comparing import physical_plan, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    random_prose,
    read_stored_texts,
    texts_table,
)

COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]


@cache
def tokenizers() -> tuple:
    tokenizer_a = BpeModel(
        resolve_tokenizer_path(queries.BYTE_TOKENIZER), match_special=False
    )
    return tokenizer_a, PieceTokenizer(resolve_tokenizer_path(queries.PIECE_MODEL))


def brute_force_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected alignment rows (in ``COLUMNS`` order) and token pair counts."""
    tokenizer_a = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )

    @cache
    def get_piece_bytes(token_id: int) -> bytes:
        byte_match = re.fullmatch(
            "<0x(..)>", piece := tokenizer_b.id_to_piece(token_id)
        )
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    aligned = []
    for doc_id, text in rows:
        encoding, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ), tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            aligned.append((doc_id, 0, 0, [], []))
            continue
        a_ids, a_ends = encoding.ids, list(accumulate(map(len, encoding.tokens)))
        b_ends = list(accumulate(len(get_piece_bytes(token_id)) for token_id in b_ids))
        groups = [
            "|".join(
                ",".join(
                    map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)])
                )
                for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))
            )
            for start, end in pairwise([0, *sorted(set(a_ends) & set(b_ends))])
        ]
        links = [
            (a_id, b_id)
            for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
            for b_id in b_ids[
                bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1
            ]
        ]
        aligned.append((doc_id, len(a_ids), len(b_ids), groups, links))

    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    best_links = {
        link for link, count in counts.items() if count == max_counts[link[1]]
    }
    results = []
    for *doc_fields, groups, links in aligned:
        scores = (
            len(links),
            sum(link in best_links for link in links),
            sum(map(counts.get, links)),
        )
        results.append((*doc_fields, len(groups), *scores, ";".join(groups)))
    return results, sorted(
        (*link, count, link in best_links) for link, count in counts.items()
    )


def collect_alignment_results(alignment: Alignment) -> Counter:
    joined = alignment.groups().join(alignment.link_scores(), "row")
    return Counter(map(tuple, joined.select(COLUMNS).collect()))


@pytest.mark.parametrize(("chunk_bytes", "fan_in"), [(1, 90), (7, 11), (2**16, 32)])
def test_alignment_is_independent_of_chunk_size(
    spark, monkeypatch, chunk_bytes, fan_in
):
    monkeypatch.setattr(key_tables, "BROADCAST_KEYS", 200)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ is read as a space",
        *generate_fuzz_texts(5, 150),
        random_prose(1, 1200),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (7, "an id twice"),
        *[(900, "a row twice")] * 2,
    ]
    docs = texts_table(spark, rows, "row", "id", "place", "a", "groups", "n_links")
    alignment = Alignment(docs, *tokenizers(), chunk_bytes, fan_in)
    expected, expected_pairs = brute_force_alignment(rows)
    assert collect_alignment_results(alignment) == Counter(expected)
    assert collect_sorted_tuples(alignment.pair_counts()) == expected_pairs
    assert (
        expected[len(EDGE_CASE_TEXTS)][1:] == expected[0][1:] == (0, 0, 0, 0, 0, 0, "")
    )


def test_long_text_is_distributed_across_tasks_and_short_text_avoids_shuffle(spark):
    rows = [(1, random_prose(2, 500) * 850), (2, "short")]
    alignment = Alignment(texts_table(spark, rows), *tokenizers())
    assert collect_alignment_results(alignment) == Counter(
        brute_force_alignment(rows)[0]
    )
    assert re.search(
        r"hashpartitioning\(row#\w+, place#", physical_plan(alignment.groups())
    )
    short_alignment = Alignment(texts_table(spark, rows[1:]), *tokenizers())
    assert "Exchange" not in physical_plan(short_alignment.groups())


def test_groups_decode_to_same_bytes_and_tied_pairs_all_count_as_best(spark):
    tokenizer_a, tokenizer_b = tokenizers()
    alignment = Alignment(
        texts_table(spark, [(1, "nicht 2024"), (2, None)]), tokenizer_a, tokenizer_b
    )
    (_, groups), (_, null_text_groups) = collect_sorted_tuples(
        alignment.groups().select("doc_id", parse_groups(col("groups")))
    )
    decoded = [
        ([tokenizer_a.surfaces[x] for x in g.a], [tokenizer_b.surfaces[x] for x in g.b])
        for g in groups
    ]
    assert decoded == [
        ([b" n", b"icht"], [b" nicht"]),
        ([b" 2024"], [b" ", b"2", b"0", b"2", b"4"]),
    ]
    assert null_text_groups == []
    scores = collect_sorted_tuples(
        alignment.link_scores(), "n_links", "n_best", "count_sum"
    )
    assert scores == [(0, 0, 0), (7, 7, 9)]


def brute_force_spans(rows: list[tuple]) -> Counter:
    """Compute the expected ``Alignment.spans`` rows from each text's cumulative group offsets."""
    surfaces = tokenizers()[1].surfaces
    spans = Counter()
    for doc_id, *_, groups in brute_force_alignment(rows)[0]:
        starts = 0, 0, 0
        for group_index, group in enumerate(filter(None, groups.split(";"))):
            a_ids, b_ids = (side.split(",") for side in group.split("|"))
            sizes = sum(len(surfaces[int(x)]) for x in b_ids), len(a_ids), len(b_ids)
            ends = [start + size for start, size in zip(starts, sizes)]
            spans[doc_id, group_index, *chain(*zip(starts, ends))] += 1
            starts = ends
    return spans


@pytest.mark.parametrize("chunk_bytes", [3, 64])
def test_spans_are_independent_of_chunk_size(spark, chunk_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "a ▁ is read as a space",
        *generate_fuzz_texts(6, 60),
        random_prose(1, 600),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(900, "a row twice")] * 2]
    docs = texts_table(spark, rows, "group", "cuts", "origin", "a_start").coalesce(2)
    spans = Alignment(docs, *tokenizers(), chunk_bytes).spans().drop("row")
    assert Counter(map(tuple, spans.collect())) == brute_force_spans(rows)


def test_empty_input_returns_empty_results(spark):
    alignment = Alignment(texts_table(spark, []), *tokenizers())
    assert (
        not collect_alignment_results(alignment) and alignment.pair_counts().isEmpty()
    )
    assert alignment.spans().isEmpty()


def test_query_returns_groups_digest_per_document(spark, small):
    expected, _ = brute_force_alignment(sorted(read_stored_texts(small)))
    assert collect_sorted_tuples(queries.aligned_tokenizers(spark, small)) == [
        (*doc_fields, groups and sha256(groups.encode()).hexdigest())
        for *doc_fields, groups in expected
    ]
