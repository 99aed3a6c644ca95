from collections import Counter, defaultdict
from fractions import Fraction
from math import log10, prod

import pytest
from pyspark.sql.functions import col, lit, pmod

from flatlens.llm import arrays, key_tables, lm_scoring
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    random_prose,
    read_stored_texts,
    texts_table,
)


def get_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, context bytes, bit) for each bit of the encoded text."""
    encoded = (
        bytes(depth) + b"".join(word + b" " for word in split_ascii_words(text)) + b"\n"
    )
    for i in range(depth, len(encoded)):
        bits = f"{encoded[i]:08b}"
        yield from ((bits[:n], encoded[i - depth : i], bits[n]) for n in range(8))


def weighted(seen: Counter) -> Fraction:
    """Compute the exact context tree weighting (CTW) probability from (context, bit) counts."""
    counts = [sum(n for (_, bit), n in seen.items() if bit == value) for value in "01"]
    kt_estimate = Fraction(
        prod(prod(range(1, 2 * n, 2)) for n in counts),
        prod(range(2, 2 * sum(counts) + 1, 2)),
    )
    children = defaultdict(Counter)
    for (context, bit), n in seen.items():
        if context:
            children[context[-1]][context[:-1], bit] = n
    return (
        (kt_estimate + prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 500_000), (4, 6)])
def test_score_matches_exact_ctw_probability(spark, monkeypatch, depth, broadcast_keys):
    monkeypatch.setattr(key_tables, "BROADCAST_KEYS", broadcast_keys)
    training_rows = [
        (1, "abra cadabra ABRA"),
        (2, "bar abra é"),
        (2, "bar abra é"),
        (None, "a"),
        (3, None),
    ]
    rows = [*training_rows, (10, "abra zebra\té"), (11, "")]
    trees = defaultdict(Counter)
    for _, text in training_rows:
        for prefix, context, bit in get_bit_contexts(text, depth):
            trees[prefix][context, bit] += 1

    def compute_score(text: str | None) -> float:
        return sum(
            log10(
                weighted(trees[prefix] + Counter([(context, bit)]))
                / weighted(trees[prefix])
            )
            for prefix, context, bit in get_bit_contexts(text, depth)
        )

    docs = texts_table(spark, rows, "score", "key", "row", "held_out")
    actual = collect_sorted_tuples(
        lm_scoring.score_texts(docs, col("doc_id") >= 10, depth), "doc_id", "score"
    )
    expected = sorted(
        ((doc_id, compute_score(text)) for doc_id, text in rows),
        key=lambda x: x[0] or 0,
    )
    assert actual == [
        (doc_id, pytest.approx(value, rel=1e-9)) for doc_id, value in expected
    ]


def test_word_counts_are_exact_and_held_out_text_scores_better_than_noise(
    spark, small, monkeypatch
):
    monkeypatch.setattr(key_tables, "BROADCAST_KEYS", 3000)
    monkeypatch.setattr(key_tables, "COMBINED_KEYS", 5000)
    noise_row = (-1, random_prose(1, 300, "qxzjkvw0123"))
    rows = [noise_row, *read_stored_texts(small), *enumerate(EDGE_CASE_TEXTS, 1000)]
    tokens = {doc_id: [*split_ascii_words(text), None] for doc_id, text in rows}
    counts = Counter(x for doc_id in tokens if doc_id % 5 != 4 for x in tokens[doc_id])
    smoothed_total = counts.total() + len(counts) + 1
    held_out = pmod("doc_id", lit(5)) == 4
    scored = sorted(
        lm_scoring.score_texts(texts_table(spark, rows), held_out).collect()
    )
    assert [row[:6] for row in scored] == [
        (
            doc_id,
            doc_id % 5 == 4,
            len(doc_tokens),
            sum(x in counts for x in doc_tokens),
            counts.total(),
            pytest.approx(
                sum(log10((counts[x] + 1) / smoothed_total) for x in doc_tokens),
                rel=1e-9,
            ),
        )
        for doc_id, doc_tokens in sorted(tokens.items())
    ]
    held_out_bpb = sorted(
        row.bits_per_byte for row in scored if row.held_out and 0 <= row.doc_id < 1000
    )
    assert held_out_bpb[len(held_out_bpb) // 2] < 3 < 6 < scored[0].bits_per_byte


@pytest.mark.parametrize(
    ("slice_bytes", "copies"), [(9, 1), (arrays.SLICE_BYTES, 5000)]
)
def test_scores_are_independent_of_slice_size(spark, monkeypatch, slice_bytes, copies):
    monkeypatch.setattr(key_tables, "BROADCAST_KEYS", 600)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a b c d e f g h i j k l m",
        random_prose(1, 100) * copies,
        random_prose(2, 100),
    ]
    docs = texts_table(spark, list(enumerate(texts)))
    results = []
    for size in (2**30, slice_bytes):
        monkeypatch.setattr(arrays, "SLICE_BYTES", size)
        results.append(
            collect_sorted_tuples(lm_scoring.score_texts(docs, col("doc_id") % 2 == 1))
        )
    assert results[1] == [pytest.approx(row, rel=1e-9) for row in results[0]]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = lm_scoring.score_texts(
        texts_table(spark, [(1, "a b")]), lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert (row.n_bytes, row.bits_per_byte) == (5, pytest.approx(8))


def test_empty_input_returns_no_rows(spark):
    assert lm_scoring.score_texts(texts_table(spark, []), lit(False)).collect() == []
