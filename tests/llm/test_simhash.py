import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flatlens.llm import arrays, components, simhash
from tests.comparing import physical_plan, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    random_prose,
    connected_components,
    read_stored_texts,
    texts_table,
)


def fingerprint(text: str | None) -> int:
    words = split_ascii_words(text)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(2)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    bit_samples = (rng.sample(range(0, 64, 3), rng.randint(0, 6)) for _ in range(count))
    flip_masks = (sum(1 << bit for bit in bits) for bits in bit_samples)
    return sorted({rng.choice(centers) ^ mask for mask in flip_masks})


def test_fingerprints_and_components_match_brute_force(spark, small):
    long_text = random_prose(1, 3000)
    extra_texts = [
        *EDGE_CASE_TEXTS,
        long_text.upper(),
        *(long_text[i:] for i in range(0, 3000, 150)),
    ]
    rows = [*read_stored_texts(small), *enumerate(extra_texts, 1000)]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = connected_components(fingerprints, edges)
    docs_df = texts_table(spark, rows, "fingerprint", "component_id", "key", "leader")
    actual = [
        (a, b % 2**64, c)
        for a, b, c in collect_sorted_tuples(simhash.near_duplicates(docs_df))
    ]
    assert actual == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize("slice_bytes", [3, arrays.SLICE_BYTES])
def test_long_text_fingerprint_includes_all_shingles(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(arrays, "SLICE_BYTES", slice_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        "three short words",
        random_prose(1, 300) + random_prose(2, 500) * (slice_bytes // 2000),
    ]
    fingerprints_df = simhash.with_fingerprint(
        texts_table(spark, list(enumerate(texts)))
    )
    actual = [
        value % 2**64
        for _, value in collect_sorted_tuples(fingerprints_df, "doc_id", "fingerprint")
    ]
    assert actual == list(map(fingerprint, texts))


@pytest.mark.parametrize("budget", [0, 1, 3, 5])
def test_trie_join_finds_each_close_pair_once_per_tree(monkeypatch, budget):
    monkeypatch.setattr(simhash, "FRONTIER_PAIRS", 100)
    fingerprints = make_clustered_fingerprints(300) * 2
    tree_ids = np.arange(len(fingerprints)) * 2 // len(fingerprints)
    batches = simhash.find_close_pairs(
        np.array(fingerprints, np.uint64), tree_ids, budget
    )
    actual = sorted(
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if tree_ids[a] == tree_ids[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= budget
    ]


def test_splitting_oversized_subtrees_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_PRINTS", 20)
    fingerprints = (
        np.array(make_clustered_fingerprints(400), np.uint64).view(np.int64).tolist()
    )
    nodes_df = spark.createDataFrame([(x,) for x in fingerprints], "node long")
    components_df = components.connected_components(
        simhash.hamming_links(nodes_df, len(fingerprints), 3)
    )
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    expected = connected_components(fingerprints, edges)
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_dedup_keeps_exactly_one_row_per_component(spark):
    a, b, c, d = (random_prose(seed, 50) for seed in range(4))
    rows = [(2, a), (1, a), (1, a), (None, a), (None, b), (None, b), (5, c), (5, d)]
    rows += [(7, None), (6, "")]
    deduped_df = simhash.drop_near_duplicates(
        texts_table(spark, rows, "key", "row", "_rank")
    )
    assert deduped_df.columns == ["doc_id", "text", "key", "row", "_rank"]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, b),
        (1, a),
        *sorted([(5, c), (5, d)]),
        (6, ""),
    ]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    deduped_df = simhash.drop_near_duplicates(
        texts_table(spark, [(1, "a"), (2, "a"), (3, "b")])
    )
    assert "hashpartitioning" not in physical_plan(deduped_df)
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(1,), (3,)]


def test_empty_input_returns_no_components(spark):
    assert simhash.near_duplicates(texts_table(spark, [])).collect() == []


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_other_columns_break_ties_on_id_and_text(spark, sources):
    rows = [(1, "one and the same text", source, {"seen": 1}) for source in sources]
    schema = "doc_id long, text string, `meta.source` string, tie map<string, int>"
    deduped_df = simhash.drop_near_duplicates(
        spark.createDataFrame(rows, schema).coalesce(1)
    )
    assert [tuple(row) for row in deduped_df.collect()] == [rows[sources.index("a")]]
