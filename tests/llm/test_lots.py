from collections import Counter

from pyspark.sql.functions import expr

from flatlens.llm import lots, packing, suffix_dedup
from flatlens.llm.queries import END_ID, PACKING_TOKENIZER
from flatlens.llm.word_cache import resolve_tokenizer_path
from tests.llm.samples import random_prose, texts_table


def test_skewed_duplicates_are_partitioned_evenly_regardless_of_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(lots, "COPIES_PER_RUN", 64)
    rows = [
        *[(None, "x" * 68)] * 900,
        *((i, "y" * 68) for i in range(97)),
        *[(7, None)] * 2,
    ]
    results = []
    for ordered_rows in (rows, rows[::-1]):
        hashed, num_partitions = lots.assign_partition_hashes(
            texts_table(spark, ordered_rows), 10_000
        )
        results.append(
            Counter((row.doc_id, row.text, row.lot) for row in hashed.collect())
        )
    assert results[0] == results[1] and num_partitions == 10
    assert Counter(row[:2] for row in results[0].elements()) == Counter(rows)
    assert (
        max(
            Counter(
                row_hash % num_partitions for *_, row_hash in results[0].elements()
            ).values()
        )
        < 150
    )


def test_cross_block_dedup_only_removes_substrings_seen_in_lower_doc_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 2000)
    rows = [(1, "abcdefgh"), *[(2, "abcdefgh-ijklmnop")] * 300, (3, "ijklmnop!")]
    docs = texts_table(spark, rows, "lot", "count").withColumn(
        "tags", expr("map('a', doc_id)")
    )
    deduplicated = suffix_dedup.remove_duplicate_substrings(docs, width=8).collect()
    assert Counter(
        (row.tags["a"], row.lot, bytes(row.kept)) for row in deduplicated
    ) == {
        (1, "extra", b"abcdefgh"): 1,
        (2, "extra", b"-ijklmnop"): 300,
        (3, "extra", b"!"): 1,
    }


def test_packing_spreads_duplicates_across_pools_without_losing_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_BYTES", 10_000)
    docs = texts_table(spark, [(5, random_prose(1, 40, "abcd"))] * 400)
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
    ).collect()
    tokens_per_pool = Counter()
    for piece in pieces:
        tokens_per_pool[piece.sequence_id >> 32] += piece.length
    assert tokens_per_pool.total() == 400 * pieces[0].doc_tokens
    assert max(tokens_per_pool.values()) < tokens_per_pool.total() / 4
