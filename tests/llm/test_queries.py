"""Tests for the columns that the predefined queries derive from operator output."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from flatlens.llm import queries
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import read_stored_texts
from tests.llm.test_packing import encode_with_library
from tests.llm.test_simhash import fingerprint
from tests.llm.test_suffix_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def texts(small) -> dict[int, str]:
    return dict(sorted(read_stored_texts(small)))


def test_token_counts_match_encodings_and_all_texts_round_trip(spark, small, texts):
    encoded = queries.sentencepiece_round_trip(spark, small).filter("round_trip")
    counts = collect_sorted_tuples(
        queries.document_token_counts(spark, small), "doc_id", "n_tokens"
    )
    assert collect_sorted_tuples(encoded, "doc_id", "n_tokens") == counts and len(
        counts
    ) == len(texts)


def test_repeated_passage_stats_match_brute_force(spark, small, texts):
    assert collect_sorted_tuples(queries.repeated_passages(spark, small)) == sorted(
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(
            list(texts.items()), 50
        )
    )


def test_piece_checksums_match_token_ids(spark, small, texts):
    ids_by_doc = dict(
        zip(texts, encode_with_library(queries.PACKING_TOKENIZER, list(texts.values())))
    )
    pieces = collect_sorted_tuples(
        queries.packed_pieces(spark, small), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in pieces) == sum(
        map(len, ids_by_doc.values())
    )
    for doc_id, start, length, checksum in pieces:
        assert checksum == crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )


def test_fingerprints_have_sixteen_hex_digits(spark, small, texts):
    actual = collect_sorted_tuples(
        queries.simhash_near_duplicates(spark, small), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{fingerprint(text):016x}") for doc_id, text in texts.items()
    ]


def test_holds_out_one_seventh_by_doc_id_hash(spark, small, texts):
    actual = collect_sorted_tuples(
        queries.language_model_scores(spark, small), "doc_id", "held_out"
    )
    assert actual == [
        (doc_id, crc32(str(doc_id).encode()) % 7 == 2) for doc_id in texts
    ]


def test_assigns_languages_to_all_rows_and_url_verdicts_to_pages(spark, small, texts):
    rows = queries.identified_languages(spark, small).collect()
    pages = [row for row in rows if row.page_id is not None]
    assert sorted(
        row.doc_id for row in rows if row.page_id is None and row.kept
    ) == list(texts)
    assert sum(row.text_language == row.declared for row in pages) >= 0.9 * len(pages)
    verdicts = dict(
        collect_sorted_tuples(queries.url_verdicts(spark, small), "page_id", "verdict")
    )
    assert sorted(verdicts) == sorted(row.page_id for row in pages)
    assert set(verdicts.values()) == {"allow", "block"}
