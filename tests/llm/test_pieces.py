import struct
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from flatlens.llm import piece_coding, pieces, queries, token_counts, word_cache
from flatlens.llm.pieces import START, PieceModel
from flatlens.llm.queries import PIECE_MODEL
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, read_stored_texts, texts_table


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model_file(request, tmp_path_factory) -> str:
    """Return the path to the BPE model, or to a unigram copy with synthetic integer scores."""
    path = word_cache.resolve_tokenizer_path(PIECE_MODEL)
    if request.param == "bpe":
        return path
    processor = SentencePieceProcessor(model_file=path)
    fields = []
    for field_number, message in pieces._parse_protobuf_fields(
        PieceModel(path).serialized
    ):
        # Protobuf keeps a field's last value, so appending overrides the score or model type.
        if field_number == 1 and processor.get_score(len(fields)):
            message += b"\x15" + struct.pack("<f", -len(fields).bit_length())
        elif field_number == 2:
            message += b"\x18\x01"
        fields.append(
            bytes([field_number << 3 | 2, len(message) % 128 | 128, len(message) >> 7])
            + message
        )
    unigram_path = tmp_path_factory.mktemp("vocabulary") / "unigram.model"
    unigram_path.write_bytes(b"".join(fields))
    return str(unigram_path)


@pytest.fixture(scope="module")
def rows(small) -> list[tuple]:
    padded_texts = [" " * count + "x" + " " * count for count in (2, 3, 15, 16, 17, 40)]
    extra_rows = enumerate(
        [*EDGE_CASE_TEXTS, *padded_texts, "=" * 100, "abcdefg" * 20_000], 1000
    )
    return [
        (None, "no id"),
        *read_stored_texts(small),
        *extra_rows,
        (2000, "twice"),
        (2000, "twice"),
    ]


def test_ids_match_library_and_decode_to_original_text(spark, model_file, rows):
    model = PieceModel(model_file)
    processor = SentencePieceProcessor(model_file=model_file)
    encoded = piece_coding.encode(texts_table(spark, rows, "ids", "decoded"), model)
    actual = (
        piece_coding.decode(encoded, model).select("doc_id", "ids", "decoded").collect()
    )
    assert actual == [
        (doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows
    ]


def test_counts_match_library_when_trie_and_cache_overflow(
    spark, model_file, rows, monkeypatch
):
    monkeypatch.setattr(token_counts, "TRIE_NODES", 5000)
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 50_000)
    monkeypatch.setattr("flatlens.llm.arrays.SLICE_BYTES", 20_000)
    processor = SentencePieceProcessor(model_file=model_file)
    counts = token_counts.count_tokens(
        texts_table(spark, rows, "n_tokens"), PieceModel(model_file)
    )
    expected = [(doc_id, len(processor.encode(text or ""))) for doc_id, text in rows]
    assert counts.select("doc_id", "n_tokens").collect() == expected


def test_finds_optimal_segmentation_score_when_merges_are_disabled():
    model = PieceModel(
        word_cache.resolve_tokenizer_path(PIECE_MODEL), follow_merges=False
    )

    @cache
    def get_best_score(text: str) -> float:
        prefixes = (
            text[:end] for end in range(1, len(text) + 1) if text[:end] in model.pieces
        )
        return max(
            (
                model.pieces[prefix][1] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for word in (" unbelievably", " internationalization", "ththe", " Straßenbahn"):
        path = [START]
        model.extend(path, word)
        assert path[-1][1] == get_best_score(word)


def brute_force_encode(model: PieceModel, text: str | None) -> list[int]:
    """Encode the full text by trying every piece at each position. Ties favor the longer last piece."""
    text = f" {text}" if text else ""
    best = [(0.0, 0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + piece[1], start, [piece[0]])
            for start in range(max(end - 20, 0), end)
            if (piece := model.pieces.get(text[start:end]))
        ]
        fallback = (
            best[-1][0] + model.unknown_score,
            end - 1,
            model.fallback_ids(text[end - 1]),
        )
        best.append(max(candidates or [fallback], key=lambda candidate: candidate[0]))
    ids, end = [], len(text)
    while end:
        _, end, piece_ids = best[end]
        ids += reversed(piece_ids)
    return ids[::-1]


def test_queries_match_brute_force_segmentation(spark, rows, tmp_path):
    model = PieceModel(
        word_cache.resolve_tokenizer_path(PIECE_MODEL), follow_merges=False
    )
    texts = [text for _, text in rows]
    texts_table(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [brute_force_encode(model, text) for text in texts]
    encoded = collect_sorted_tuples(
        queries.sentencepiece_round_trip(spark, str(tmp_path))
    )
    assert encoded == [
        (doc_id, ids, len(ids), True) for doc_id, ids in enumerate(expected)
    ]
    counts = collect_sorted_tuples(
        queries.document_token_counts(spark, str(tmp_path)), "doc_id", "n_tokens"
    )
    assert counts == list(enumerate(map(len, expected)))


def test_changing_piece_score_changes_ids_and_count(spark):
    model = PieceModel(
        word_cache.resolve_tokenizer_path(PIECE_MODEL), follow_merges=False
    )
    docs, (whole_word_id, _) = texts_table(spark, [(1, "the")]), model.pieces[" the"]

    def encode_and_count() -> tuple:
        counts = token_counts.count_tokens(docs, model)
        return piece_coding.encode(docs, model).first().ids, counts.first().n_tokens

    assert encode_and_count() == ([model.pieces[" t"][0], model.pieces["he"][0]], 2)
    model.pieces[" the"] = whole_word_id, -1.0
    assert encode_and_count() == ([whole_word_id], 1)


def test_shared_prefix_is_scored_once():
    trie = token_counts.ScoreTrie(
        PieceModel(word_cache.resolve_tokenizer_path(PIECE_MODEL))
    )
    counts = [
        trie.insert(word)
        for word in (" walk", " walking", " walked", " wal", " walking")
    ]
    assert counts == [1] * 5
    assert len(trie.cells) == 1 + len(" walk" + "ing" + "ed")


def test_decode_handles_malformed_id_lists(spark):
    path = word_cache.resolve_tokenizer_path(PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    hello_ids = processor.encode("Hello there")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**6],
        [*hello_ids, lead_byte_id],
        [1],
    ]
    encoded = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<long>")
    actual = [
        row.decoded for row in piece_coding.decode(encoded, PieceModel(path)).collect()
    ]
    assert actual == [
        "",
        "",
        "Hello there",
        "Hello there" + " ⁇ " * 3,
        "Hello there\ufffd",
        "",
    ]


def test_token_totals_and_empty_input(spark):
    model = PieceModel(word_cache.resolve_tokenizer_path(PIECE_MODEL))
    counts = token_counts.count_tokens(
        texts_table(spark, [(1, "a b"), (2, "c")], "source"), model
    )
    assert collect_sorted_tuples(token_counts.token_totals(counts, ["source"])) == [
        ("extra", 2, 3, 2)
    ]
    assert token_counts.count_tokens(texts_table(spark, []), model).collect() == []
    encoded = piece_coding.encode(texts_table(spark, []), model)
    assert piece_coding.decode(encoded, model).collect() == []
