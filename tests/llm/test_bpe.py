"""Compare BPE encoding and decoding with the ``tokenizers`` library. Fuzz texts are synthetic."""

import json
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flatlens.llm import arrays, bpe, queries, word_cache
from flatlens.llm.word_cache import resolve_tokenizer_path
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    random_prose,
    read_stored_texts,
    texts_table,
)

TOKENIZER_FILES = [queries.PACKING_TOKENIZER, queries.BYTE_TOKENIZER]


def tokenize_with_library(
    path: str, texts: list[str | None], match_special: bool = True
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not match_special
    id_lists = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [(ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in id_lists]


def tokenize_with_model(model: bpe.BpeModel, texts: list[str | None]) -> list[tuple]:
    ids, offsets = model.encode(pa.array(texts, pa.binary()))
    decoded = model.decode(ids, offsets).cast(pa.string()).to_pylist()
    return list(zip(arrays.to_list_array(ids, offsets).to_pylist(), decoded))


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("match_special", [True, False])
def test_fuzz_texts_match_library_with_small_slices(monkeypatch, name, match_special):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 700)
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 20_000)
    path = resolve_tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(1, 2000)]
    texts += ["".join(generate_fuzz_texts(2, 300)), "", "last"]
    model = bpe.BpeModel(path, match_special)
    assert tokenize_with_model(model, texts) == tokenize_with_library(
        path, texts, match_special
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("short_word", [1, 5, bpe.SHORT_WORD])
def test_long_words_match_library(monkeypatch, name, short_word):
    monkeypatch.setattr(bpe, "SHORT_WORD", short_word)
    words = [random_prose(seed, 1500, "etaoinsh").replace(" ", "") for seed in range(3)]
    words += [
        "a" * 1001,
        "ab" * 700,
        "-" * 999,
        "=-" * 333 + "=" * 130,
        "漢字" * 400,
        "😀" * 301,
    ]
    path = resolve_tokenizer_path(name)
    assert tokenize_with_model(bpe.BpeModel(path), words) == tokenize_with_library(
        path, words
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_whitespace_before_special_token_is_not_split(monkeypatch, name):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 1)
    whitespace_runs = map("".join, product(["", " ", "\n", "\xa0"], repeat=3))
    texts = [
        f"end{run}{token}{run}next"
        for run in whitespace_runs
        for token in ("<|endoftext|>", "<b>")
    ]
    path = resolve_tokenizer_path(name)
    assert tokenize_with_model(bpe.BpeModel(path), texts) == tokenize_with_library(
        path, texts
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties(monkeypatch):
    merges = [
        ["c", "c"],
        ["b", "c"],
        ["a", "b"],
        ["a", "a"],
        ["aa", "ab"],
        ["ab", "cc"],
    ]
    tokens = ["a", "b", "c", *map("".join, merges)]
    merge_table = bpe.Merges(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )

    def brute_force_merge(parts: list[str]) -> list[str]:
        for pair, i in product(merges, range(len(parts))):
            if parts[i : i + 2] == pair:
                return brute_force_merge([*parts[:i], "".join(pair), *parts[i + 2 :]])
        return parts

    assert [tokens[token_id] for token_id in merge_table.ids("aaa")] == ["aa", "a"]
    for short_word, letters in product([2, 9], product("abc", repeat=7)):
        monkeypatch.setattr(bpe, "SHORT_WORD", short_word)
        assert [
            tokens[token_id] for token_id in merge_table.ids("".join(letters))
        ] == brute_force_merge([*letters])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_preserves_rows_and_extra_columns(spark, name):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", random_prose(1, 500) * 1000]
    path = resolve_tokenizer_path(name)
    rows = [(i or None, text) for i, text in enumerate(texts)]
    model = bpe.BpeModel(path)
    docs = texts_table(spark, rows, "ids", "n_tokens", "decoded", "a.b")
    expected = [
        (doc_id, "extra", len(ids), pack_ids(ids), decoded)
        for (doc_id, _), (ids, decoded) in zip(rows, tokenize_with_library(path, texts))
    ]
    assert bpe.round_trip(docs, model).collect() == expected
    decoded = bpe.decode(bpe.encode(docs, model), model)
    assert decoded.collect() == [(*row[:3], row[4]) for row in expected]
    if name == queries.BYTE_TOKENIZER:
        assert [row[4] for row in expected] == [text or "" for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_arbitrary_ids_matches_library(spark, name):
    rng = random.Random(3)
    path = resolve_tokenizer_path(name)
    candidate_ids = [*range(90, 260), *range(49_400, 49_410), 50_256, 2**32 - 1]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(500)]
    encoded = spark.createDataFrame(
        [(None,), *((pack_ids(ids),) for ids in id_lists)], "ids binary"
    )
    actual = [
        row.decoded
        for row in bpe.decode(encoded.coalesce(1), bpe.BpeModel(path)).collect()
    ]
    assert actual == Tokenizer.from_file(path).decode_batch([[], *id_lists], False)


def test_supports_prefix_space_and_nfkc_but_rejects_dropout(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"], config["normalizer"] = True, {
        "type": "NFKC"
    }
    path = tmp_path / "changed.json"
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(4, 200)]
    path.write_text(json.dumps(config))
    assert tokenize_with_model(bpe.BpeModel(str(path)), texts) == tokenize_with_library(
        str(path), texts
    )
    config["model"]["dropout"] = 0.1
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="uses dropout"):
        bpe.BpeModel(str(path))


def test_empty_input_returns_no_rows(spark):
    model = bpe.BpeModel(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    assert bpe.decode(bpe.encode(texts_table(spark, []), model), model).collect() == []


def test_round_trip_query_digests_match_library(spark, small):
    doc_ids, texts = zip(*sorted(read_stored_texts(small)))
    tokenized = tokenize_with_library(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER), texts
    )
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, small)) == [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (ids, decoded) in zip(doc_ids, tokenized)
    ]
