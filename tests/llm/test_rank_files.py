"""Compare rank file models with ``tiktoken``. Fuzz texts and small vocabularies are synthetic."""

import random
from base64 import b64decode, b64encode
from itertools import product
from pathlib import Path

import pytest
import tiktoken

from flatlens.llm import arrays, bpe
from flatlens.llm.word_cache import resolve_tokenizer_path
from tests.llm.samples import (
    FOREIGN_TEXTS,
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    random_prose,
    texts_table,
)
from tests.llm.test_bpe import tokenize_with_model, pack_ids

FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
# Pre-tokenization regex for byte-level BPE.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPECIAL_TOKENS = {"<|endoftext|>": 50_300}
BYTE_TOKENS = [bytes([value]) for value in range(256)]


def tokenize_with_library(
    path: str, texts: list[str | None], special_tokens: dict | None = None
) -> list[tuple]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    tokenizer = tiktoken.Encoding(
        "test",
        pat_str=PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens or {},
    )
    id_lists = [tokenizer.encode(text or "", allowed_special="all") for text in texts]
    return [(ids, tokenizer.decode(ids)) for ids in id_lists]


def write_rank_file(directory: Path, tokens: list[bytes]) -> str:
    lines = (b"%s %d\n" % (b64encode(token), rank) for rank, token in enumerate(tokens))
    (path := directory / "tiny.tiktoken").write_bytes(b"".join(lines))
    return str(path)


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("special", [None, SPECIAL_TOKENS])
def test_fuzz_texts_and_long_words_match_library(monkeypatch, name, special):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 700)
    texts = [
        *EDGE_CASE_TEXTS,
        *FOREIGN_TEXTS,
        *generate_fuzz_texts(5, 2000),
        "".join(generate_fuzz_texts(6, 300)),
    ]
    texts += [
        random_prose(1, 1500, "etaoinsh").replace(" ", ""),
        "ab" * 700,
        "-" * 999,
        "漢字" * 400,
    ]
    path = resolve_tokenizer_path(name)
    assert tokenize_with_model(
        bpe.RankFileModel(path, special), texts
    ) == tokenize_with_library(path, texts, special)


@pytest.mark.parametrize("seed", range(6))
def test_merges_match_library_for_arbitrary_rank_order(monkeypatch, tmp_path, seed):
    """Cover tokens that rank before their parts, have multiple splits, or are unreachable by merges."""
    monkeypatch.setattr(bpe, "SHORT_WORD", 3)
    words = [
        "".join(letters)
        for size in range(2, 10)
        for letters in product("ab", repeat=size)
    ]
    tokens = random.Random(seed).sample(
        [word.encode() for word in words if len(word) <= 4], 18
    )
    path = write_rank_file(tmp_path, BYTE_TOKENS + tokens)
    assert tokenize_with_model(bpe.RankFileModel(path), words) == tokenize_with_library(
        path, words
    )


def test_round_trip_preserves_rows_and_text(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", random_prose(1, 500) * 1000]
    path = resolve_tokenizer_path(FILES[1])
    model = bpe.RankFileModel(path, SPECIAL_TOKENS)
    docs = texts_table(spark, [(None, text) for text in texts], "ids", "decoded")
    expected = [
        (None, len(ids), pack_ids(ids), text or "")
        for text, (ids, _) in zip(
            texts, tokenize_with_library(path, texts, SPECIAL_TOKENS)
        )
    ]
    assert bpe.round_trip(docs, model).collect() == expected
    assert bpe.round_trip(texts_table(spark, []), model).collect() == []


def test_rejects_missing_byte_tokens_and_duplicate_ids(tmp_path):
    with pytest.raises(ValueError, match="some bytes have no token"):
        bpe.RankFileModel(write_rank_file(tmp_path, BYTE_TOKENS[:-1]))
    with pytest.raises(ValueError, match="an id twice"):
        bpe.RankFileModel(write_rank_file(tmp_path, BYTE_TOKENS), {"<end>": 255})
