"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
from array import array
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from flatlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    translate_bytes,
)
from flatlens.llm.frames import map_texts, broadcast_with_code
from flatlens.llm.word_cache import WordCache

ID_BYTES = 4

# Configuration of tokenizers that lowercase, drop whitespace and split out runs of letters.
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {"type": "Split", "pattern": _WORD_PATTERN, "behavior": "Removed", "invert": True},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
WORD_WISE = {
    "normalizer": {"type": "Sequence", "normalizers": _NORMALIZERS},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS},
}

_OTHER, _BLANK, _LETTER, _STOP = range(4)
_KINDS = {_BLANK: " \t\n\v\f\r", _LETTER: ascii_letters, _STOP: '!"#$%&()*,.:;?'}
_KIND_OF_BYTE = bytes(
    next((kind for kind, members in _KINDS.items() if chr(value) in members), _OTHER)
    for value in range(256)
)


def with_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``: each full text's token ids followed by ``end_id``, as little-endian uint32.

    No special tokens are added, and null text is treated as empty. A tokenizer that encodes words
    independently is called once per distinct word; any other tokenizer receives whole texts.
    """
    encoder = _TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    broadcast = broadcast_with_code(docs.sparkSession, WordCache(encoder.ids))
    by_word = encoder.works_by_word

    def encode_batch(texts: pa.Array) -> dict:
        segments, text_offsets = (
            _split_words(texts) if by_word else (texts, np.arange(len(texts) + 1))
        )
        ids, offsets = broadcast.value.values(segments, "u4")
        offsets = offsets[text_offsets]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return {
            "ids": to_binary_array(ids.astype("<u4", copy=False), offsets).cast(
                pa.binary()
            )
        }

    return map_texts(docs, text_col, encode_batch, "ids binary")


class _TokenEncoder:
    def __init__(self, definition: str):
        self.definition = definition
        self.works_by_word = _supports_wordwise_encoding(json.loads(definition))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, segments: list[bytes]) -> list[bytes]:
        """Encode each segment as packed token ids.

        In word-wise mode, words of ASCII letters only need lowercasing before going to the model.
        """
        encode = self.tokenizer.encode
        tokenize = self.tokenizer.model.tokenize
        results = []
        for segment in segments:
            if self.works_by_word and segment.isalpha():
                ids = [token.id for token in tokenize(segment.lower().decode())]
            else:
                ids = encode(
                    segment.decode(errors="replace"), add_special_tokens=False
                ).ids
            results.append(array("I", ids).tobytes())
        return results


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding each word from ``_split_words`` matches encoding the whole text."""
    added_tokens = [token["content"].encode() for token in config["added_tokens"]]
    return (
        all(config[component] == expected for component, expected in WORD_WISE.items())
        and not any(token.isalpha() for token in added_tokens)
        and _split_words(pa.array(added_tokens, pa.binary()))[0].to_pylist()
        == added_tokens
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, and between a letter and a following punctuation mark.

    Returns the words of all texts in order, and each text's offset into them.
    """
    data, offsets = flatten_bytes(texts)
    kinds = translate_bytes(data, _KIND_OF_BYTE)
    is_nonspace = kinds != _BLANK
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_nonspace[1:] != is_nonspace[:-1]) | (
        kinds[:-1] == _LETTER
    ) & (kinds[1:] == _STOP)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = is_nonspace[bounds[:-1]]
    words = to_binary_array(
        data[is_nonspace], lengths_to_offsets(np.diff(bounds)[is_word])
    )
    return words, np.searchsorted(bounds[:-1][is_word], offsets)
