"""Byte-pair encoding and decoding of DataFrames, using a ``tokenizers`` or ``tiktoken`` file.

A short word is merged in one contiguous array that holds the ranks of its adjacent pairs: find the
lowest rank, merge that pair, and recompute the two neighboring ranks. The ``tokenizers`` library is
only used to normalize and pre-tokenize words that are not plain ASCII, so that its Unicode tables
apply.
"""

import json
import re
from array import array
from base64 import b64decode
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from flatlens.llm.arrays import (
    SPACE,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_text_batches,
    translate_bytes,
)
from flatlens.llm.frames import broadcast_with_code, replace_texts
from flatlens.llm.token_ids import ID_BYTES, WORD_WISE
from flatlens.llm.word_cache import WordCache

SHORT_WORD = 48

# Matches before a space followed by a known non-whitespace character. No pre-token spans it.
WORD_BORDER = re.compile(rb"(?<=\S)(?= [!-~\xc3-\xe0\xe4-\xf4])")

_NO_RANK = 2**29
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_SPACE_FIRST = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
}

# Vocabularies map visible Latin-1 bytes to themselves, and the rest to code points from U+0100 on.
_HIDDEN = [
    value for value in range(256) if value == SPACE or not chr(value).isprintable()
]
_SYMBOLS = [
    chr(256 + _HIDDEN.index(value) if value in _HIDDEN else value)
    for value in range(256)
]
_BYTE_OF_SYMBOL = {symbol: value for value, symbol in enumerate(_SYMBOLS)}

_UNSURE, _BLANK, _VISIBLE, _LETTER, _STOP = range(5)
_KINDS = {
    **dict.fromkeys(
        (x for x in range(256) if WORD_BORDER.search(b"a %c" % x)), _VISIBLE
    ),
    **dict.fromkeys(b" \t\n\v\f\r", _BLANK),
    **dict.fromkeys(ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b'!"#$%&()*,.:;?', _STOP),
}
_KIND_OF_BYTE = bytes(_KINDS.get(value, _UNSURE) for value in range(256))


def encode(df: DataFrame, model: "BpeModel", text_col: str = "text") -> DataFrame:
    """Replace the text column with ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    No special tokens are added. On equal ranks, the leftmost pair merges first. Null and empty
    texts have no ids. Very long texts and words are processed in chunks, so a task holds little
    more than the text and its ids in memory. Other columns pass through unless they share a name
    with an output column. There is no shuffle, duplicate rows are preserved, and empty input gives
    empty output.
    """
    broadcast_model = broadcast_with_code(df.sparkSession, model)

    def encode_batch(texts: pa.Array) -> dict:
        return _id_columns(*broadcast_model.value.encode(texts))

    return replace_texts(df, text_col, encode_batch, "n_tokens bigint, ids binary")


def decode(df: DataFrame, model: "BpeModel", ids_col: str = "ids") -> DataFrame:
    """Replace the ids from ``encode`` with a ``decoded`` text column, using the model's decoder.

    A model without a decoder joins its tokens with spaces. Special tokens are kept. Null decodes to
    an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    Other columns, duplicate rows and empty input are handled as in ``encode``.
    """
    broadcast_model = broadcast_with_code(df.sparkSession, model)

    def decode_batch(packed_ids: pa.Array) -> dict:
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"{ids_col} does not hold whole {ID_BYTES}-byte ids")
        return {
            "decoded": broadcast_model.value.decode(
                data.view("<u4"), offsets // ID_BYTES
            )
        }

    return _cast_decoded_to_string(
        replace_texts(df, ids_col, decode_batch, "decoded binary")
    )


def round_trip(df: DataFrame, model: "BpeModel", text_col: str = "text") -> DataFrame:
    """Like ``encode``, but also add the ``decoded`` text in the same Python worker pass."""
    broadcast_model = broadcast_with_code(df.sparkSession, model)

    def round_trip_batch(texts: pa.Array) -> dict:
        ids, offsets = broadcast_model.value.encode(texts)
        return _id_columns(ids, offsets) | {
            "decoded": broadcast_model.value.decode(ids, offsets)
        }

    schema = "n_tokens bigint, ids binary, decoded binary"
    return _cast_decoded_to_string(
        replace_texts(df, text_col, round_trip_batch, schema)
    )


class Merges:
    """The ranked merges of a vocabulary, applied to one word at a time."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str = ""
    ):
        self.vocabulary = vocabulary
        self.word_end = word_end
        self.ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self.results = [vocabulary[a + b] for a, b in merges]

    def ids(self, word: str) -> list[int] | array:
        """Return a word's token ids, in time linear rather than quadratic in its length.

        A long word is encoded in short chunks, each merged together with the last few tokens. A
        token sequence is a word's encoding if and only if every adjacent pair is the encoding of
        its own text. So if the first re-merged token is unchanged, all earlier tokens remain valid;
        otherwise the lookback doubles.
        """
        if len(word) <= SHORT_WORD:
            return self._merge(word, 0, len(word))[0]
        ids, starts = array("I"), array("I")
        for chunk_start in range(0, len(word), SHORT_WORD):
            end = min(chunk_start + SHORT_WORD, len(word))
            lookback = 2
            while True:
                prefix_len = max(len(ids) - lookback, 0)
                part_ids, part_starts = self._merge(
                    word, starts[prefix_len] if prefix_len else 0, end
                )
                if not prefix_len or part_ids[0] == ids[prefix_len]:
                    break
                lookback *= 2
            ids[prefix_len:], starts[prefix_len:] = array("I", part_ids), array(
                "I", part_starts
            )
        return ids

    def _merge(self, word: str, start: int, end: int) -> tuple[list[int], list[int]]:
        """Apply the merges to ``word[start:end]`` and return the token ids and start offsets."""
        get_rank = self.ranks.get
        id_by_rank = self.results
        part_ids = [*map(self.vocabulary.__getitem__, word[start:end])]
        if end == len(word):
            part_ids[-1] = self.vocabulary[word[-1] + self.word_end]
        part_starts = [*range(start, end)]
        ranks = [get_rank(pair, _NO_RANK) for pair in pairwise(part_ids)]
        while ranks and (min_rank := min(ranks)) != _NO_RANK:
            i = ranks.index(min_rank)
            part_ids[i] = merged_id = id_by_rank[min_rank]
            del part_ids[i + 1], part_starts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((part_ids[i - 1], merged_id), _NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank((merged_id, part_ids[i + 1]), _NO_RANK)
        return part_ids, part_starts


class RankedTokens(Merges):
    """The merges implied by a rank file: any pair that forms a token, ranked by that token's id."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__(vocabulary, [])
        splits = (
            (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
        )
        self.ranks = {
            (vocabulary[a], vocabulary[b]): vocabulary[a + b]
            for a, b in splits
            if a in vocabulary and b in vocabulary
        }
        self.results = range(max(vocabulary.values()) + 1)

    def ids(self, word: str) -> list[int] | array:
        """Encode an in-vocabulary word as one token, even if no merge sequence produces it."""
        return [self.vocabulary[word]] if word in self.vocabulary else super().ids(word)


class BpeModel:
    """A byte-level BPE model loaded from a tokenizer file. Truncation and padding are ignored.

    With ``match_special``, a special token's string in the input is encoded as that token;
    otherwise it is plain text. Files with unsupported options that affect the ids are rejected.
    """

    def __init__(self, path: str, match_special: bool = True):
        settings = self._settings(Path(path))
        if reason := _get_unsupported_reason(settings):
            raise ValueError(f"{path} is not supported: {reason}")
        self.merges = self._merges(settings["model"])
        added_tokens = settings["added_tokens"]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._decodes_bytes = settings["decoder"] is not None
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._steps = json.dumps(settings | empty_model)

        tokens_to_match = [
            token["content"]
            for token in added_tokens
            if match_special or not token["special"]
        ]
        longest_first = "|".join(
            map(re.escape, sorted(tokens_to_match, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._lowers, self._keeps_space = (
            all(settings[step] == value for step, value in preset.items())
            for preset in (WORD_WISE, _SPACE_FIRST)
        )
        self._by_word = (self._lowers or self._keeps_space) and not any(
            token.isalpha()
            or re.search(r"\s", token)
            or len(_split_words(pa.array([token]))[0]) > 1
            for token in tokens_to_match
        )
        # The pre-tokenizer sees whitespace before an added token as trailing, so don't split it.
        first_bytes = sorted({token.encode()[0] for token in tokens_to_match})
        self._kinds = bytes(
            _UNSURE if x in first_bytes else _KIND_OF_BYTE[x] for x in range(256)
        )
        negative_lookaheads = b"".join(rb"(?! \x%02x)" % value for value in first_bytes)
        self._border = re.compile(WORD_BORDER.pattern + negative_lookaheads)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if not self._by_word:
            return self._cache.values(to_binary_array(*flatten_bytes(texts)), "u4")
        id_chunks = [np.zeros(0, "u4")]
        counts = np.zeros(len(texts), np.int64)
        for batch in iter_text_batches(texts, self._border):
            words, text_offsets = _split_words(batch.texts, self._kinds)
            ids, offsets = self._cache.values(words, "u4")
            id_chunks.append(ids)
            counts[batch.rows] += np.diff(offsets[text_offsets])
        return np.concatenate(id_chunks), lengths_to_offsets(counts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between each pair of consecutive offsets to bytes."""
        data, token_offsets = flatten_bytes(
            self._spellings.take(ids.clip(max=len(self._spellings) - 1))
        )
        texts = to_binary_array(data, token_offsets[offsets]).cast(pa.binary())
        return (
            texts if self._decodes_bytes else pc.binary_replace_slice(texts, 0, 1, b"")
        )

    @property
    def surfaces(self) -> list[bytes]:
        """The raw bytes of each token, indexed by id."""
        return [
            (
                bytes(map(_BYTE_OF_SYMBOL.get, token))
                if _BYTE_OF_SYMBOL.keys() >= set(token)
                else token.encode()
            )
            for token in self._tokens()
        ]

    def _settings(self, file: Path) -> dict:
        return json.loads(file.read_text(encoding="utf-8"))

    def _merges(self, model: dict) -> Merges:
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return Merges(model["vocab"], pairs, model.get("end_of_word_suffix") or "")

    def _tokens(self) -> list[str]:
        token_by_id = {
            token_id: token
            for token, token_id in (self.merges.vocabulary | self._added).items()
        }
        return [
            token_by_id.get(token_id, "") for token_id in range(max(token_by_id) + 1)
        ]

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from id to decoded bytes, with a final empty entry for unknown ids."""
        if self._decodes_bytes:
            return pa.array([*self.surfaces, b""], pa.large_binary())
        space_prefixed = [token and f" {token}" for token in self._tokens()]
        return pa.array([*space_prefixed, ""], pa.large_binary())

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(
            lambda words: [array("I", self._ids(word)).tobytes() for word in words]
        )

    @cached_property
    def _library_steps(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._steps)
        return tokenizer.normalizer, tokenizer.pre_tokenizer

    def _ids(self, text: bytes) -> list[int] | array:
        if self._by_word and (letters := text.removeprefix(b" ")).isalpha():
            ascii_word = letters.lower() if self._lowers else text
            return self.merges.ids(ascii_word.decode().replace(" ", _SYMBOLS[SPACE]))
        (normalizer, pre_tokenizer), ids = self._library_steps, array("I")
        for i, segment in enumerate(
            self._added_pattern.split(text.decode(errors="replace"))
        ):
            if i % 2:
                ids.append(self._added[segment])
            elif segment:
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                for word, _ in pre_tokenizer.pre_tokenize_str(normalized):
                    ids.extend(self.merges.ids(word))
        return ids


class RankFileModel(BpeModel):
    """A model loaded from a ``tiktoken`` rank file, with one Base64 token and its id per line.

    Rank files define neither a split pattern nor special tokens. Texts are split with the
    byte-level BPE pattern: contractions, letters, digits, other symbols and whitespace.
    ``special`` maps special token strings to ids; without it, all input is plain text.
    """

    def __init__(self, path: str, special: dict[str, int] | None = None):
        self._special = special or {}
        super().__init__(path)

    def _settings(self, file: Path) -> dict:
        entries = filter(None, map(bytes.split, file.read_bytes().splitlines()))
        vocabulary = {
            "".join(_SYMBOLS[value] for value in b64decode(token)): int(rank)
            for token, rank in entries
        }
        ids = [*vocabulary.values(), *self._special.values()]
        if len(set(ids)) < len(ids):
            raise ValueError(f"{file} and its special tokens use an id twice")
        added_tokens = [
            {"content": x, "id": self._special[x], "special": True}
            for x in self._special
        ]
        return _SPACE_FIRST | {
            "model": {"type": "BPE", "vocab": vocabulary},
            "decoder": _SPACE_FIRST["pre_tokenizer"],
            "added_tokens": added_tokens,
        }

    def _merges(self, model: dict) -> Merges:
        return RankedTokens(model["vocab"])


def _get_unsupported_reason(settings: dict) -> str | None:
    """Return why a tokenizer's ids or decoded text cannot be reproduced, or None if supported."""
    model = settings["model"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        settings["pre_tokenizer"]
    ):
        return "it is no byte-level BPE"
    if not all(
        symbol + suffix in model["vocab"] for symbol in _SYMBOLS for suffix in suffixes
    ):
        return "some bytes have no token"
    if settings["decoder"] and settings["decoder"]["type"] != "ByteLevel":
        return f"its decoder is {settings['decoder']['type']}"
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if settings["normalizer"] else []),
    ]
    unsupported = [name for name in _UNSUPPORTED if model.get(name)]
    unsupported += [
        name
        for name in flags
        if any(token.get(name) for token in settings["added_tokens"])
    ]
    return f"it uses {', '.join(unsupported)}" if unsupported else None


def _split_words(
    texts: pa.Array, byte_kinds: bytes = _KIND_OF_BYTE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries, so that each distinct word is merged once.

    Splits before the last whitespace byte of a run, also after it unless it is a space, and between
    a letter and a punctuation mark. Returns all words in order, and each text's offset into them.
    """
    data, offsets = flatten_bytes(texts)
    kinds = translate_bytes(data, byte_kinds)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_last_whitespace = (
        (kinds[:-1] == _BLANK) & (kinds[1:] >= _VISIBLE) & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= is_last_whitespace & (data[:-1] != SPACE)
    is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _STOP)
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _id_columns(ids: np.ndarray, offsets: np.ndarray) -> dict:
    packed_ids = to_binary_array(ids.astype("<u4", copy=False), offsets)
    return {"n_tokens": np.diff(offsets), "ids": packed_ids.cast(pa.binary())}


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
