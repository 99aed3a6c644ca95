"""SentencePiece segmentation using an Aho-Corasick automaton and Viterbi search."""

from collections.abc import Iterator
from functools import cached_property
from io import BytesIO
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from flatlens.llm.arrays import to_binary_array, flatten_bytes

WORD_START = "▁"
MAX_CACHED_PAIRS = 500_000
STRIDE = 4096

# Viterbi cell for one position: (automaton state, best score, last piece id, token count).
Cell = tuple[int, float, int, int]
NO_PIECE = -1
START: Cell = (0, 0.0, NO_PIECE, 0)

# SentencePiece protobuf constants: field numbers, model types and piece types.
_PIECES, _TRAINER, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


class PieceModel:
    """Vocabulary and scores loaded from a SentencePiece unigram or BPE model file.

    The best segmentation maximizes the sum of piece scores. BPE scores are merge ranks, so two BPE
    pieces may only be adjacent if applying the merges to their characters yields the same pair.
    This reproduces the segmentation the model was trained with. ``follow_merges=False`` disables
    the constraint and treats any file as a unigram model.
    """

    def __init__(self, path: str, follow_merges: bool = True):
        self.serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.serialized)
        fields = list(_parse_protobuf_fields(self.serialized))
        piece_types = [
            dict(_parse_protobuf_fields(piece)).get(_TYPE, _NORMAL)
            for field, piece in fields
            if field == _PIECES
        ]
        model_type = dict(_parse_protobuf_fields(dict(fields)[_TRAINER])).get(
            _TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        if _USER_DEFINED in piece_types:
            raise ValueError(f"{path} has user-defined pieces, which are not supported")

        self.follows_merges = follow_merges and model_type == _BPE
        self.adds_space = processor.normalize("a").startswith(WORD_START)
        self.unknown_id = processor.unk_id()
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces = [b""] * len(piece_types)
        self.surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        for piece_id, piece_type in enumerate(piece_types):
            text = processor.id_to_piece(piece_id).replace(WORD_START, " ")
            if piece_type == _NORMAL:
                self.pieces[text] = piece_id, processor.get_score(piece_id)
                self.surfaces[piece_id] = text.encode()
            elif piece_type == _BYTE:
                byte = int(text.strip("<>"), 16)
                self.byte_ids[byte], self.surfaces[piece_id] = piece_id, bytes([byte])
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10
        self._longest = max(map(len, self.pieces))
        self._may_follow: dict[int, bool] = {}

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize texts and split them at character boundaries that no piece can span.

        Returns the flattened pre-tokens in order and each text's offset into them.
        """
        marker = WORD_START.encode()
        normalize = self._processor.normalize
        normalized = [
            normalize(text).replace(marker, b" ") for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_bytes.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def walk(self, path: list[Cell], characters: str) -> Iterator[list[Cell]]:
        """Extend ``path`` in chunks, yielding new cells and pruning those no piece can reach."""
        for start in range(0, len(characters), STRIDE):
            del path[: -self._longest]
            n_retained = len(path)
            self.extend(path, characters[start : start + STRIDE])
            yield path[n_retained:]

    def extend(self, path: list[Cell], characters: str) -> None:
        """Append a Viterbi cell to ``path`` for each character, in one pass of the automaton.

        The current state's output links list all pieces ending at that position. The allowed
        piece with the highest cumulative score is selected.
        """
        transitions, failure_links, outputs = self._automaton
        unconstrained = not self.follows_merges
        pair_cache = self._may_follow
        vocab_size = len(self.surfaces)
        state = path[-1][0]
        for character in characters:
            while state and character not in transitions[state]:
                state = failure_links[state]
            state = transitions[state].get(character, 0)
            best_score = -inf
            cell = None
            link = outputs[state]
            while link:
                piece_id, length, piece_score, link = link
                _, score, prev_id, n_tokens = path[-length]
                if score + piece_score > best_score:
                    allowed = unconstrained or pair_cache.get(
                        prev_id * vocab_size + piece_id
                    )
                    if (
                        allowed
                        or allowed is None
                        and self._judge_pair(prev_id, piece_id)
                    ):
                        best_score = score + piece_score
                        cell = (state, best_score, piece_id, n_tokens + 1)
            if cell is None:
                _, score, _, n_tokens = path[-1]
                n_tokens += len(self.fallback_ids(character))
                cell = (state, score + self.unknown_score, NO_PIECE, n_tokens)
            path.append(cell)

    def fallback_ids(self, character: str) -> list[int]:
        """Return an out-of-vocabulary character's byte ids if available, else the unknown id."""
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[byte] for byte in character.encode()]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _parts_bytes(self) -> np.ndarray:
        """Lookup table marking the byte pairs that are split in every segmentation."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        data, offsets = flatten_bytes(pa.array(list(self.pieces)))
        interior = np.setdiff1d(np.arange(len(data)), offsets)
        can_split[data[interior - 1], data[interior]] = False
        return can_split.ravel()

    @cached_property
    def _automaton(self) -> tuple[list[dict[str, int]], list[int], list[tuple | None]]:
        """Per-state transitions, failure links and output chains of (id, length, score, next)."""
        prefixes = {text[:end] for text in self.pieces for end in range(len(text) + 1)}
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        transitions = [{} for _ in states]
        failure_links = [0]
        outputs = [None]
        for prefix, state in list(states.items())[1:]:
            transitions[states[prefix[:-1]]][prefix[-1]] = state
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            failure_links.append(states[suffix])
            link = outputs[states[suffix]]
            if prefix in self.pieces:
                piece_id, score = self.pieces[prefix]
                link = (piece_id, len(prefix), score, link)
            outputs.append(link)
        return transitions, failure_links, outputs

    def _judge_pair(self, prev_id: int, piece_id: int) -> bool:
        """Check and cache whether applying BPE merges in rank order reproduces the two pieces."""
        pair = [self.surfaces[i].decode() for i in (prev_id, piece_id) if i != NO_PIECE]
        symbols = list("".join(pair))
        while merges := [
            (self.pieces[merged][1], -pos)
            for pos, merged in enumerate(map(str.__add__, symbols, symbols[1:]))
            if merged in self.pieces
        ]:
            pos = -max(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(self._may_follow) > MAX_CACHED_PAIRS:
            self._may_follow.clear()
        self._may_follow[prev_id * len(self.surfaces) + piece_id] = symbols == pair
        return symbols == pair


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, to read types SentencePiece does not expose."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
