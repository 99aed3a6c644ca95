"""Per-task alignment of two tokenizers: chunk texts by byte range and find their links and groups.

For each side, a chunk holds the ids of the tokens that overlap its range, plus the first token's
``lead``: the number of its bytes that precede the range.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from flatlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    iter_text_batches,
)
from flatlens.llm.bpe import WORD_BORDER
from flatlens.llm.pieces import PieceModel
from flatlens.llm.word_cache import WordCache

SIDES = ("a", "b")
TOKENS = {"size": "int", "a": "binary", "a_lead": "int", "b": "binary", "b_lead": "int"}

# Overrides for the model file's normalizer: no character map, prefix space or trimming.
_NO_NORMALIZING = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_BOTH_END = 0b11


class Tokenizer(Protocol):
    """``encode`` returns flattened ids and per-text offsets; ``surfaces`` maps ids to bytes."""

    surfaces: list[bytes]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]: ...


class PieceTokenizer:
    """Encodes space-prefixed texts with the SentencePiece library.

    The leading space is stripped first if the model adds its own.
    """

    def __init__(self, path: str):
        self.model = PieceModel(path)
        self.surfaces = self.model.surfaces
        if any(" " in piece.lstrip(" ") for piece in self.model.pieces):
            raise ValueError(
                f"{path} has pieces of several words, which are not supported"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        model_input = (
            pc.binary_replace_slice(texts, 0, 1, b"")
            if self.model.adds_space
            else texts
        )
        pre_tokens, text_offsets = self.model.pre_tokens(model_input)
        ids, offsets = self._cache.values(pre_tokens, "u4")
        return ids, offsets[text_offsets]

    @cached_property
    def _cache(self) -> WordCache:
        processor = SentencePieceProcessor(
            model_proto=self.model.serialized + _NO_NORMALIZING
        )
        return WordCache(
            lambda words: [
                np.uint32(ids).tobytes()
                for ids in processor.encode(words, num_threads=1)
            ]
        )


class Chunker:
    """Encodes texts with both tokenizers and splits both sequences at the same byte offsets."""

    def __init__(self, tokenizers: Sequence[Tokenizer], chunk_bytes: int):
        self.tokenizers = tokenizers
        self.chunk_bytes = chunk_bytes
        self.surfaces = [
            pa.array(tokenizer.surfaces, pa.large_binary()) for tokenizer in tokenizers
        ]
        self.lengths = [
            pc.binary_length(x).to_numpy().astype(np.int32) for x in self.surfaces
        ]

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        """Return each chunk's text index, ``place`` in that text's ``n_chunks``, and ``TOKENS``."""
        is_valid = pc.binary_length(texts).to_numpy() > 0
        encoded = [self._encode(side, texts, is_valid) for side in range(len(SIDES))]
        sizes = (pc.binary_length(texts).to_numpy() + 1) * is_valid
        text_offsets = lengths_to_offsets(sizes)
        n_chunks = np.maximum(-(-sizes // self.chunk_bytes), 1)
        text_idx = np.arange(len(texts)).repeat(n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        starts = text_offsets[text_idx] + chunk_idx * self.chunk_bytes
        ends = np.minimum(starts + self.chunk_bytes, text_offsets[text_idx + 1])
        columns = {
            "place": chunk_idx,
            "n_chunks": n_chunks[text_idx],
            "size": ends - starts,
        }
        columns = {name: values.astype(np.int32) for name, values in columns.items()}
        for name, lengths, (ids, counts) in zip(SIDES, self.lengths, encoded):
            ids = ids[is_valid.repeat(counts)]
            bounds = lengths_to_offsets(lengths[ids])
            first, stop = bounds.searchsorted(starts, "right") - 1, bounds.searchsorted(
                ends
            )
            columns[name] = pa.array(
                [ids[a:b].tobytes() for a, b in zip(first, stop)], pa.binary()
            )
            columns[f"{name}_lead"] = (starts - bounds[first]).astype(np.int32)
        return text_idx, columns

    def _encode(
        self, side: int, texts: pa.Array, is_valid: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return all ids and per-text counts. Clear ``is_valid`` where the round trip fails."""
        id_batches = []
        counts = np.zeros(len(texts), np.int64)
        prefixed_texts = pc.binary_replace_slice(
            texts.cast(pa.large_binary()), 0, 0, b" "
        )
        for batch in iter_text_batches(prefixed_texts, WORD_BORDER):
            ids, offsets = self.tokenizers[side].encode(batch.texts)
            data, bounds = flatten_bytes(self.surfaces[side].take(ids))
            round_trips = pc.equal(to_binary_array(data, bounds[offsets]), batch.texts)
            is_valid[batch.rows] &= round_trips.to_numpy(zero_copy_only=False)
            counts[batch.rows] += np.diff(offsets)
            id_batches.append(ids.astype(_id_type(self.lengths[side])))
        return np.concatenate(id_batches), counts


class _ChunkTokens(NamedTuple):
    """One tokenizer's tokens for a sequence of chunks, clipped to the chunks' byte ranges."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray
    # Whether each chunk's last token extends past the end of its range.
    is_clipped: np.ndarray


def links(
    lengths: Sequence[np.ndarray], chunks: pa.StructArray
) -> tuple[pa.Array, np.ndarray]:
    """Return overlapping token pairs packed as ``a_id << 32 | b_id``, with per-chunk offsets.

    Wherever a token ends, exactly one overlap ends. A link belongs to the chunk in which it ends.
    """
    (a, b), end_flags, _ = _concat_chunks(lengths, chunks)
    link_flags = end_flags[end_flags > 0]
    a_idx, b_idx = (
        np.cumsum(is_end, dtype=np.int32) - is_end
        for is_end in (link_flags & 1, link_flags >> 1)
    )
    pairs = a.ids[a_idx].astype(np.int64) << 32 | b.ids[b_idx]
    offsets = a_idx.searchsorted(a.offsets)
    both_clipped = a.is_clipped & b.is_clipped
    return pa.array(
        np.delete(pairs, offsets[1:][both_clipped] - 1)
    ), offsets - lengths_to_offsets(both_clipped)


def group_ends(lengths: Sequence[np.ndarray], chunks: pa.StructArray) -> dict:
    """Return each chunk's ``cuts`` (token boundaries shared by both sides) and its ``end``.

    Each is a byte offset plus the number of completed tokens per side, relative to the chunk start.
    """
    (a, b), end_flags, chunk_bounds = _concat_chunks(lengths, chunks)
    end_flags[chunk_bounds[1:][a.is_clipped | b.is_clipped]] = 0
    positions = np.flatnonzero(end_flags == _BOTH_END)
    offsets = positions.searchsorted(chunk_bounds, "right")
    chunk_idx = np.arange(len(chunks)).repeat(np.diff(offsets))
    cuts, end = {"byte": positions - chunk_bounds[chunk_idx]}, {
        "byte": np.diff(chunk_bounds)
    }
    for name, side in zip(SIDES, (a, b)):
        cuts[name] = (
            side.ends.searchsorted(positions, "right") - side.offsets[chunk_idx]
        )
        end[name] = np.diff(side.offsets) - side.is_clipped
    cuts, end = (
        pa.record_batch(
            {name: x.astype(np.int64) for name, x in fields.items()}
        ).to_struct_array()
        for fields in (cuts, end)
    )
    return {"cuts": pa.ListArray.from_arrays(offsets, cuts), "end": end}


def overlaps(lengths: Sequence[np.ndarray], chunks: pa.StructArray) -> dict:
    """Return each chunk's ``links``: the byte range, and each side's token and overlap fraction.

    Positions are relative to the start of the chunk in which the link ends, so may be negative.
    """
    (a, b), end_flags, chunk_bounds = _concat_chunks(lengths, chunks)
    ends = np.flatnonzero(end_flags)
    starts = np.append(0, ends)[:-1]
    offsets = ends.searchsorted(chunk_bounds, "right")
    lead = np.minimum(*(chunks.field(f"{name}_lead").to_numpy() for name in SIDES))
    is_nonempty = np.diff(offsets) > 0
    starts[offsets[:-1][is_nonempty]] -= lead[is_nonempty]
    chunk_idx = np.arange(len(chunks)).repeat(np.diff(offsets))
    fields = {
        "byte_start": starts - chunk_bounds[chunk_idx],
        "byte_end": ends - chunk_bounds[chunk_idx],
    }
    for name, side, token_lengths in zip(SIDES, (a, b), lengths):
        token_idx = side.ends.searchsorted(ends)
        fields[f"{name}_position"] = token_idx - side.offsets[chunk_idx]
        fields[f"{name}_id"] = side.ids[token_idx].astype(np.int32)
        fields[f"{name}_share"] = (ends - starts) / token_lengths[side.ids[token_idx]]
    both_clipped = a.is_clipped & b.is_clipped
    complete_links = {
        name: np.delete(x, offsets[1:][both_clipped] - 1) for name, x in fields.items()
    }
    return {
        "links": to_list_array(
            pa.record_batch(complete_links).to_struct_array(),
            offsets - lengths_to_offsets(both_clipped),
        )
    }


def group_labels(n_ids: int) -> pa.Array:
    """Format every id with each prefix: ``,`` (default), ``;`` (group start), ``|`` (B start)."""
    labels = [
        f"{delimiter}{token_id}" for delimiter in ",;|" for token_id in range(n_ids)
    ]
    return pa.array(labels, pa.large_binary())


def build_fragments(
    lengths: Sequence[np.ndarray], labels: pa.Array, chunks: pa.StructArray
) -> pa.Array:
    """Split each chunk at its first and last cut into a prefix, closed groups and a suffix.

    A token belongs to the chunk in which it ends. Without a cut, all tokens are in the suffix.
    """
    (a, b), end_flags, chunk_bounds = _concat_chunks(lengths, chunks)
    end_flags[chunk_bounds[1:][a.is_clipped | b.is_clipped]] = 0
    fields, codes, group_sizes = {}, [], []
    for side_idx, (name, side) in enumerate(zip(SIDES, (a, b))):
        cuts = np.flatnonzero(end_flags[side.ends] == _BOTH_END) + 1
        cut_offsets = cuts.searchsorted(side.offsets, "right")
        n_cuts = np.diff(cut_offsets)
        first = cut_offsets[:-1][n_cuts > 0]
        last = cut_offsets[1:][n_cuts > 0] - 1
        start = side.offsets[:-1]
        stop = side.offsets[1:] - side.is_clipped
        prefix_end = start.copy()
        suffix_start = start.copy()
        prefix_end[n_cuts > 0], suffix_start[n_cuts > 0] = cuts[first], cuts[last]
        fields[f"n_{name}"] = stop - start
        fields[f"prefix_{name}"] = _id_lists(side.ids, start, prefix_end)
        fields[f"suffix_{name}"] = _id_lists(side.ids, suffix_start, stop)
        group_sizes.append(np.delete(np.diff(cuts, prepend=0), first))
        codes.append(
            side.ids[concat_ranges(prefix_end, suffix_start - prefix_end)].astype(
                np.int32
            )
        )
        codes[-1][lengths_to_offsets(group_sizes[-1])[:-1]] += (
            len(labels) // 3 * (side_idx + 1)
        )

    is_b = np.tile([False, True], len(group_sizes[0])).repeat(
        np.column_stack(group_sizes).ravel()
    )
    interleaved = np.empty(len(is_b), np.int32)
    interleaved[np.flatnonzero(~is_b)], interleaved[np.flatnonzero(is_b)] = codes
    data, bounds = flatten_bytes(labels.take(interleaved))
    token_offsets = lengths_to_offsets(group_sizes[0] + group_sizes[1])[
        lengths_to_offsets((n_cuts - 1).clip(0))
    ]
    closed_groups = (
        to_binary_array(data, bounds[token_offsets]).cast(pa.binary()).view(pa.string())
    )
    return pa.record_batch(
        {"n_cuts": n_cuts, "closed": closed_groups, **fields}
    ).to_struct_array()


def _concat_chunks(lengths: Sequence[np.ndarray], chunks: pa.StructArray) -> tuple:
    """Concatenate chunks; return both sides, token-end flags (a bit per side) and chunk bounds."""
    sizes = chunks.field("size").to_numpy()
    chunk_bounds = lengths_to_offsets(sizes)
    is_nonempty = sizes > 0
    sides = []
    end_flags = np.zeros(chunk_bounds[-1] + 1, np.uint8)
    for bit, (name, token_lengths) in enumerate(zip(SIDES, lengths)):
        data, offsets = flatten_bytes(chunks.field(name))
        ids = data.view(_id_type(token_lengths))
        spans = token_lengths[ids]
        offsets = offsets // ids.itemsize
        spans[offsets[:-1][is_nonempty]] -= chunks.field(f"{name}_lead").to_numpy()[
            is_nonempty
        ]
        excess_bytes = segment_sums(spans, offsets) - sizes
        spans[offsets[1:][is_nonempty] - 1] -= excess_bytes[is_nonempty]
        sides.append(_ChunkTokens(ids, offsets, np.cumsum(spans), excess_bytes > 0))
        end_flags[sides[-1].ends] |= 1 << bit
    return sides, end_flags, chunk_bounds


def _id_type(lengths: np.ndarray) -> str:
    return "<u2" if len(lengths) <= 2**16 else "<u4"


def _id_lists(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return to_list_array(
        ids[concat_ranges(starts, stops - starts)].astype(np.int32),
        lengths_to_offsets(stops - starts),
    )
