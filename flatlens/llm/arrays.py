"""Executor-side helpers for processing text and vector columns as flat NumPy arrays."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
SLICE_BYTES = 2 * 2**20

_PLAIN = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n segment lengths to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``limit`` by at most their last item."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, boundaries, boundaries[1:])


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices small enough to allocate several numbers per input byte.

    Individual texts are never split. The size of a struct is the total size of its binary fields.
    """
    fields = texts.flatten() if pa.types.is_struct(texts.type) else [texts]
    sizes = (
        pc.binary_length(field)
        for field in fields
        if not pa.types.is_primitive(field.type)
    )
    return slice_by_size(
        sum(size.fill_null(0).to_numpy() for size in sizes), SLICE_BYTES
    )


class TextBatch(NamedTuple):
    """The complete ``texts`` for a slice of ``rows``, or one chunk of a single row's long text."""

    rows: slice
    texts: pa.Array
    # Number of bytes shared with the previous chunk, and whether another chunk follows.
    overlap: int = 0
    goes_on: bool = False


def iter_text_batches(
    texts: pa.Array, boundary_pattern: re.Pattern
) -> Iterator[TextBatch]:
    """Batch texts like ``text_slices``, but also split long texts into chunks.

    Each chunk ends at the first ``boundary_pattern`` match after ``SLICE_BYTES`` bytes. The matched
    bytes are included in both adjacent chunks.
    """
    for row_slice in text_slices(texts):
        leading_rows = slice(row_slice.start, row_slice.stop - 1)
        last_row = slice(row_slice.stop - 1, row_slice.stop)
        data = flatten_bytes(texts[last_row])[0]
        start = 0
        overlap = 0
        if len(data) <= SLICE_BYTES:
            yield TextBatch(row_slice, texts[row_slice])
            continue
        if leading_rows.start < leading_rows.stop:
            yield TextBatch(leading_rows, texts[leading_rows])
        while match := boundary_pattern.search(data, start + SLICE_BYTES):
            yield TextBatch(
                last_row,
                to_binary_array(data, np.array([start, match.end()])),
                overlap,
                True,
            )
            start = match.start()
            overlap = match.end() - match.start()
        yield TextBatch(
            last_row, to_binary_array(data, np.array([start, len(data)])), overlap
        )


def word_overlap_pattern(count: int) -> re.Pattern:
    """Build a boundary pattern for ``iter_text_batches``.

    It matches ``count`` whole words that have another word on each side.
    """
    return re.compile(rb"(?<=\S)(?:\s++\S++){%d}(?=\s++\S)" % count)


def sliding_8byte_windows(
    data: np.ndarray, dtype: str = "<u8", before: int = 0
) -> np.ndarray:
    """Read the 8 bytes starting at ``i - before`` as a number for each index i, with zero padding."""
    padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_normalized_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace, lowercase A-Z, and append one space to each word.

    Returns the normalized bytes, the byte offsets of the words, and the word offsets of the texts.
    """
    data, offsets = flatten_bytes(texts)
    data = translate_bytes(np.insert(data, offsets[1:], SPACE), _PLAIN)
    in_word = data != SPACE
    is_word_end = np.concatenate([[False], in_word[:-1]]) & ~in_word
    text_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    data = data[in_word | is_word_end]
    return data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]), text_offsets


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input's index in them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
