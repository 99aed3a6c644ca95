"""Deduplicate substrings across documents by radix-sorting suffixes.

Suffixes are sorted only up to the window length, so groups of equal keys are exactly the repeated
windows. Shuffling every suffix to a reducer would move fifty times the corpus size. Instead:

1. Documents are partitioned into blocks. Each block reports its window signatures and learns which
   of them also occur in other blocks. A window with a unique signature needs no sorting.
2. Each block sorts the windows that may repeat locally and keeps only the first occurrence of
   each, so even a passage found in a third of all documents is sent only once per block.
3. The remaining windows are shuffled to reducers by signature, as runs of overlapping windows.
   To avoid skew, windows with a hot signature are sent individually, partitioned by content hash.
4. Reducers report the windows that also occur under a smaller id, and the blocks remove them.

Hashes are used only for partitioning. Equality is always checked on the bytes.

A block sends one message (``parcels`` in the code) to each reducer. With very many blocks, those
messages would be mostly overhead, and a passage present in every block would overload its reducer.
In that case the blocks are divided into groups (``districts``). Each block sends only to the relays
in its own group, which deduplicate their input as a block does, query one reducer per group, and
forward the replies back.
"""

from collections.abc import Callable
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, pmod, struct

from flatlens.llm.arrays import (
    to_binary_array,
    distinct,
    sliding_8byte_windows,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    slice_by_size,
)
from flatlens.llm.frames import group_round_robin, to_utf8_bytes
from flatlens.llm.lots import assign_partition_hashes
from flatlens.llm.suffix_sort import first_occurrences, signature_runs
from flatlens.operators.staging import get_parallelism

BLOCK_BYTES = 4 * 2**20
# Route through relays once each message would cover fewer bytes of text than this.
PARCEL_BYTES = 256
WINDOWS_PER_LOAD = 64
CROWDED_LOAD = 4096

_UNIQUE, _SHARED, _CROWDED = range(3)


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = 50,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of ``width`` bytes that also occurs in a document with a smaller id.

    The text column is replaced by ``n_bytes``, ``removed`` (the maximal spans of removed bytes,
    each with ``start`` and ``length``) and ``kept`` (the remaining bytes). Other columns pass
    through unless they have one of these names. Matches are computed on the original input and
    never cross document boundaries. With ``whole_characters``, partially matched characters are
    removed entirely, so ``kept`` is valid UTF-8.

    Null text is treated as empty, and null ids sort last. Rows with equal ids are not deduplicated
    against each other, and repeats within a text are preserved. Each input row produces one output
    row, so empty input gives empty output. A task holds about one block of text, so its memory
    usage grows with the longest single text.
    """
    if width < 1:
        raise ValueError("A window has at least one byte")
    passthrough_cols = docs.drop(text_col, "n_bytes", "removed", "kept").columns
    ranked = docs.select(
        coalesce(col(id_col).cast("long"), lit(2**63 - 1)).alias("rank"),
        to_utf8_bytes(text_col).alias("text"),
        struct(*(docs[f"`{name}`"] for name in passthrough_cols)).alias("others"),
    )
    hashed, min_blocks = assign_partition_hashes(ranked, BLOCK_BYTES)
    grid = _Grid.of(max(min_blocks, get_parallelism(docs.sparkSession)))
    part = pmod("lot", lit(grid.districts * grid.seats)).cast("int").alias("part")
    blocks = hashed.select(part, *ranked.columns)
    routing_cols = ["home"] if grid.districts > 1 else []

    def query_reducers(
        parcels: DataFrame,
        reduce_fn: Callable,
        combine_fn: Callable,
        reply_fn: Callable,
        *fields: str,
    ) -> DataFrame:
        """Shuffle messages to the reducers, through relays if any, and return the replies."""
        if not routing_cols:
            return _group_by_partition(parcels).applyInArrow(
                reduce_fn, _schema(*fields)
            )
        combined = _group_by_partition(parcels).applyInArrow(
            combine_fn, parcels.drop(*routing_cols).schema
        )
        reducer_replies = _group_by_partition(combined).applyInArrow(
            reduce_fn, _schema(*fields)
        )
        cogrouped = _group_by_partition(parcels).cogroup(
            _group_by_partition(reducer_replies)
        )
        return cogrouped.applyInArrow(reply_fn, _schema(*fields))

    signature_reports = _group_by_partition(blocks).applyInArrow(
        lambda rows: _report_signatures(_Block(rows, width), grid),
        _schema("key", "load", *routing_cols),
    )
    signature_kinds = query_reducers(
        signature_reports,
        _classify_signatures,
        lambda parcels: _SignatureReports(parcels).pass_on(grid),
        lambda parcels, replies: _SignatureReports(parcels).pass_back(replies),
        "kind",
    )
    runs = (
        _group_by_partition(blocks).cogroup(_group_by_partition(signature_kinds))
    ).applyInArrow(
        lambda rows, replies: _send_runs(_Block(rows, width), replies, grid),
        _schema("start", "windows", "rank", "lane", *routing_cols, "bytes"),
    )
    duplicates = query_reducers(
        runs,
        lambda parcels: _WindowRuns(parcels, width).losers(parcels[:0]),
        lambda parcels: _WindowRuns(parcels, width).pass_on(grid),
        lambda parcels, replies: _WindowRuns(parcels, width).losers(replies),
        "start",
        "windows",
    )
    output_schema = blocks.select(
        "others",
        lit(None).cast("bigint").alias("n_bytes"),
        lit(None).cast("array<struct<start: bigint, length: bigint>>").alias("removed"),
        lit(None).cast("binary").alias("kept"),
    ).schema
    deduplicated = (
        _group_by_partition(blocks).cogroup(_group_by_partition(duplicates))
    ).applyInArrow(
        lambda rows, replies: _remove_duplicate_windows(
            _Block(rows, width), replies, whole_characters
        ),
        output_schema,
    )
    return deduplicated.select("others.*", "n_bytes", "removed", "kept")


class _Grid(NamedTuple):
    """Row-major layout of blocks, relays and reducers: ``districts`` groups of ``seats`` slots."""

    districts: int
    seats: int

    @classmethod
    def of(cls, n_blocks: int) -> "_Grid":
        side = isqrt(n_blocks - 1) + 1
        return (
            cls(1, n_blocks)
            if n_blocks * PARCEL_BYTES <= BLOCK_BYTES
            else cls(side, side)
        )

    def address(self, hashes: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each hash's reducer slot and, if relays are used, its group as ``home``."""
        n_partitions = self.districts * self.seats
        reducers = ((hashes >> 32) * n_partitions >> 32).astype(
            np.min_scalar_type(n_partitions)
        )
        groups, slots = np.divmod(reducers, self.seats)
        return slots, {"home": groups.astype(np.uint16)} if self.districts > 1 else {}

    def same_district(self, part: int) -> range:
        return range(part - part % self.seats, part - part % self.seats + self.seats)

    def same_seat(self, part: int) -> range:
        return range(part % self.seats, self.districts * self.seats, self.seats)


class _Block:
    """A block's texts in deterministic order, with their windows split into runs by signature."""

    def __init__(self, rows: pa.Table, width: int):
        self.rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.number = rows["part"][0].as_py()
        self.width = width
        self.data, self.offsets = flatten_bytes(self.rows["text"])
        self.starts, self.windows, run_signatures = signature_runs(
            self.data, self.offsets, width
        )
        signatures, self.signature_of_run = distinct(pa.array(run_signatures))
        self.signatures = signatures.to_numpy()

    def ranks_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["rank"].to_numpy()[
            np.searchsorted(self.offsets, positions, "right") - 1
        ]

    def inner_repeats(self):
        """Run ``first_occurrences`` on the windows that may repeat within this block."""
        run_counts = np.bincount(self.signature_of_run)[self.signature_of_run]
        is_candidate = (run_counts > 1) | (self.windows > self.width)
        starts = self.starts[is_candidate]
        buckets = self.signature_of_run[is_candidate].astype(np.uint16)
        ranks = self.ranks_at(starts)
        return first_occurrences(
            self.data, starts, self.windows[is_candidate], ranks, buckets, self.width
        )


class _SignatureReports:
    """A relay's signature reports.

    Each signature is forwarded once, or twice if it occurs in multiple blocks.
    """

    def __init__(self, parcels: pa.Table):
        self.parcels = parcels.sort_by("sender")
        groups = _opened(self.parcels, "home", np.uint16).astype(np.uint64)
        composite_keys = groups << 32 | _opened(self.parcels, "key", np.uint32)
        unique_keys, inverse, counts = np.unique(
            composite_keys, return_inverse=True, return_counts=True
        )
        copies = np.minimum(counts, 2)
        self.names = unique_keys.repeat(copies)
        self.places = lengths_to_offsets(copies)[inverse]

    def pass_on(self, grid: _Grid) -> pa.Table:
        loads = np.bincount(
            self.places, _opened(self.parcels, "load", np.uint16), len(self.names)
        )
        relay = self.parcels["part"][0].as_py()
        fields = {"key": self.names.astype(np.uint32), "load": _clip_loads(loads)}
        return _build_messages(relay, grid.same_seat(relay), self.names >> 32, **fields)

    def pass_back(self, replies: pa.Table) -> pa.Table:
        kinds = _opened(replies.sort_by("sender"), "kind", np.uint8)
        return _build_signature_replies(self.parcels, kinds[self.places])


class _WindowRuns:
    """The window runs received by a reducer or relay, in deterministic order."""

    def __init__(self, parcels: pa.Table, width: int):
        self.parcels = parcels = parcels.sort_by("sender")
        self.number = parcels["part"][0].as_py()
        self.width = width
        self.lanes, self.first_runs = flatten_bytes(parcels["lane"])
        self.windows = _opened(parcels, "windows", np.uint32).astype(np.int64)
        self.ranks = _opened(parcels, "rank", np.int64)
        # A padding byte keeps adjacent runs separate even when the window width is one byte.
        self.starts = lengths_to_offsets(self.windows + width)[:-1]
        pad_positions = self.starts[1:] - np.arange(1, len(self.starts))
        self.data = np.insert(_opened(parcels, "bytes", np.uint8), pad_positions, 0)

    def pass_on(self, grid: _Grid) -> pa.Table:
        """Forward the group's first occurrence of each window to its reducer."""
        is_first = np.zeros(len(self.data), bool)
        for _, first_positions, _ in self._first_occurrences():
            is_first[first_positions] = True
        starts, windows, run_idx = self._runs_of(is_first)
        groups = _opened(self.parcels, "home", np.uint16)[run_idx]
        reducers = grid.same_seat(self.number)
        fields = {"rank": self.ranks[run_idx], "lane": self.lanes[run_idx]}
        return _build_run_messages(self, reducers, groups, starts, windows, **fields)

    def losers(self, replies: pa.Table) -> pa.Table:
        """Report to each sender its windows that occur with a lower rank, locally or downstream."""
        is_duplicate = _duplicate_window_mask(len(self.data), replies)
        for positions, first_positions, is_later in self._first_occurrences():
            is_duplicate[positions] = is_duplicate[first_positions] | is_later
        local_starts, lengths, run_idx = self._runs_of(is_duplicate)
        starts = (
            _opened(self.parcels, "start", np.uint32)[run_idx]
            + local_starts
            - self.starts[run_idx]
        )
        senders = np.repeat(
            self.parcels["sender"].to_numpy(), np.diff(self.first_runs)
        )[run_idx]
        fields = {
            "start": starts.astype(np.uint32),
            "windows": lengths.astype(np.uint32),
        }
        return _build_messages(self.number, range(2**31), senders, **fields)

    def _first_occurrences(self):
        runs = self.starts, self.windows, self.ranks, self.lanes
        return first_occurrences(self.data, *runs, self.width)

    def _runs_of(self, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and enclosing input run of each run of flagged windows."""
        starts, lengths = _find_true_runs(mask)
        return starts, lengths, np.searchsorted(self.starts, starts, "right") - 1


def _report_signatures(block: _Block, grid: _Grid) -> pa.Table:
    """Report each of the block's signatures to its reducer, with an approximate window count."""
    windows = np.bincount(block.signature_of_run, block.windows)
    load = _clip_loads(np.ceil(windows / WINDOWS_PER_LOAD))
    keys, (slots, routing_fields) = (block.signatures >> 8).astype(
        np.uint32
    ), grid.address(block.signatures)
    destinations = grid.same_district(block.number)
    return _build_messages(
        block.number, destinations, slots, key=keys, load=load, **routing_fields
    )


def _classify_signatures(parcels: pa.Table) -> pa.Table:
    """Reply to each report, classifying its signatures as unique, shared or hot (``_CROWDED``)."""
    _, key_idx = distinct(pa.array(_opened(parcels, "key", np.uint32)))
    is_hot = np.bincount(key_idx, _opened(parcels, "load", np.uint16)) > CROWDED_LOAD
    kinds = np.where(
        np.bincount(key_idx) > 1, np.where(is_hot, _CROWDED, _SHARED), _UNIQUE
    )
    return _build_signature_replies(parcels, kinds.astype(np.uint8)[key_idx])


def _build_signature_replies(reports: pa.Table, kinds: np.ndarray) -> pa.Table:
    payloads = to_binary_array(kinds, flatten_bytes(reports["key"])[1] // 4).cast(
        pa.binary()
    )
    addresses = {"part": reports["sender"], "sender": reports["part"]}
    return pa.table({**addresses, "kind": payloads})


def _send_runs(block: _Block, replies: pa.Table, grid: _Grid) -> pa.Table:
    """Send the block's first occurrence of each possible cross-block duplicate to its reducer."""
    kinds = np.empty(len(block.signatures), np.uint8)
    report_order = np.argsort(grid.address(block.signatures)[0], kind="stable")
    kinds[report_order] = _opened(replies.sort_by("sender"), "kind", np.uint8)
    run_kinds = kinds[block.signature_of_run]
    is_candidate = run_kinds != _UNIQUE

    # Label each position with its window's kind, alternating the sign to separate adjacent runs.
    run_labels = run_kinds[is_candidate] * np.resize(
        np.int8([1, -1]), is_candidate.sum()
    ).astype(np.int8)
    deltas = np.zeros(len(block.data) + 1, np.int8)
    deltas[block.starts[is_candidate]] = run_labels
    deltas[(block.starts + block.windows)[is_candidate]] -= run_labels.astype(np.int8)
    labels = np.cumsum(deltas, dtype=np.int8)
    for positions, first_positions, _ in block.inner_repeats():
        labels[positions[positions != first_positions]] = _UNIQUE
    hot_starts = np.flatnonzero(np.abs(labels) == _CROWDED)
    bounds = run_offsets(labels)
    is_shared = np.abs(labels[bounds[:-1]]) == _SHARED

    starts = bounds[:-1][is_shared]
    windows = np.diff(bounds)[is_shared]
    run_idx = np.searchsorted(block.starts, starts, "right") - 1
    hashes = np.append(
        block.signatures[block.signature_of_run[run_idx]],
        _hash_windows(block, hot_starts),
    )
    starts = np.append(starts, hot_starts)
    windows = np.append(windows, np.ones_like(hot_starts))
    (slots, routing_fields), destinations = grid.address(hashes), grid.same_district(
        block.number
    )
    fields = {
        "rank": block.ranks_at(starts),
        "lane": (hashes >> 24).astype(np.uint8),
        **routing_fields,
    }
    return _build_run_messages(block, destinations, slots, starts, windows, **fields)


def _remove_duplicate_windows(
    block: _Block, replies: pa.Table, whole_characters: bool
) -> pa.Table:
    """Remove the bytes of windows marked as duplicates, either locally or by a reducer."""
    is_duplicate = _duplicate_window_mask(len(block.data), replies)
    for positions, first_positions, is_later in block.inner_repeats():
        is_duplicate[positions] = is_duplicate[first_positions] | is_later
    starts, windows = _find_true_runs(is_duplicate, block.offsets)
    ends = starts + windows + block.width - 1
    doc_idx = np.searchsorted(block.offsets, starts, "right") - 1
    if whole_characters:
        is_continuation = np.append(block.data >> 6 == 2, False)
        is_continuation[block.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = starts[is_boundary[:-1]]
    doc_idx = doc_idx[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    spans = pa.record_batch(
        {"start": starts - block.offsets[doc_idx], "length": ends - starts}
    )
    span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
    n_bytes = np.diff(block.offsets)
    remaining_bytes = to_binary_array(
        block.data[~_ranges_to_mask(len(block.data), starts, ends)],
        lengths_to_offsets(n_bytes - segment_sums(ends - starts, span_offsets)),
    )
    return pa.table(
        {
            "others": block.rows["others"],
            "n_bytes": n_bytes,
            "removed": to_list_array(spans.to_struct_array(), span_offsets),
            "kept": remaining_bytes.cast(pa.binary()),
        }
    )


def _schema(*fields: str) -> str:
    return ", ".join(["part int", "sender int", *(f"{name} binary" for name in fields)])


def _group_by_partition(df: DataFrame) -> GroupedData:
    """Group by ``part``, with fresh column ids to allow cogrouping with derived DataFrames."""
    return group_round_robin(df.toDF(*df.columns), "part")


def _build_messages(
    sender: int, destinations: range, dest_idx: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Build one row per selected destination, packing its values for each field in input order."""
    order = np.argsort(dest_idx, kind="stable")
    bounds = run_offsets(dest_idx[order])
    columns = {
        name: to_binary_array(x[order], bounds).cast(pa.binary())
        for name, x in fields.items()
    }
    part = destinations.start + destinations.step * dest_idx[order[bounds[:-1]]].astype(
        np.int32
    )
    return pa.table({"part": part, "sender": np.full_like(part, sender), **columns})


def _build_run_messages(
    source: _Block | _WindowRuns,
    destinations: range,
    dest_idx: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    **fields: np.ndarray,
) -> pa.Table:
    """Pack the source's window runs with ``_build_messages`` and append the bytes they cover."""
    runs = {"start": starts.astype(np.uint32), "windows": windows.astype(np.uint32)}
    messages = _build_messages(source.number, destinations, dest_idx, **runs, **fields)
    order = np.argsort(dest_idx, kind="stable")
    starts, lengths = starts[order], windows[order] + source.width - 1
    buffers = [
        source.data[concat_ranges(starts[batch], lengths[batch])]
        for batch in slice_by_size(lengths, 2**18)
    ]
    bounds = lengths_to_offsets(lengths)[run_offsets(dest_idx[order])]
    payloads = to_binary_array(np.concatenate([source.data[:0], *buffers]), bounds)
    return messages.append_column("bytes", payloads.cast(pa.binary()))


def _opened(parcels: pa.Table, field: str, dtype: type) -> np.ndarray:
    return flatten_bytes(parcels[field])[0].view(dtype)


def _clip_loads(loads: np.ndarray) -> np.ndarray:
    """Clip loads to 16 bits, which is still far above the threshold for a hot signature."""
    return np.minimum(loads, 2**16 - 1).astype(np.uint16)


def _duplicate_window_mask(size: int, replies: pa.Table) -> np.ndarray:
    starts = _opened(replies, "start", np.uint32)
    return _ranges_to_mask(
        size, starts, starts + _opened(replies, "windows", np.uint32)
    )


def _hash_windows(block: _Block, positions: np.ndarray) -> np.ndarray:
    """Hash the full contents of the window at each position."""
    words = sliding_8byte_windows(block.data)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, block.width, 8):
        hashes += words[positions + offset] << 8 * max(offset + 8 - block.width, 0)
        hashes = (hashes ^ hashes >> 32) * np.uint64(0xD6E8FEB86659FD93)
    return hashes


def _find_true_runs(
    mask: np.ndarray, cuts: np.ndarray = np.zeros(0, int)
) -> tuple[np.ndarray, ...]:
    """Return the start and length of each run of true values, also splitting runs at ``cuts``."""
    bounds = np.union1d(run_offsets(mask), cuts)
    is_true = mask[bounds[:-1]]
    return bounds[:-1][is_true], np.diff(bounds)[is_true]


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions in the given ranges, which must not overlap."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] = 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
