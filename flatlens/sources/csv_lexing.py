"""Executor-side detection of CSV record boundaries within file splits.

Each line has two flags for whether it ends inside quotes: ``opens`` applies if it starts outside
quotes, and ``stays`` if it starts inside. The lines of a split arrive contiguously and in order.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT = ("file_name", "start", "length")
# Each array has two entries: one assuming the split starts outside quotes, and one inside.
SUMMARY = (
    "file_name string, start long, length long, ended array<long>, inside array<boolean>,"
    " header binary"
)
PIECE = "line_id long, file_name string, start long, text binary, is_whole boolean"

Split = tuple[str, int, int]
Batches = Iterator[pa.RecordBatch]


def summarize(batches: Batches) -> Batches:
    """Yield each split's completed record count (``ended``) and final quote state (``inside``).

    ``header`` is taken from the split's first line.
    """
    for split, split_batches in _group_by_split(batches):
        record_counts = [0, 0]
        inside = [False, True]
        header = None
        for lines in split_batches:
            header = lines["header"][0].as_py() if header is None else header
            for i in range(2):
                states = _ends_inside_quotes(lines, inside[i])
                record_counts[i], inside[i] = record_counts[i] + int(
                    (~states).sum()
                ), bool(states[-1])
        summary = dict(
            zip(SPLIT, split), ended=record_counts, inside=inside, header=header
        )
        yield pa.RecordBatch.from_pylist([summary])


def assemble_records(
    batches: Batches, start_states: Mapping[Split, tuple[int, bool]]
) -> Batches:
    """Assemble lines into numbered records, or fragments where a record crosses a split boundary.

    ``start_states`` maps each split to its first record ID and whether it starts inside quotes,
    continuing a record from an earlier split.
    """
    for split, split_batches in _group_by_split(batches):
        if split not in start_states:
            raise RuntimeError(
                f"{split[0]} or its splits changed while it was being read"
            )
        (next_id, inside), buffer = start_states[split], pa.array([], pa.binary())
        continued_id = next_id if inside else -1
        for lines in split_batches:
            states = _ends_inside_quotes(lines, inside)
            offsets = np.append(0, np.flatnonzero(~states) + len(buffer) + 1)
            buffer = pa.concat_arrays([buffer, lines["line"].cast(pa.binary())])
            record_ids = next_id + np.arange(len(offsets) - 1)
            yield _build_fragment_batch(
                split, record_ids, buffer, offsets, record_ids != continued_id
            )
            next_id = next_id + len(record_ids)
            inside = bool(states[-1])
            buffer = buffer[offsets[-1] :]
        if len(buffer):
            yield _build_fragment_batch(
                split, [next_id], buffer, [0, len(buffer)], [False]
            )


def _group_by_split(batches: Batches) -> Iterator[tuple[Split, Batches]]:
    def slice_by_split() -> Batches:
        for batch in filter(len, batches):
            key_changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in SPLIT[:2]
            )
            boundaries = [0, *np.flatnonzero(pc.or_(*key_changes)) + 1, len(batch)]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    return groupby(
        slice_by_split(), lambda lines: tuple(lines[name][0].as_py() for name in SPLIT)
    )


def _ends_inside_quotes(lines: pa.RecordBatch, inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, given the initial state ``inside``.

    A line either preserves the quote state, toggles it, or resets it to a fixed value.
    """
    opens = np.asarray(lines["opens"])
    stays = np.asarray(lines["stays"])
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset_idx = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(lines)), -1)
    )
    return np.append(opens ^ toggle_parity, inside)[last_reset_idx] ^ toggle_parity


def _build_fragment_batch(
    split: Split, record_ids, lines: pa.Array, offsets, is_whole
) -> pa.RecordBatch:
    texts = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
    )
    split_cols = {
        name: pa.repeat(value, len(texts)) for name, value in zip(SPLIT[:2], split)
    }
    return pa.record_batch(
        {"line_id": record_ids, **split_cols, "text": texts, "is_whole": is_whole}
    )
