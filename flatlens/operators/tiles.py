"""Executor-side steps of the nearest-listing join: build tiles, route probes and search tiles.

A tile is one row that holds nearby listings of one city and room count, and their bounding box.
Its ID is its minimum ``arrival``. A probe row carries its query point in ``wanted``, and an
exclusive upper bound on matches in ``distance`` and ``arrival``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from flatlens.operators.block_search import Blocks, BoxDistance

TILE_ROWS = 32_768

EXTENTS = ("rooms", "area_m2", "price")
TILE = (
    "city string, shelf int, tile long, n long, n_linked long,"
    " lo array<double>, hi array<double>, members binary"
)
PROBE = (
    "city string, probe_id long, wanted array<double>, distance double, arrival long,"
    " tile long, shelf int"
)
ANSWERED_PROBE = f"{PROBE}, found array<struct<distance: double, arrival: long>>"

_MEMBER = np.dtype(
    [("arrival", "<i8"), ("point", "<f8", len(EXTENTS)), ("linked", "?")]
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a k-nearest-neighbor search. Ties are broken by the lowest ``arrival``."""

    k: int
    # The probe columns compared with a listing's rooms, area and price to compute the distance.
    wanted: tuple[str, str, str]
    distance: BoxDistance
    weighs_price: bool
    # Whether to exclude listings without a URL.
    linked_only: bool = False


def cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split listings into tiles. Each ``shelf`` must be sorted by city and ``EXTENTS``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= TILE_ROWS:
            rows = pa.Table.from_batches(buffer)
            yield _build_tiles(rows[:TILE_ROWS])
            buffer = rows[TILE_ROWS:].to_batches()
    if sum(map(len, buffer)):
        yield _build_tiles(pa.Table.from_batches(buffer))


def to_likeliest_tile(
    search: SearchConfig, probes: pa.Table, boxes: pa.Table
) -> pa.Table:
    """Route each probe to the nearest tile in its city that has at least ``k`` listings.

    If no tile has that many, only the largest tiles are considered.
    """
    sizes = boxes["n"].to_numpy()
    boxes = boxes.filter(sizes >= min(search.k, sizes.max())).sort_by("tile")
    tile_ids, blocks = _build_box_blocks(search, boxes)
    nearest = blocks.nearest(
        _triples_to_columns(probes["wanted"]), _bounds_to_ranks(probes, tile_ids), 1
    )[:, 0]
    probe_idx = np.flatnonzero(np.isfinite(nearest))
    return _build_tile_visits(
        probes, probe_idx, boxes.take(nearest.imag[probe_idx].astype(int))
    )


def to_remaining_tiles(
    search: SearchConfig, probes: pa.Table, boxes: pa.Table
) -> pa.Table:
    """Route each probe to every other tile whose bounding box could contain a better match."""
    boxes = boxes.sort_by("tile")
    tile_ids, blocks = _build_box_blocks(search, boxes)
    probe_idx, box_idx = blocks.within(
        _triples_to_columns(probes["wanted"]), _bounds_to_ranks(probes, tile_ids)
    )
    is_new = probes["tile"].to_numpy()[probe_idx] != tile_ids[box_idx]
    return _build_tile_visits(
        probes, probe_idx[is_new], boxes.select(["tile", "shelf"]).take(box_idx[is_new])
    )


def search_tile(search: SearchConfig, probes: pa.Table, tile: pa.Table) -> pa.Table:
    """Add ``found``: the tile's top ``k`` listings below the probe's bound, nearest first."""
    members = _deserialize_members(tile["members"][0].as_py())
    if search.linked_only:
        members = members[members["linked"]]
    points = members["point"].T
    arrivals = members["arrival"]
    bounds = _bounds_to_ranks(probes, arrivals)
    blocks = Blocks(points, points, search.distance, search.weighs_price)
    nearest = blocks.nearest(_triples_to_columns(probes["wanted"]), bounds, search.k)
    mask = nearest < bounds[:, None]
    fields = {
        "distance": nearest.real[mask],
        "arrival": arrivals[nearest.imag[mask].astype(int)],
    }
    offsets = np.append(0, mask.sum(axis=1).cumsum())
    matches = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    return probes.append_column("found", matches)


def _build_tiles(rows: pa.Table) -> pa.RecordBatch:
    members = _to_member_array(rows)
    key_codes = [
        rows[name]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        for name in ("city", "rooms", "shelf")
    ]
    starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
    tiles = []
    for start, stop in pairwise([*starts, len(rows)]):
        group = members[start:stop][members["arrival"][start:stop].argsort()]
        box = {
            "lo": group["point"].min(axis=0).tolist(),
            "hi": group["point"].max(axis=0).tolist(),
        }
        counts = {"n": len(group), "n_linked": int(group["linked"].sum())}
        tiles.append(
            {
                "tile": int(group["arrival"][0]),
                **counts,
                **box,
                "members": _serialize_members(group),
            }
        )
    key_columns = {
        name: rows[name].take(starts).combine_chunks() for name in ("city", "shelf")
    }
    tile_batch = pa.RecordBatch.from_pylist(tiles)
    return pa.record_batch(
        key_columns | dict(zip(tile_batch.schema.names, tile_batch.columns))
    )


def _serialize_members(members: np.ndarray) -> bytes:
    """Serialize a tile's members as compressed Parquet.

    Size matters because every search shuffles the tiles it visits.
    """
    points = dict(zip(EXTENTS, members["point"].T))
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(
            {"arrival": members["arrival"], "linked": members["linked"], **points}
        ),
        sink,
        compression="zstd",
        use_dictionary=list(EXTENTS),
        column_encoding={"arrival": "DELTA_BINARY_PACKED"},
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_members(data: bytes) -> np.ndarray:
    return _to_member_array(
        pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)
    )


def _to_member_array(rows: pa.Table) -> np.ndarray:
    members = np.empty(len(rows), _MEMBER)
    members["arrival"], members["linked"] = rows["arrival"], rows["linked"]
    members["point"] = np.column_stack([rows[name].to_numpy() for name in EXTENTS])
    return members


def _triples_to_columns(triples: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(triples.combine_chunks().flatten()).reshape(-1, len(EXTENTS)).T


def _build_box_blocks(
    search: SearchConfig, boxes: pa.Table
) -> tuple[np.ndarray, Blocks]:
    lo = _triples_to_columns(boxes["lo"])
    hi = _triples_to_columns(boxes["hi"])
    return boxes["tile"].to_numpy(), Blocks(lo, hi, search.distance, by_price=False)


def _bounds_to_ranks(probes: pa.Table, arrivals: np.ndarray) -> np.ndarray:
    """Encode each probe's bound as ``distance + 1j * position`` in the sorted ``arrivals``."""
    positions = arrivals.searchsorted(probes["arrival"].to_numpy())
    return probes["distance"].to_numpy() + 1j * positions


def _build_tile_visits(
    probes: pa.Table, probe_idx: np.ndarray, boxes: pa.Table
) -> pa.Table:
    routed = probes.drop_columns("tile").take(probe_idx)
    return routed.append_column("tile", boxes["tile"]).append_column(
        "shelf", boxes["shelf"]
    )
