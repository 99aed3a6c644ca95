"""Batched nearest-neighbour search over the items held by a single task.

An item is a listing or the bounding box of several listings. Nearby items are packed into small
blocks. Each probe visits blocks by ascending lower-bound distance and stops at the first block that
cannot improve its current results.

Ranks are encoded as complex numbers, which NumPy sorts by real part and then by imaginary part:
here by distance, with the item index as the tiebreaker.
"""

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np

BLOCK_ROWS = 64
# Number of probe-to-block distances held in memory at a time.
_BATCH = 2**18

# Returns the minimum distance from probes to boxes, or infinity if nothing in a box qualifies.
# Takes the probe values and the boxes' min and max rooms, area and price, each along axis 0.
BoxDistance = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Blocks:
    """A block index of items. ``lo`` and ``hi`` hold min and max rooms, area and price on axis 0.

    ``by_price`` controls whether blocks are clustered by price as well as by area.
    """

    def __init__(
        self, lo: np.ndarray, hi: np.ndarray, distance: BoxDistance, by_price: bool
    ):
        self.distance = distance
        self.items, self.is_filler = _pack_blocks(lo, by_price)
        self.lo, self.hi = lo[:, self.items], hi[:, self.items]
        self.earliest = self.items.min(axis=1)

    def nearest(self, probes: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
        """Return the [probe, slot] ranks of the ``k`` nearest items, padded with the probe's bound."""
        best = np.repeat(bounds[:, None], k, axis=1)
        for chunk, block_distances in self._block_distances(probes):
            chunk_probes = probes[:, chunk]
            top_k = best[chunk]
            active = np.arange(len(block_distances))
            while len(active):
                block_idx = block_distances[active].argmin(axis=1)
                min_rank = (
                    block_distances[active, block_idx] + 1j * self.earliest[block_idx]
                )
                can_improve = min_rank < top_k[active, -1]
                active = active[can_improve]
                block_idx = block_idx[can_improve]
                block_distances[active, block_idx] = np.inf
                ranks = self._ranks(chunk_probes[:, active], block_idx)
                top_k[active] = np.partition(np.hstack([top_k[active], ranks]), k - 1)[
                    :, :k
                ]
        return np.sort(best)

    def within(self, probes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return probe and item indices, as two rows, for ranks less than the probe's bound."""
        pairs = []
        for chunk, block_distances in self._block_distances(probes):
            probe_idx, block_idx = np.nonzero(
                block_distances + 1j * self.earliest < bounds[chunk, None]
            )
            for start in range(0, len(probe_idx), _BATCH // BLOCK_ROWS):
                batch = slice(start, start + _BATCH // BLOCK_ROWS)
                batch_probe_idx = probe_idx[batch] + chunk.start
                batch_block_idx = block_idx[batch]
                ranks = self._ranks(probes[:, batch_probe_idx], batch_block_idx)
                row, slot = np.nonzero(ranks < bounds[batch_probe_idx, None])
                pairs.append(
                    [batch_probe_idx[row], self.items[batch_block_idx[row], slot]]
                )
        return np.hstack([np.zeros((2, 0), int), *pairs])

    def _block_distances(
        self, probes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        lo = self.lo.min(axis=2)
        hi = self.hi.max(axis=2)
        chunk_size = _BATCH // len(self.items) + 1
        for start in range(0, probes.shape[1], chunk_size):
            chunk = slice(start, start + chunk_size)
            yield chunk, self.distance(probes[:, chunk, None], lo, hi)

    def _ranks(self, probes: np.ndarray, block_idx: np.ndarray) -> np.ndarray:
        distances = self.distance(
            probes[:, :, None], self.lo[:, block_idx], self.hi[:, block_idx]
        )
        return (
            np.where(self.is_filler[block_idx], np.inf, distances)
            + 1j * self.items[block_idx]
        )


def _pack_blocks(points: np.ndarray, by_price: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pack points into blocks and return the [block, slot] point indices and a padding mask.

    Partial blocks are padded by repeating their first point. All points in a block have the same
    room count. Blocks are sorted by their smallest point index.
    """
    rooms, area, price = points
    room_counts, group_ids = np.unique(rooms, return_inverse=True)
    packed = []
    for group_id in range(len(room_counts)):
        rows = np.flatnonzero(group_ids == group_id)
        rows = rows[area[rows].argsort(kind="stable")]
        if by_price:
            area_bucket = np.arange(len(rows)) // (
                BLOCK_ROWS * ceil(sqrt(len(rows) / BLOCK_ROWS) / 2)
            )
            rows = rows[np.lexsort((price[rows], area_bucket))]
        packed.append(np.pad(rows, (0, -len(rows) % BLOCK_ROWS), constant_values=-1))
    blocks = np.concatenate(packed).reshape(-1, BLOCK_ROWS)
    is_padding = blocks < 0
    blocks = np.where(is_padding, blocks[:, :1], blocks)
    order = blocks.min(axis=1).argsort()
    return blocks[order], is_padding[order]
