"""A tree ensemble index for vectorized batch scoring.

The model's split thresholds divide each feature into bins. For each bin and tree, a 64-bit mask
marks the leaves that a row in that bin can reach. The masks of a row's six bins share exactly one
bit, which identifies its leaf without tree traversal (based on Lucchese et al., QuickScorer, 2015).
"""

from collections.abc import Callable, Iterator, Sequence
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_LEAVES = 64
MAX_INDEX_BYTES = 256 * 2**20

# Array elements per block, small enough for intermediate results to stay in the CPU cache.
_BLOCK = 2**15


class LeafIndex(NamedTuple):
    """Index of the leaves of all trees. Leaf ``n`` of tree ``t`` has ID ``t * MAX_LEAVES + n``."""

    # Per feature: distinct thresholds in ascending order, and a [bin, tree] array of leaf bitmasks.
    thresholds: list[np.ndarray]
    reachable: list[np.ndarray]
    # Per leaf: its output, or 0 if its tree has no such leaf.
    values: np.ndarray
    # Per [feature, leaf]: the half-open range of bins that leads to the leaf, and the fraction of
    # training rows that follow its path's splits on the feature.
    first_bin: np.ndarray
    end_bin: np.ndarray
    shares: np.ndarray

    @property
    def shape(self) -> tuple[int, ...]:
        return tuple(len(splits) + 1 for splits in self.thresholds)

    def bins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return [feature, row] bins. NaN sorts last, so missing values go right at every split."""
        return np.stack(
            [t.searchsorted(x, "right") for t, x in zip(self.thresholds, features)]
        )

    def cells(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return a cell ID per row. Rows share an ID if and only if all their bins match."""
        return np.ravel_multi_index(self.bins(features), self.shape)

    def cells_along_first_feature(self, features: Sequence[np.ndarray]) -> Callable:
        """Return a function that computes the rows' ``cells`` for new first-feature values."""
        stride = prod(self.shape[1:])
        offsets = self.cells(features) % stride
        return (
            lambda values: self.thresholds[0].searchsorted(values, "right") * stride
            + offsets
        )

    def leaves(self, cells: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices, each with a [row, tree] array of the leaf IDs reached."""
        tree_offsets = np.arange(0, len(self.values), MAX_LEAVES)
        bins = np.unravel_index(cells, self.shape)
        step = _BLOCK // len(tree_offsets) + 1
        for block in (
            slice(start, start + step) for start in range(0, len(cells), step)
        ):
            leaf_mask = self.reachable[0][bins[0][block]]
            for masks, feature_bins in zip(self.reachable[1:], bins[1:]):
                leaf_mask &= masks[feature_bins[block]]
            yield block, tree_offsets + np.bitwise_count(leaf_mask - np.uint64(1))

    def outputs(self, cells: np.ndarray) -> np.ndarray:
        """Sum the leaf values for each row, evaluating each distinct cell only once."""
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        scores = np.empty(len(unique_cells))
        for block, leaves in self.leaves(unique_cells):
            scores[block] = self.values.take(leaves).sum(axis=1)
        return scores[inverse]

    def base_value(self) -> float:
        """Return the expected output with no known features, weighting leaves by training rows."""
        return float((self.values * self.shares.prod(axis=0)).sum())


def index_trees(trees: pa.ListArray, features: Sequence[str]) -> LeafIndex:
    """Build a ``LeafIndex`` from the model table's per-tree node lists."""
    if np.diff(trees.offsets).max() >= 2 * MAX_LEAVES:
        raise ValueError(f"A tree may have at most {MAX_LEAVES} leaves")
    node_idx, lower, upper, fractions = _leaf_paths(trees, features)
    tree_idx = np.asarray(trees.value_parent_indices())[node_idx]
    leaf_idx = np.arange(len(node_idx)) - tree_idx.searchsorted(tree_idx)

    thresholds = [
        np.unique(bounds[np.isfinite(bounds)]) for bounds in np.vstack([lower, upper]).T
    ]
    n_bins = [len(splits) + 1 for splits in thresholds]
    if 8 * sum(n_bins) * len(trees) > MAX_INDEX_BYTES or prod(n_bins) >= 2**63:
        raise ValueError("The model has too many distinct thresholds to be broadcast")
    first_bin = np.array(
        [t.searchsorted(lo, "right") for t, lo in zip(thresholds, lower.T)]
    )
    end_bin = np.array([t.searchsorted(hi) + 1 for t, hi in zip(thresholds, upper.T)])
    end_bin = np.maximum(first_bin, end_bin)
    reachable = []
    for size, *edges in zip(n_bins, first_bin, end_bin):
        # The cumulative XOR sets a leaf's bit at its first bin and clears it after its last.
        toggles = np.zeros((size + 1, len(trees)), np.uint64)
        for edge in edges:
            np.bitwise_xor.at(
                toggles, (edge, tree_idx), 1 << leaf_idx.astype(np.uint64)
            )
        reachable.append(np.bitwise_xor.accumulate(toggles)[:-1])

    def scatter_by_leaf_id(leaf_data: np.ndarray) -> np.ndarray:
        padded = np.zeros(
            (*leaf_data.shape[:-1], len(trees) * MAX_LEAVES), leaf_data.dtype
        )
        padded[..., tree_idx * MAX_LEAVES + leaf_idx] = leaf_data
        return padded

    values = np.asarray(trees.flatten().field("leaf_value"))[node_idx]
    per_leaf = (
        values,
        first_bin.astype(np.int32),
        end_bin.astype(np.int32),
        fractions.T,
    )
    return LeafIndex(thresholds, reachable, *map(scatter_by_leaf_id, per_leaf))


def _leaf_paths(trees: pa.ListArray, features: Sequence[str]) -> list[np.ndarray]:
    """Return each leaf's node index and its path's per-feature bounds and cover fractions."""
    nodes = trees.flatten()
    roots = np.asarray(trees.offsets[:-1]) - trees.offsets[0].as_py()
    root_idx = roots[np.asarray(trees.value_parent_indices())]
    is_split = np.asarray(nodes.field("feature").is_valid())
    feature = np.asarray(
        pc.index_in(nodes.field("feature"), pa.array(features)).fill_null(-1)
    )
    if (feature[is_split] < 0).any():
        raise ValueError(f"A tree splits on a feature other than {', '.join(features)}")
    threshold, cover = (
        np.asarray(nodes.field(name)) for name in ("threshold", "cover")
    )
    left, right = (
        root_idx + nodes.field(name).fill_null(0) for name in ("left_pos", "right_pos")
    )

    lower, upper, fractions = (
        np.full((len(nodes), len(features)), x) for x in (-np.inf, np.inf, 1.0)
    )
    frontier = roots
    for _ in range(MAX_LEAVES):
        parent = frontier[is_split[frontier]]
        split_feature = feature[parent]
        split_value = threshold[parent]
        for child in (left[parent], right[parent]):
            lower[child], upper[child], fractions[child] = (
                lower[parent],
                upper[parent],
                fractions[parent],
            )
            fractions[child, split_feature] *= cover[child] / cover[parent]
        upper[left[parent], split_feature] = np.minimum(
            upper[parent, split_feature], split_value
        )
        lower[right[parent], split_feature] = np.maximum(
            lower[parent, split_feature], split_value
        )
        frontier = np.append(left[parent], right[parent])
    leaves = np.flatnonzero(~is_split)
    return [leaves, lower[leaves], upper[leaves], fractions[leaves]]
