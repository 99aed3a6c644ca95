"""Cover trees over unit vectors, and a dual-tree traversal that finds all similar pairs."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from flatlens.llm.arrays import concat_ranges, run_offsets, slice_by_size

# Bounds are widened by more than the rounding error of a distance derived from a cosine.
DISTANCE_TOLERANCE = 1e-6
MIN_RADIUS = 1e-5
PAIRS_PER_BATCH = 2**19
DENSE_PAIRS = 256
BASE_CASE_POINTS = 16


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, even if their squares would overflow or underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass
class CoverTree:
    """An array-backed cover tree, with points in tree order and nodes in breadth-first order.

    A node covers ``size`` points from index ``start``, all within ``radius`` of the first point,
    its center. Its children cover it with a power-of-two radius, and their centers are more than
    that distance apart. This distance at least halves at each level. The first child keeps the
    parent's center, so the levels are nested. A leaf holds one point and is its own child.
    """

    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def parts(self, node: int) -> np.ndarray:
        """Return a node's children, replacing each small child with its leaves.

        A few extra points in a matrix product cost less than the false positives from their loose
        shared bound.
        """
        children = self.first_child[node] + np.arange(self.n_children[node])
        is_small = self.size[children] <= BASE_CASE_POINTS
        leaves = np.flatnonzero(self.size == 1)
        point_indices = concat_ranges(
            self.start[children[is_small]], self.size[children[is_small]]
        )
        return np.append(
            children[~is_small], leaves[np.argsort(self.start[leaves])][point_indices]
        )


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree over unit vectors and return it with the permutation into tree order."""
    order = np.arange(len(points))
    spans = [(0, len(points))]
    nodes = []
    for node, (start, stop) in enumerate(spans):
        if stop - start == 1:
            nodes.append((start, 1, 0.0, node, 1))
            continue
        members = points[order[start:stop]]
        radius = np.linalg.norm(members - members[0], axis=1).max()
        if radius > MIN_RADIUS:
            centers = _assign_centers(members, 2 ** np.floor(np.log2(0.999 * radius)))
        else:
            centers = np.arange(len(members))
        center_order = np.argsort(centers, kind="stable")
        order[start:stop] = order[start:stop][center_order]
        offsets = (start + run_offsets(centers[center_order])).tolist()
        nodes.append((start, stop - start, radius, len(spans), len(offsets) - 1))
        spans += zip(offsets, offsets[1:])
    return CoverTree(points[order], *map(np.array, zip(*nodes))), order


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs covering each point pair with cosine >= threshold exactly once.

    A pair is pruned if its centers are too far apart for any descendants to match, and emitted
    whole if they are so close that all descendants match. Otherwise both nodes descend a level.
    """
    max_distance = chord_distance(threshold)

    def traverse(parents_a: np.ndarray, parents_b: np.ndarray):
        for a, b, cosine in _child_pairs(
            left, right, parents_a, parents_b, max_distance + DISTANCE_TOLERANCE
        ):
            distance = chord_distance(cosine)
            radius_sum = left.radius[a] + right.radius[b]
            is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
            is_match = np.where(
                is_leaf_pair,
                cosine >= threshold,
                distance + radius_sum < max_distance - DISTANCE_TOLERANCE,
            )
            yield a[is_match], b[is_match]
            is_candidate = (
                ~is_match
                & ~is_leaf_pair
                & (distance - radius_sum <= max_distance + DISTANCE_TOLERANCE)
            )
            if is_candidate.any():
                yield from traverse(a[is_candidate], b[is_candidate])

    return traverse(np.zeros(1, int), np.zeros(1, int))


def _assign_centers(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily pick uncovered points as centers; assign each point the first within ``radius``."""
    centers = np.empty(len(points), int)
    uncovered = np.arange(len(points))
    while len(uncovered):
        within_radius = (
            points[uncovered[:128]] @ points[uncovered].T >= 1 - radius**2 / 2
        )
        is_unassigned = np.ones(len(uncovered), bool)
        for candidate, is_neighbor in enumerate(within_radius):
            if is_unassigned[candidate]:
                is_neighbor[candidate] = True
                centers[uncovered[is_neighbor & is_unassigned]] = uncovered[candidate]
                is_unassigned &= ~is_neighbor
        uncovered = uncovered[is_unassigned]
    return centers


def _child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, max_distance: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of child node pairs, with the cosine similarity of their centers."""
    counts = left.n_children[a] * right.n_children[b]
    is_dense = counts >= DENSE_PAIRS
    for left_node, right_node in zip(a[is_dense], b[is_dense]):
        yield from _unpruned_children(left, right, left_node, right_node, max_distance)
    a = a[~is_dense]
    b = b[~is_dense]
    counts = counts[~is_dense]
    for chunk in slice_by_size(counts, PAIRS_PER_BATCH // left.points.shape[1] + 1):
        n_columns = np.repeat(right.n_children[b[chunk]], counts[chunk])
        row, column = np.divmod(
            concat_ranges(np.zeros_like(a[chunk]), counts[chunk]), n_columns
        )
        left_nodes = np.repeat(left.first_child[a[chunk]], counts[chunk]) + row
        right_nodes = np.repeat(right.first_child[b[chunk]], counts[chunk]) + column
        centers = (
            left.points[left.start[left_nodes]],
            right.points[right.start[right_nodes]],
        )
        yield left_nodes, right_nodes, np.einsum("ij,ij->i", *centers)


def _unpruned_children(
    left: CoverTree, right: CoverTree, a: int, b: int, max_distance: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Prune the child pairs of two high-fanout nodes by covering radius, using matrix products.

    With p = max_distance + left radius and q = right radius, distance <= p + q is equivalent to
    cosine + pq + p^2/2 + q^2/2 >= 1, an inner product of the centers augmented with three terms.
    Single precision with a margin is enough to prune; remaining pairs use double precision.
    """
    left_nodes = left.parts(a)
    right_nodes = right.parts(b)
    p = left.radius[left_nodes] + max_distance
    q = right.radius[right_nodes]
    left_centers = left.points[left.start[left_nodes]]
    right_centers = right.points[right.start[right_nodes]]
    left_augmented = np.column_stack(
        [left_centers, p, p**2 / 2, np.ones_like(p)]
    ).astype(np.float32)
    right_augmented = (
        np.column_stack([right_centers, q, np.ones_like(q), q**2 / 2])
        .astype(np.float32)
        .T
    )
    cutoff = 1 - 1e-6 * (len(right_augmented) + 16)
    step = PAIRS_PER_BATCH // len(right_nodes) + 1
    for start in range(0, len(left_nodes), step):
        candidates = np.flatnonzero(
            left_augmented[start : start + step] @ right_augmented >= cutoff
        )
        for chunk in slice_by_size(
            np.full(len(candidates), left_centers.shape[1]), PAIRS_PER_BATCH
        ):
            row, column = np.divmod(candidates[chunk], len(right_nodes))
            cosine = np.einsum(
                "ij,ij->i", left_centers[start + row], right_centers[column]
            )
            yield left_nodes[start + row], right_nodes[column], cosine
