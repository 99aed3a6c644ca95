"""Exact near-duplicate detection by cosine similarity, using dual cover tree traversal.

The top level of the tree is shared: a bounded set of centers, each with a radius covering its cell
(the vectors nearest to it). Pairs of cells are pruned by those radii. Each cell is sharded into
subtrees of bounded size. Consecutive subtrees form a group (the ``grove`` column), and a task
traverses the unpruned subtree pairs of two groups. Each subtree is therefore shuffled once per
group that it may match.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)

from flatlens.llm.arrays import to_padded_matrix, lengths_to_offsets
from flatlens.llm.components import assign_component_leaders, union_sets
from flatlens.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree,
    chord_distance,
    find_linked_node_pairs,
    normalize_vectors,
)
from flatlens.llm.frames import (
    group_round_robin,
    deserialize_arrays,
    is_finite_vector,
    serialize_arrays,
)
from flatlens.operators.joins import join_lookup
from flatlens.operators.staging import checkpointed, get_parallelism

SUBTREE_VECTORS = 4096
SUBTREE_GROUP_BYTES = 32 * 2**20
MAX_CENTERS = 1024
SAMPLE_PER_CENTER = 8


def find_near_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns, for each input row, the id, ``n_links`` (number of other rows directly linked),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is its
    own id). Links are counted but never materialized, so a large group of duplicates has linear
    cost. The sample used to choose centers affects only the tree structure, not the result.

    Vectors that are null, empty or zero, or contain null or non-finite elements, have no links.
    Shorter vectors are zero-padded. Duplicate rows link to each other. A component's id is null
    only if all of its rows have null ids. Other columns are ignored, and empty input gives empty
    output.
    """
    if not -1 < threshold < 1:
        raise ValueError("The threshold must lie strictly between -1 and 1")
    vector = col(vector_col).cast("array<double>")
    is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    digest = when(is_valid, array(xxhash64(vector), xxhash64(lit(1), vector)))
    hashed_df = df.select(
        col(id_col).alias("id"), digest.alias("digest"), vector.alias("vector")
    )
    grouped_by_digest = hashed_df.dropna(subset="digest").groupBy("digest")
    distinct_df = checkpointed(
        grouped_by_digest.agg(
            F.min("id").alias("first"),
            count("*").alias("copies"),
            F.first("vector").alias("vector"),
        ).withColumn("node", monotonically_increasing_id())
    )

    links_df = checkpointed(_link_subtrees(distinct_df, threshold))
    link_counts_df = links_df.groupBy("node").agg(
        (F.sum("reached") - 1).alias("n_links")
    )
    linked_nodes_df = distinct_df.select("node", "first", "digest").join(
        link_counts_df.filter("n_links > 0"), "node"
    )
    leaders_df = assign_component_leaders(linked_nodes_df, links_df).select(
        "digest", "n_links", "leader"
    )
    component_id = coalesce("leader", "id")
    return join_lookup(
        hashed_df.drop("vector"), leaders_df, ["digest"], "id", "left"
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _link_subtrees(distinct_df: DataFrame, threshold: float) -> DataFrame:
    """Return a link and match count (``reached``, including itself) per group pair and ``node``."""
    spark = distinct_df.sparkSession
    schema = "node bigint, parent bigint, reached bigint"
    n_vectors, dim = distinct_df.agg(count("*"), F.max(size("vector"))).first()
    if not n_vectors:
        return spark.createDataFrame([], schema)
    centers = _choose_centers(distinct_df, n_vectors, dim)
    broadcast_centers = spark.sparkContext.broadcast(centers)

    def assign_nearest_center(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                normalize_vectors(to_padded_matrix(batch["vector"], dim))
                @ broadcast_centers.value.T
            )
            with_center = batch.append_column(
                "center", pa.array(cosines.argmax(axis=1))
            )
            yield with_center.append_column(
                "distance", pa.array(chord_distance(cosines.max(axis=1)))
            )

    # The radii are valid only for this assignment; recomputing it could break near-ties differently.
    assignment_schema = "node bigint, copies bigint, vector array<double>, center bigint, distance double"
    assigned_df = checkpointed(
        distinct_df.select("node", "copies", "vector").mapInArrow(
            assign_nearest_center, assignment_schema
        )
    )
    cell_stats = (
        assigned_df.groupBy("center").agg(count("*"), F.max("distance")).toArrow()
    )
    center_ids, sizes, radii = (
        column.to_numpy() for column in cell_stats.sort_by("center").columns
    )
    lower_bounds = (
        chord_distance(centers[center_ids] @ centers[center_ids].T)
        - radii
        - radii[:, None]
    )
    cell_adjacency = (
        np.minimum(lower_bounds, lower_bounds.T)
        <= chord_distance(threshold) + DISTANCE_TOLERANCE
    )
    shard_counts = (sizes - 1) // SUBTREE_VECTORS + 1
    subtree_offsets = lengths_to_offsets(shard_counts)
    layout = {
        "center": center_ids,
        "cell": np.arange(len(center_ids)),
        "first": subtree_offsets[:-1],
        "shards": shard_counts,
    }

    subtree_id = (col("first") + pmod(xxhash64("node"), "shards")).cast("int")
    sharded_df = assigned_df.join(
        broadcast(spark.createDataFrame(pa.table(layout))), "center"
    ).select("node", "copies", "vector", "cell", subtree_id.alias("subtree"))
    trees_df = group_round_robin(sharded_df, "subtree").applyInArrow(
        lambda members: _build_subtree(members, dim),
        "cell bigint, subtree int, tree binary",
    )

    n_tasks = get_parallelism(spark)
    group_size = _subtrees_per_group(int(subtree_offsets[-1]), dim, n_tasks)
    candidate_ranges_df = spark.createDataFrame(
        _candidate_group_ranges(cell_adjacency, subtree_offsets, group_size)
    )
    low = least("grove", "partner")
    high = greatest("grove", "partner")
    paired_df = (
        trees_df.join(broadcast(candidate_ranges_df), "cell")
        .withColumn("grove", floor(col("subtree") / group_size))
        .withColumn("partner", explode(sequence("first", "last")))
        .withColumn("pair", shiftright(high * (high + 1), 1) + low)
        .withColumn("task", (col("pair") % n_tasks).cast("int"))
        .drop("subtree", "first", "last")
    )
    broadcast_adjacency = spark.sparkContext.broadcast(cell_adjacency)
    return group_round_robin(paired_df, "task", "pair").applyInArrow(
        lambda subtrees: _link_subtree_groups(
            subtrees, broadcast_adjacency.value, threshold
        ),
        schema,
    )


def _choose_centers(distinct_df: DataFrame, n_vectors: int, dim: int) -> np.ndarray:
    """Choose well-separated centers from a sample by farthest-first traversal."""
    n_centers = min((n_vectors - 1) // SUBTREE_VECTORS + 1, MAX_CENTERS)
    sample_size = n_centers * SAMPLE_PER_CENTER
    sampled_df = distinct_df.filter(
        pmod(xxhash64("digest"), lit(n_vectors)) < 4 * sample_size
    )
    sample = (
        sampled_df.select("vector")
        .union(distinct_df.select("vector").limit(1))
        .limit(sample_size)
        .toArrow()
    )
    points = normalize_vectors(to_padded_matrix(sample["vector"], dim))
    center_indices = [0]
    max_similarity = points @ points[0]
    while len(center_indices) < min(n_centers, len(points)):
        center_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[center_indices[-1]])
    return points[center_indices]


def _build_subtree(members: pa.Table, dim: int) -> pa.Table:
    """Build a cover tree and serialize it to one row, storing vectors as float32 if lossless."""
    members = members.sort_by("node")
    vectors = to_padded_matrix(members["vector"], dim)
    tree, order = build_tree(normalize_vectors(vectors))
    with np.errstate(over="ignore"):
        vectors_f32 = vectors.astype(np.float32)
    payload = {name: members[name].to_numpy()[order] for name in ("node", "copies")}
    payload["points"] = (
        vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors
    )[order]
    blob = pa.array([serialize_arrays(vars(tree) | payload)])
    return members.select(["cell", "subtree"]).slice(0, 1).append_column("tree", blob)


def _subtrees_per_group(n_subtrees: int, dim: int, n_tasks: int) -> int:
    """Return how many subtrees fit ``SUBTREE_GROUP_BYTES``, capped to give each task a group pair."""
    max_by_memory = SUBTREE_GROUP_BYTES // (8 * dim * SUBTREE_VECTORS)
    return max(min(max_by_memory, ceil(n_subtrees / sqrt(2 * n_tasks))), 1)


def _candidate_group_ranges(
    cell_adjacency: np.ndarray, subtree_offsets: np.ndarray, group_size: int
) -> pa.Table:
    """Return disjoint group ranges [``first``, ``last``] covering the neighbors of each ``cell``."""
    cell, neighbor = np.nonzero(cell_adjacency)
    first = subtree_offsets[neighbor] // group_size
    last = (subtree_offsets[neighbor + 1] - 1) // group_size
    same_cell_indices = np.flatnonzero(cell[1:] == cell[:-1]) + 1
    first[same_cell_indices] = np.maximum(
        first[same_cell_indices], last[same_cell_indices - 1] + 1
    )
    return pa.table({"cell": cell, "first": first, "last": last}).filter(first <= last)


def _link_subtree_groups(
    subtrees: pa.Table, cell_adjacency: np.ndarray, threshold: float
) -> pa.Table:
    """Count the links between two groups, or within one, and reduce them to a spanning forest."""
    payloads = [deserialize_arrays(blob.as_py()) for blob in subtrees["tree"]]
    nodes, row_counts = (
        np.concatenate([x.pop(name) for x in payloads]) for name in ("node", "copies")
    )
    trees = [
        CoverTree(normalize_vectors(x.pop("points").astype(float)), **x)
        for x in payloads
    ]
    point_offsets = lengths_to_offsets([len(tree.points) for tree in trees])
    cell, group, partner_group = (
        subtrees[name].to_numpy() for name in ("cell", "grove", "partner")
    )
    is_candidate = cell_adjacency[np.ix_(cell, cell)] & (
        partner_group[:, None] == group
    )

    row_offsets = lengths_to_offsets(row_counts)
    roots = np.arange(len(nodes))
    # Both are difference arrays, so updating a node's whole range only touches its endpoints.
    match_deltas, chain_deltas = np.zeros((2, len(nodes) + 1), np.int64)
    for i, j in np.argwhere(np.triu(is_candidate)):
        left, right = trees[i], trees[j]
        for a, b in find_linked_node_pairs(left, right, threshold):
            starts = left.start[a] + point_offsets[i], right.start[b] + point_offsets[j]
            stops = starts[0] + left.size[a], starts[1] + right.size[b]
            union_sets(roots, *starts)
            for side in range(1 if i == j else 2):
                n_matched_rows = (
                    row_offsets[stops[1 - side]] - row_offsets[starts[1 - side]]
                )
                np.add.at(match_deltas, starts[side], n_matched_rows)
                np.subtract.at(match_deltas, stops[side], n_matched_rows)
                np.add.at(chain_deltas, starts[side], 1)
                np.subtract.at(chain_deltas, stops[side] - 1, 1)
    linked_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    union_sets(roots, linked_to_next, linked_to_next + 1)
    match_counts = np.cumsum(match_deltas[:-1])
    return pa.table(
        {"node": nodes, "parent": nodes[roots], "reached": match_counts}
    ).filter(match_counts > 0)
