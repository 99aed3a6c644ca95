"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from flatlens.operators.joins import join_lookup
from flatlens.operators.staging import stage

LINKS_PER_TASK = 1_000_000

LINK_SCHEMA = "node bigint, parent bigint"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. Each set's root is its minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce edges (``node``, ``parent``) to one edge from each node to its component's minimum.

    The minimum nodes themselves get no row. Two steps alternate, as in Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): each task contracts its partition's edges to stars,
    then every edge is redirected to its parent's smallest parent. Edges are partitioned by their
    larger endpoint, which avoids skew at the center of a large star.
    """
    staged_edges = stage(
        links.filter(col("node") != col("parent")).select("node", "parent")
    )
    n_partitions = staged_edges.count // LINKS_PER_TASK + 1
    partitioned_df = staged_edges.rows.repartition(n_partitions)
    while True:
        stars = stage(partitioned_df.mapInArrow(_contract_edges, LINK_SCHEMA))
        min_parents_df = (
            stars.rows.groupBy("node")
            .agg(F.min("parent"))
            .toDF("parent", "grandparent")
        )
        parents = stage(min_parents_df)
        joined_df = join_lookup(stars.rows, parents, ["parent"], "node", "left")
        if (
            parents.count == stars.count
            and joined_df.dropna(subset="grandparent").isEmpty()
        ):
            return stars.rows
        redirected_df = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        n_partitions = stars.count // LINKS_PER_TASK + 1
        partitioned_df = redirected_df.repartition(n_partitions, "node")


def assign_component_leaders(nodes_df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in the component, to each (``node``, ``first``) row."""
    with_root_df = nodes_df.join(connected_components(links), "node", "left")
    with_root_df = stage(
        with_root_df.withColumn("root", coalesce("parent", "node"))
    ).rows
    leader = F.min("first").alias("leader")
    leaders_df = with_root_df.groupBy("root").agg(leader, count("parent").alias("n"))
    non_singleton_df = leaders_df.filter(col("n") > 0).drop("n")
    with_leader_df = join_lookup(
        with_root_df, non_singleton_df, ["root"], "node", "left"
    )
    return with_leader_df.select(
        *nodes_df.columns, coalesce("leader", "first").alias("leader")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["node"], batch["parent"]]) for batch in batches]
    if edges:
        nodes, node_indices = np.unique(np.concatenate(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(-1, 2).T)
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "parent": nodes[roots[is_non_root]]}
        )
