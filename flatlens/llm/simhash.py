"""Near-duplicate text detection using SimHash and a binary trie self-join."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from flatlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    word_overlap_pattern,
    split_normalized_words,
    iter_text_batches,
)
from flatlens.llm.components import LINK_SCHEMA, assign_component_leaders, union_sets
from flatlens.llm.frames import group_round_robin, map_texts
from flatlens.operators.joins import join_lookup
from flatlens.operators.ranking import first_row_per_group
from flatlens.operators.staging import checkpointed, stage, get_parallelism

SEED = 42
SUBTREE_PRINTS = 200_000
FRONTIER_PAIRS = 500_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's smallest id).

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the connected component is null. Other
    columns are ignored, and empty input gives an empty result. Very long texts are hashed in
    chunks, without truncation.
    """
    clustered = _with_component_leaders(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return clustered.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash and
    then by the other columns cast to string, so the result is independent of row order. Duplicates
    are selected by key without carrying the text, and only rows sharing an id and text are ranked.
    """
    clustered = _with_component_leaders(
        docs, shingle_words, max_distance, id_col, text_col
    )
    is_leader = col("leads")
    key_counts = clustered.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = stage(
        key_counts.filter(~is_leader | (col("count") > 1)), repeated=count_if(is_leader)
    )
    tiebreaker = struct(*(docs[f"`{name}`"] for name in docs.drop(text_col).columns))
    keyed = docs.select(
        _row_key(id_col, text_col),
        tiebreaker.cast("string").alias("tie"),
        struct("*").alias("row"),
    )
    joined = join_lookup(keyed, duplicate_keys, ["key"], spark_partition_id(), "left")
    deduplicated = joined.filter(is_leader.isNull())
    if duplicate_keys.metrics["repeated"]:
        deduplicated = deduplicated.union(
            first_row_per_group(joined.filter(is_leader), ["key"], ["tie"])
        )
    return deduplicated.select("row.*")


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in over half of the XXH64 shingle hashes.

    Shingles are word n-grams, duplicates included, with A-Z lowercased and words joined by single
    spaces. A text shorter than ``shingle_words`` is one shingle, and a text without words has none.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> dict:
        bit_counts = np.zeros((64, len(texts)), np.int64)
        n_shingles = np.zeros(len(texts), np.int64)
        for rows, batch, *_ in iter_text_batches(
            texts, word_overlap_pattern(shingle_words - 1)
        ):
            hashes, offsets = _shingle_hashes(batch, shingle_words)
            byte_planes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
            n_shingles[rows] += np.diff(offsets)
            for bit in range(64):
                bit_counts[bit, rows] += segment_sums(
                    byte_planes[bit // 8] >> bit % 8 & 1, offsets, np.uint32
                )
        bits = (bit_counts > n_shingles // 2).astype(np.int64) << np.arange(64)[:, None]
        return {"fingerprint": np.bitwise_or.reduce(bits)}

    return map_texts(docs, text_col, compute_fingerprints, "fingerprint bigint")


def hamming_links(fingerprints: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Return links forming the same connected components as all pairs within ``max_distance``.

    The ``node`` column holds ``count`` distinct fingerprints. By the pigeonhole principle, a close
    pair agrees on at least one of ``max_distance`` + 1 disjoint bit sets. Each set is used as an
    exact-match trie prefix, so its subtrees can be self-joined in separate tasks. Oversized
    subtrees are split in the same way on their remaining bits.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("The bit distance must be 0 to 7")
    subtree_keys = ["mask", "prefix"]
    pending, masks, levels, n_rows = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
        0,
    )
    while count:
        refined_masks = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        mask_lookup = map_from_arrays(
            lit(masks).cast("array<long>"), lit(list(refined_masks.values()))
        )
        exploded = pending.select(
            "node", explode(mask_lookup[col("mask")]).alias("mask")
        )
        exploded = exploded.withColumn("prefix", col("node").bitwiseAND(col("mask")))
        n_rows += count * (max_distance + 1)
        sizes = (
            exploded.groupBy(*subtree_keys)
            .count()
            .filter(col("count") > SUBTREE_PRINTS)
        )
        oversized = stage(sizes, members=F.sum("count"))
        joined = join_lookup(exploded, oversized, subtree_keys, "node", "left")
        levels.append(
            joined.filter(col("count").isNull()).select("node", *subtree_keys)
        )
        pending = joined.dropna(subset="count")
        count = oversized.metrics["members"]
        masks = [mask for group in refined_masks.values() for mask in group]

    def join_subtrees(members: pa.Table) -> pa.Table:
        trees = members["tree"].to_numpy()
        nodes = members["node"].to_numpy()
        order = np.lexsort((nodes.view(np.uint64), trees))
        trees = trees[order]
        nodes = nodes[order]
        roots = np.arange(len(order))
        for left, right in find_close_pairs(nodes.view(np.uint64), trees, max_distance):
            union_sets(roots, left, right)
        has_parent = nodes[roots] != nodes
        return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})

    members = fingerprints.limit(0).select("node", col("node").alias("tree"))
    for level in levels:
        members = members.union(level.select("node", xxhash64(*subtree_keys)))
    n_buckets = max(
        n_rows // SUBTREE_PRINTS + 1, get_parallelism(fingerprints.sparkSession)
    )
    bucketed = members.withColumn("bucket", pmod("tree", lit(n_buckets)).cast("int"))
    return group_round_robin(bucketed, "bucket").applyInArrow(
        join_subtrees, LINK_SCHEMA
    )


def find_close_pairs(
    fingerprints: np.ndarray, trees: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for same-tree fingerprints within Hamming distance ``budget``.

    Each tree's fingerprints must be contiguous and sorted ascending. Traversal starts from the two
    children of every internal node. A pair is pruned once the prefix bits fixed in both nodes
    differ in more than ``budget`` positions; otherwise the node with more free bits is expanded.
    """
    labels, free_bits, zero_child, one_child = _build_trie(fingerprints, trees)
    frontier = [(zero_child[len(fingerprints) :], one_child[len(fingerprints) :])]
    while frontier:
        left, right = frontier.pop()
        if len(left) > FRONTIER_PAIRS:
            frontier += zip(np.array_split(left, 2), np.array_split(right, 2))
            continue
        max_free_bits = np.maximum(free_bits[left], free_bits[right])
        is_candidate = (
            np.bitwise_count((labels[left] ^ labels[right]) >> max_free_bits) <= budget
        )
        is_match = is_candidate & (max_free_bits == 0)
        should_expand = is_candidate & (max_free_bits > 0)
        yield left[is_match], right[is_match]
        if should_expand.any():
            left = left[should_expand]
            right = right[should_expand]
            parent = np.where(free_bits[left] >= free_bits[right], left, right)
            other = left + right - parent
            frontier.append(
                (
                    np.concatenate([zero_child[parent], one_child[parent]]),
                    np.tile(other, 2),
                )
            )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes in order and each text's offset into them."""
    data, word_offsets, text_offsets = split_normalized_words(texts)
    n_words = np.diff(text_offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = concat_ranges(text_offsets[:-1], n_shingles)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(width, n_shingles)] - 1
    shingles = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
    )
    return hashes, lengths_to_offsets(n_shingles)


def _build_trie(fingerprints: np.ndarray, trees: np.ndarray) -> list[np.ndarray]:
    """Build a path-compressed binary trie for each tree.

    Returns arrays indexed by node, leaves first: a representative fingerprint, the number of free
    bits, the 0-child and the 1-child. Adjacent fingerprints branch at their highest differing bit,
    so internal nodes are built bottom-up.
    """
    splits = np.flatnonzero(trees[1:] == trees[:-1])
    diff_bits = fingerprints[splits] ^ fingerprints[splits + 1]
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    heights = np.maximum(np.bitwise_count(diff_bits), 1)
    order = np.argsort(heights, kind="stable")
    splits = splits[order]
    heights = heights[order]
    n = len(fingerprints)

    zero_child, one_child = np.zeros((2, n + len(splits)), np.int64)
    # For the leaves at either end of a completed subtree, track its root and the opposite end.
    roots, other_end = np.arange(n), np.arange(n)
    level_offsets = run_offsets(heights)
    for start, stop in zip(level_offsets, level_offsets[1:]):
        positions = splits[start:stop]
        parents = np.arange(n + start, n + stop)
        zero_child[parents], one_child[parents] = roots[positions], roots[positions + 1]
        first = other_end[positions]
        last = other_end[positions + 1]
        roots[first], roots[last], other_end[first], other_end[last] = (
            parents,
            parents,
            last,
            first,
        )
    return [
        np.append(fingerprints, fingerprints[splits]),
        np.append(np.zeros(n, np.uint8), heights),
        zero_child,
        one_child,
    ]


def _refine_mask(mask: int, n_parts: int) -> list[int]:
    """Split the unset bits round-robin and return ``mask`` plus each part as a signed int64."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    weights = [-(2**63) if bit == 63 else 2**bit for bit in unset_bits]
    return [mask + sum(weights[part::n_parts]) for part in range(n_parts)]


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a sort key of id (nulls last) and text hash, which distinguishes texts sharing an id."""
    doc_id = col(id_col)
    text_hash = xxhash64(text_col)
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        text_hash.alias("text"),
    )
    return struct(*fields).alias("key")


def _with_component_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its component's smallest key)."""
    texts = docs.select(_row_key(id_col, text_col), col(text_col).alias("text"))
    fingerprints = checkpointed(with_fingerprint(texts, shingle_words).drop("text"))
    by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = stage(
        by_fingerprint.agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    )
    links = hamming_links(nodes.rows.select("node"), nodes.count, max_distance)
    clustered = assign_component_leaders(nodes.rows, links)
    duplicates = clustered.filter((col("copies") > 1) | (col("leader") != col("first")))
    leaders = duplicates.select(col("node").alias("fingerprint"), "leader")
    joined = join_lookup(fingerprints, leaders, ["fingerprint"], "key", "left")
    return joined.withColumn("leader", coalesce("leader", "key"))
