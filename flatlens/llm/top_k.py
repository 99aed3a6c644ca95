"""Exact top-k search by integer inner product, with block-max pruning.

Implements the method of Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with
Block-Max Pruning" (2024). Each dimension maps to two terms, one per sign.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from flatlens.llm.arrays import to_padded_matrix, run_offsets
from flatlens.llm.frames import (
    group_round_robin,
    deserialize_arrays,
    is_finite_vector,
    serialize_arrays,
)
from flatlens.operators.ranking import first_k_per_group
from flatlens.operators.staging import stage, get_parallelism

SEGMENT_VECTORS = 8192
SHARD_BYTES = 16 * 2**20
BATCH_BYTES = 16 * 2**20
VALUES_PER_BATCH = 2**20

_NO_SCORE = np.iinfo(np.int64).min
# Scores are clamped to this magnitude, keeping their sign, until the final top k is known.
_OVERFLOW_SENTINEL = np.iinfo(np.int64).max


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x).

    Returns null if the vector is null or contains null or non-finite components. Raises an error
    if a scaled component overflows 64 bits.
    """
    doubles = vector.cast("array<double>")

    def quantize_component(x: Column) -> Column:
        error_msg = format_string(
            f"The component %s times {scale} does not fit 64 bits", x
        )
        in_range = F.abs(x * scale) < 2.0**63
        return when(in_range, floor(x * scale)).otherwise(raise_error(error_msg))

    return when(is_finite_vector(doubles), transform(doubles, quantize_component))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int = 16,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, id and ``score``.

    Both inputs contain ids and integer arrays, as produced by ``quantize_vector``. The vectors are
    range-partitioned by id and indexed once as segments, which are assigned to shards round-robin.
    Every query batch is searched against every shard, and the per-shard results are merged. Shards
    and batches are sized by their measured bytes, and nothing is broadcast.

    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns all of them.
    Rows with a null id, vector or component are dropped, and the rest are deduplicated. Different
    vectors with the same query id share one result list. Shorter vectors are zero-padded. Other
    columns are ignored, and an empty input gives an empty result. Scores are exact at any
    magnitude, but a top-k score that overflows 64 bits raises an error.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and the block size must be positive")

    def select_valid_rows(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast("array<long>").alias("vector"),
        )
        return typed_df.filter(
            col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"segment": [serialize_arrays(build_segment(batch, block_size))]}
            )

    def search_shard(shard: pa.Table, query_batch: pa.Table) -> pa.Table:
        segments = (deserialize_arrays(blob.as_py()) for blob in shard["segment"])
        matches, _ = search_segments(segments, query_batch, k, skip_own_id)
        return pa.table(list(matches), ["query_id", "id", "score"])

    n_ranges = vectors.count() // SEGMENT_VECTORS + 1
    partitioned_df = (
        select_valid_rows(vectors).distinct().repartitionByRange(n_ranges, "id")
    )
    sorted_df = partitioned_df.sortWithinPartitions("id")
    segments = sorted_df.mapInArrow(index_partition, "segment binary")
    index = stage(segments.withColumn("range", spark_partition_id()))
    staged_queries = stage(
        select_valid_rows(queries).distinct(), values=F.sum(size("vector") + 3 * k)
    )
    n_batches = 8 * (staged_queries.metrics["values"] or 0) // BATCH_BYTES + 1
    min_shards = min(-(-get_parallelism(vectors.sparkSession) // n_batches), n_ranges)
    n_shards = max(index.size_bytes // SHARD_BYTES + 1, min_shards)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    shards = index.rows.withColumn("shard", col("range") % n_shards)
    batches = staged_queries.rows.withColumn(
        "batch", pmod(xxhash64("id", "vector"), lit(n_batches))
    )
    cell_id = col("shard").cast("long") * n_batches + col("batch")
    task_id = (cell_id % get_parallelism(vectors.sparkSession)).cast("int")
    left, right = (
        group_round_robin(
            df.withColumns({"task": task_id, "cell": cell_id}), "task", "cell"
        )
        for df in (
            shards.withColumn("batch", explode_range(n_batches)),
            batches.withColumn("shard", explode_range(n_shards)),
        )
    )
    candidates = left.cogroup(right).applyInArrow(
        search_shard, "query_id long, id long, score long"
    )
    top_k = first_k_per_group(candidates, ["query_id"], [desc("score"), "id"], k)
    error_msg = format_string(
        "The score of %d and %d does not fit 64 bits", "query_id", "id"
    )
    score = when(F.abs("score") < _OVERFLOW_SENTINEL, col("score")).otherwise(
        raise_error(error_msg)
    )
    return top_k.select(
        "query_id", "rank", col("id").alias(id_col), score.alias("score")
    )


def build_segment(batch: pa.RecordBatch, block_size: int) -> dict[str, np.ndarray]:
    """Split rows into blocks and build each block's forward index and per-term maxima."""
    width = max(pc.max(pc.list_value_length(batch["vector"])).as_py(), 1)
    # Pad the last block by repeating its last row, which leaves the maxima unchanged.
    slots = np.arange(-(-len(batch) // block_size) * block_size).reshape(-1, block_size)
    row_idx = np.minimum(slots, len(batch) - 1)
    forward = to_padded_matrix(batch["vector"], width)[row_idx]
    forward = forward.astype(np.min_scalar_type(-np.abs(forward).max() - 1))
    return {
        "ids": batch["id"].to_numpy()[row_idx],
        "is_real": slots < len(batch),
        "forward": forward,
        "maxima": np.hstack([forward.max(axis=1), -forward.min(axis=1)]),
    }


def search_segments(
    segments: Iterable[dict[str, np.ndarray]],
    queries: pa.Table,
    k: int,
    skip_own_id: bool,
) -> tuple[np.ndarray, int]:
    """Return the query ids, ids and scores of the top-k matches, and the number of blocks scored.

    Top-k lists carry over between segments, so pruning starts from the current k-th best score.
    """
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    n_scored = 0
    for segment in segments:
        chunk_size = VALUES_PER_BATCH // max(segment["forward"].shape) + 1
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            n_scored += _scan_segment(
                segment,
                queries[chunk],
                best_scores[chunk],
                best_ids[chunk],
                skip_own_id,
            )
    query_idx, rank = np.nonzero(best_scores != _NO_SCORE)
    matches = (
        queries["id"].to_numpy()[query_idx],
        best_ids[query_idx, rank],
        best_scores[query_idx, rank],
    )
    return np.array(matches, np.int64), n_scored


def _scan_segment(
    segment: dict[str, np.ndarray],
    queries: pa.Table,
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    skip_own_id: bool,
) -> int:
    """Update the top-k lists in place from one segment and return the number of blocks scored.

    Each query visits blocks by descending upper bound and stops at the first bound below its k-th
    best score. Queries advance in lockstep, each in its own block order. The lists are updated
    after 1, 2, 4, ... blocks, so no query scores more than twice as many blocks as it needs.
    """
    ids, (n_blocks, block_size, width) = segment["ids"], segment["forward"].shape
    weights = to_padded_matrix(pc.list_slice(queries["vector"], 0, width), width)
    terms = np.hstack([weights.clip(min=0), (-weights).clip(min=0)]).astype(float)
    maxima = segment["maxima"].astype(float)
    max_magnitude = terms.sum(axis=1, keepdims=True) * np.abs(maxima).max()
    bounds = (terms @ maxima.T + max_magnitude * 1e-12).clip(min=-_OVERFLOW_SENTINEL)
    order = np.argsort(-bounds, axis=1)
    exact_dtype = _exact_type(max_magnitude.max())
    weights = weights.astype(exact_dtype)
    forward = segment["forward"].astype(exact_dtype)

    n_visited = 0
    n_scored = 0
    max_step = VALUES_PER_BATCH // (len(queries) * block_size) + 1
    while n_visited < n_blocks:
        next_blocks = order[:, n_visited : n_visited + min(n_visited or 1, max_step)]
        query_idx, pos = np.nonzero(
            np.take_along_axis(bounds, next_blocks, 1) >= best_scores[:, -1:]
        )
        if not len(query_idx):
            break
        n_visited = n_visited + next_blocks.shape[1]
        n_scored = n_scored + len(query_idx)
        query_idx, block_idx, scores = _score_blocks(
            forward, weights, query_idx, next_blocks[query_idx, pos]
        )
        if exact_dtype is object:
            scores = scores.clip(-_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL)
        row, slot = np.divmod(
            np.flatnonzero(scores >= best_scores[query_idx, -1:]), block_size
        )
        query_idx = query_idx[row]
        block_idx = block_idx[row]
        scores = scores[row, slot].astype(np.int64)
        candidate_ids = ids[block_idx, slot]
        qualifies = (scores > best_scores[query_idx, -1]) | (
            candidate_ids < best_ids[query_idx, -1]
        )
        qualifies &= segment["is_real"][block_idx, slot]
        if skip_own_id:
            qualifies &= candidate_ids != queries["id"].to_numpy()[query_idx]
        _merge(
            best_scores,
            best_ids,
            query_idx[qualifies],
            scores[qualifies],
            candidate_ids[qualifies],
        )
    return n_scored


def _exact_type(max_magnitude: float) -> type:
    """Return the fastest dtype that represents integer sums up to ``max_magnitude`` exactly."""
    limits = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}
    return next(
        (dtype for dtype, limit in limits.items() if max_magnitude < limit), object
    )


def _score_blocks(
    forward: np.ndarray,
    weights: np.ndarray,
    query_idx: np.ndarray,
    block_idx: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Score (query, block) pairs, sorted by block so that each forward index is read only once."""
    order = np.argsort(
        block_idx.astype(np.min_scalar_type(len(forward))), kind="stable"
    )
    query_idx = query_idx[order]
    block_idx = block_idx[order]
    scores = np.empty((len(query_idx), forward.shape[1]), forward.dtype)
    offsets = run_offsets(block_idx)
    for run in map(slice, offsets.tolist(), offsets[1:].tolist()):
        np.matmul(
            weights.take(query_idx[run], 0),
            forward[block_idx[run.start]].T,
            out=scores[run],
        )
    return query_idx, block_idx, scores


def _merge(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    scores,
    ids: np.ndarray,
) -> None:
    """Merge candidates into their queries' top-k lists in place."""
    k = best_ids.shape[1]
    changed = np.unique(query_idx)
    query_idx = np.append(query_idx, np.repeat(changed, k))
    scores = np.append(scores, best_scores[changed])
    ids = np.append(ids, best_ids[changed])
    order = np.lexsort((ids, ~scores, query_idx))
    top_idx = order[run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
    best_scores[changed], best_ids[changed] = scores[top_idx], ids[top_idx]
