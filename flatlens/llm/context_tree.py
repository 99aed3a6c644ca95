"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over a table of byte n-grams.

A byte is coded as eight binary decisions. Each decision has a tree whose nodes at depth d are the
d preceding bytes. A node averages its own Krichevsky-Trofimov (KT) estimate with the product of
its children's weighted probabilities. The result depends only on counts, not on symbol order, so
the trees can be built bottom-up from n-gram counts, one subtree at a time.

An n-gram is packed into an integer whose most significant byte is the predicted one, followed by
the context bytes from most to least recent.
"""

from dataclasses import dataclass
from math import lgamma, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from flatlens.llm.arrays import distinct, run_offsets
from flatlens.llm.frames import group_round_robin
from flatlens.operators.staging import StagedTable, get_parallelism

SUBTREE_DEPTH = 2
GRAMS_PER_TASK = 200_000


@dataclass
class _Nodes:
    """The nodes for one bit position at one depth. ``member`` indexes any n-gram under the node."""

    member: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


def gram_code_lengths(counts: StagedTable, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of each n-gram's predicted byte, given its context.

    ``counts`` has the columns ``key``, ``uses`` and ``trained``. Subtrees below the two most recent
    context bytes are weighted in separate tasks. There are at most 256 * 255 nodes above them,
    regardless of corpus size, and these are broadcast for a second pass.
    """
    spark = counts.rows.sparkSession
    n_buckets = max(counts.count // GRAMS_PER_TASK + 1, get_parallelism(spark))
    subtree_key = shiftright("key", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(0xFFFF)
    bucket = pmod(xxhash64(subtree_key), lit(n_buckets)).cast("int")
    grouped_ngrams = group_round_robin(
        counts.rows.withColumn("bucket", bucket), "bucket"
    )

    def summarize_subtrees(ngrams: pa.Table) -> pa.Table:
        keys = ngrams["key"].to_numpy()
        _, roots = _compute_subtree_weights(keys, ngrams["trained"].to_numpy(), depth)
        return pa.table(
            {
                "parent": np.concatenate(
                    [
                        _top_node(keys[nodes.member], bit, depth)
                        for bit, nodes in enumerate(roots)
                    ]
                ),
                "zeros": np.concatenate([nodes.zeros for nodes in roots]),
                "ones": np.concatenate([nodes.ones for nodes in roots]),
                "log_weighted": np.concatenate([nodes.log_weighted for nodes in roots]),
            }
        )

    roots_df = grouped_ngrams.applyInArrow(
        summarize_subtrees,
        "parent bigint, zeros bigint, ones bigint, log_weighted double",
    )
    sums = roots_df.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    top_stats = np.zeros((3, 256 * 256))
    top_stats[:, sums["parent"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    broadcast_weights = spark.sparkContext.broadcast(
        _compute_top_weights(*top_stats.reshape(3, 256, 256))
    )

    def compute_code_lengths(ngrams: pa.Table) -> pa.Table:
        keys, bits = ngrams["key"].to_numpy(), 0.0
        probs, _ = _compute_subtree_weights(keys, ngrams["trained"].to_numpy(), depth)
        for bit, prob in enumerate(probs):
            node = _top_node(keys, bit, depth)
            value = _bit_value(keys, bit, depth)
            for zeros, ones, kt_weight in broadcast_weights.value:
                node = node % len(kt_weight)
                prob = _mix_bit_probability(
                    prob, value, zeros[node], ones[node], kt_weight[node]
                )
            bits -= np.log2(prob)
        return pa.table({"key": keys, "uses": ngrams["uses"], "bits": bits})

    return grouped_ngrams.applyInArrow(
        compute_code_lengths, "key bigint, uses bigint, bits double"
    )


def _compute_subtree_weights(
    keys: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[list[np.ndarray], list[_Nodes]]:
    """Return, per bit position, each n-gram's subtree-only probability and the subtree roots."""
    symbols = keys >> 8 * depth
    contexts = keys & 256**depth - 1
    probs, nodes_by_bit = [0.5] * 8, [None] * 8
    for level in range(depth, SUBTREE_DEPTH - 1, -1):
        paths = contexts >> 8 * (depth - level) << 8 | symbols
        order = np.argsort(paths)
        paths, sorted_counts = paths[order], counts[order]
        for bit, children in enumerate(nodes_by_bit):
            offsets = run_offsets(paths >> 8 - bit)
            node = np.empty_like(order)
            node[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            ones = np.add.reduceat(sorted_counts * (paths >> 7 - bit & 1), offsets[:-1])
            zeros = np.add.reduceat(sorted_counts, offsets[:-1]) - ones
            if children is None:
                log_weighted = _kt_log_probability(zeros, ones)
                kt_weight = np.ones(len(ones))
            else:
                log_split = np.bincount(node[children.member], children.log_weighted)
                log_weighted, kt_weight = _compute_node_weights(zeros, ones, log_split)
            value = _bit_value(keys, bit, depth)
            probs[bit] = _mix_bit_probability(
                probs[bit], value, zeros[node], ones[node], kt_weight[node]
            )
            nodes_by_bit[bit] = _Nodes(order[offsets[:-1]], zeros, ones, log_weighted)
    return probs, nodes_by_bit


def _compute_top_weights(
    zeros: np.ndarray, ones: np.ndarray, log_split: np.ndarray
) -> list[np.ndarray]:
    """Return counts and KT weights at depths 1 and 0, from sums by previous byte and decision."""
    log_weighted, kt_weight = _compute_node_weights(
        zeros.ravel(), ones.ravel(), log_split.ravel()
    )
    totals = zeros.sum(0), ones.sum(0)
    _, root_kt_weight = _compute_node_weights(
        *totals, log_weighted.reshape(256, 256).sum(0)
    )
    return [
        np.array([zeros.ravel(), ones.ravel(), kt_weight]),
        np.array([*totals, root_kt_weight]),
    ]


def _compute_node_weights(
    zeros: np.ndarray, ones: np.ndarray, log_split: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's weighted log probability and the posterior weight of its KT estimate."""
    log_kt = _kt_log_probability(zeros, ones)
    log_sum = np.logaddexp(log_kt, log_split)
    return log_sum - log(2), np.exp(log_kt - log_sum)


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of any sequence with these counts."""
    gamma_args = np.concatenate([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    unique_args, inverse = distinct(pa.array(gamma_args))
    log_gammas = np.array([lgamma(x) for x in unique_args.to_numpy().tolist()])[
        inverse
    ].reshape(3, -1)
    return log_gammas[0] + log_gammas[1] - log_gammas[2] - log(pi)


def _mix_bit_probability(
    child_prob,
    value: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    kt_weight: np.ndarray,
):
    """Mix a node's KT estimate of a bit with the probability from its child on the context path."""
    kt_prob = (np.where(value, ones, zeros) + 0.5) / (zeros + ones + 1)
    return kt_weight * kt_prob + (1 - kt_weight) * child_prob


def _bit_value(keys: np.ndarray, bit: int, depth: int) -> np.ndarray:
    return keys >> 8 * depth + 7 - bit & 1


def _top_node(keys: np.ndarray, bit: int, depth: int) -> np.ndarray:
    """Return the depth-1 node index: the previous byte, a sentinel 1 and the bits coded so far."""
    return (keys >> 8 * (depth - 1) & 255) << 8 | (keys >> 8 * depth | 256) >> 8 - bit
