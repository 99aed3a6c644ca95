"""Pack documents into training sequences of several lengths and group the sequences into steps."""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from flatlens.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from flatlens.llm.frames import group_round_robin
from flatlens.llm.lots import assign_partition_hashes
from flatlens.llm.token_ids import ID_BYTES, with_token_ids
from flatlens.operators.joins import broadcast_if_small
from flatlens.operators.ranking import add_sorted_position

TIERS = (256, 512, 1024, 2048)
POOL_BYTES = 4 * 2**20
STEP_TOKENS, DEVICES = 32_768, 8

# A contiguous span of token ids: (length, source chunk index, start offset in the chunk).
Piece = tuple[int, int, int]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    devices: int = DEVICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and assign every token to exactly one piece of a packed sequence.

    Documents are split into chunks of the longest tier's length, and each chunk is assigned to the
    shortest tier it fits. Tiers are packed with best-fit decreasing, and free space is filled from
    shorter tiers. Packing runs in hash-partitioned pools of a few megabytes, each leaving at most
    one partial sequence. The result does not depend on the input partitioning.

    Each output row is a piece with its document id, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian 32-bit), plus its
    sequence's ``tier``, ``step_id`` and ``device``. A step holds ``step_tokens`` tokens of one
    tier, or fewer at the end of a pool; ``regroup_partial_steps`` merges those partial steps.
    Sequences in a step have similar attention costs and are assigned to devices in snake order,
    so device loads differ by at most one sequence's cost.

    Null or empty texts produce only ``eos_id``. Null ids and duplicate rows are packed normally.
    Length ties are broken by id. Other columns are ignored, and empty input gives an empty result.
    A very long text is tokenized in a single task, and its chunks are distributed across pools.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1] or devices < 1:
        raise ValueError(
            "Tiers and devices must be positive, and a step must hold any tier"
        )
    input_df = docs.select(col(id_col).alias("doc"), col(text_col).alias("text"))
    max_length, (texts, n_pools) = tiers[-1], assign_partition_hashes(
        input_df, POOL_BYTES
    )
    doc_tokens = (octet_length("ids") / ID_BYTES).cast("long")
    chunks = (
        with_token_ids(texts, tokenizer_path, eos_id)
        .withColumn("start", explode(sequence(lit(0), doc_tokens - 1, lit(max_length))))
        .select(
            "doc",
            "start",
            pmod(xxhash64("lot", "start"), lit(n_pools)).cast("int").alias("pool"),
            doc_tokens.alias("doc_tokens"),
            substring("ids", col("start") * ID_BYTES + 1, max_length * ID_BYTES).alias(
                "ids"
            ),
        )
    )
    schema = (
        f"doc {texts.schema['doc'].dataType.simpleString()}, start bigint, length bigint,"
        " doc_tokens bigint, sequence_id bigint, offset bigint, tier bigint, step_id bigint,"
        " device bigint, ids binary"
    )
    pieces = group_round_robin(chunks, "pool").applyInArrow(
        lambda table: _pack_pool(table, tiers, step_tokens, devices), schema
    )
    return pieces.withColumnRenamed("doc", id_col)


def regroup_partial_steps(
    pieces: DataFrame, step_tokens: int = STEP_TOKENS, devices: int = DEVICES
) -> DataFrame:
    """Merge partial steps across pools, leaving at most one partial step per tier.

    Their sequences are sorted by attention cost across all pools and assigned, as in
    ``pack_documents``, to new steps with negative ids. Only ``step_id`` and ``device`` change, and
    empty input stays empty. ``pieces`` is read twice, so materialize it first, and pass the same
    settings that were used for packing.
    """
    sequences = pieces.groupBy("sequence_id", "tier", "step_id").agg(
        struct(-F.sum(col("length") * col("length")), "sequence_id").alias(
            "dearest_first"
        )
    )
    step_capacity = expr(f"{step_tokens} DIV tier")
    with_step_size = sequences.withColumn(
        "held", count("*").over(Window.partitionBy("step_id"))
    )
    partial_steps = with_step_size.filter(col("held") < step_capacity)
    step = floor(col("at") / step_capacity)
    slot = col("at") % step_capacity % (2 * devices)
    assignments = broadcast_if_small(
        add_sorted_position(partial_steps, "tier", "dearest_first", "at").select(
            col("sequence_id").alias("moved"),
            (-(step * step_tokens + col("tier"))).alias("new_step"),
            least(slot, 2 * devices - 1 - slot).alias("new_device"),
        )
    )
    updates = {"step_id": assignments["new_step"], "device": assignments["new_device"]}
    columns = (
        coalesce(updates[x], pieces[x]) if x in updates else pieces[x]
        for x in pieces.columns
    )
    joined = pieces.join(
        assignments, pieces["sequence_id"] == assignments["moved"], "left"
    )
    return joined.select(*columns).toDF(*pieces.columns)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the piece ``lengths`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id", "tier", "step_id", "device")
        .agg(sorted_pieces.alias("parts"))
        .withColumns({"lengths": col("parts.length"), "ids": token_ids})
        .drop("parts")
    )


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield (tier, pieces) for each sequence. Only the last sequence can be partially filled.

    Free space is filled with the longest pending piece that fits. If none fits, the shortest is
    split to limit fragmentation. If none is pending, the emptiest sequence's pieces are requeued.
    """
    pending = sorted((length, chunk, 0) for chunk, length in enumerate(lengths))
    while pending:
        tier_idx = bisect_left(tiers, pending[-1][0])
        tier_start = bisect_left(pending, (tiers[tier_idx - 1] + 1,)) if tier_idx else 0
        sequences = deque(_pack_best_fit(pending[tier_start:], tiers[tier_idx]))
        del pending[tier_start:]
        while sequences:
            free, pieces = sequences.popleft()
            while free and (pending or sequences):
                pending = pending or sorted(sequences.pop()[1])
                length, chunk, start = pending.pop(
                    max(bisect_left(pending, (free + 1,)) - 1, 0)
                )
                if length > free:
                    insort(pending, (length - free, chunk, start + free))
                pieces.append((min(length, free), chunk, start))
                free -= min(length, free)
            yield tiers[tier_idx], pieces


def _pack_best_fit(pieces: list[Piece], size: int) -> list[tuple[int, list[Piece]]]:
    """Pack sorted pieces by best-fit decreasing into (free space, pieces) bins, fullest first."""
    sequences = []
    for piece in reversed(pieces):
        best_idx = bisect_left(sequences, (piece[0],))
        free, packed = (
            sequences.pop(best_idx) if best_idx < len(sequences) else (size, [])
        )
        packed.append(piece)
        insort(sequences, (free - piece[0], packed))
    return sequences


def _plan_steps(
    tier: np.ndarray, cost: np.ndarray, step_tokens: int, devices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group sequences of similar cost into steps and assign them to devices in snake order."""
    order = np.lexsort((-cost, tier))
    offsets = run_offsets(tier[order])
    step_pos = concat_ranges(np.zeros(len(offsets) - 1, int), np.diff(offsets)) % (
        step_tokens // tier[order]
    )
    round_idx, slot = np.divmod(step_pos, devices)
    step, device = np.empty((2, len(order)), np.int64)
    step[order] = np.cumsum(step_pos == 0) - 1
    device[order] = np.where(round_idx % 2, devices - 1 - slot, slot)
    return step, device


def _pack_pool(
    table: pa.Table, tiers: list[int], step_tokens: int, devices: int
) -> pa.Table:
    table = table.sort_by(
        [(name, "ascending") for name in ("doc", "start", "doc_tokens", "ids")]
    )
    data, chunk_offsets = flatten_bytes(table["ids"])
    plan = list(plan_sequences((np.diff(chunk_offsets) // ID_BYTES).tolist(), tiers))
    tier = np.array([size for size, _ in plan])
    seq_offsets = lengths_to_offsets([len(pieces) for _, pieces in plan])
    length, chunk, start = np.array([piece for _, pieces in plan for piece in pieces]).T
    seq_idx = np.repeat(np.arange(len(plan)), np.diff(seq_offsets))
    step, device = _plan_steps(
        tier, segment_sums(length**2, seq_offsets), step_tokens, devices
    )
    token_offsets = lengths_to_offsets(length)
    byte_starts = chunk_offsets[chunk] + start * ID_BYTES
    content = data.tobytes()
    base_id = table["pool"][0].as_py() << 32
    return pa.table(
        {
            "doc": table["doc"].take(chunk),
            "start": table["start"].to_numpy()[chunk] + start,
            "length": length,
            "doc_tokens": table["doc_tokens"].take(chunk),
            "sequence_id": base_id + seq_idx,
            "offset": token_offsets[:-1] - token_offsets[seq_offsets[seq_idx]],
            "tier": tier[seq_idx],
            "step_id": base_id + step[seq_idx],
            "device": device[seq_idx],
            "ids": [
                content[a:b]
                for a, b in zip(
                    byte_starts.tolist(), (byte_starts + length * ID_BYTES).tolist()
                )
            ],
        }
    )
