from collections import Counter, defaultdict
from itertools import accumulate, batched, cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatlens.llm import packing, token_ids
from flatlens.llm.queries import PACKING_TOKENIZER
from flatlens.llm.word_cache import resolve_tokenizer_path
from flatlens.operators import staging
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_prose,
    read_stored_texts,
    texts_table,
)


def encode_with_library(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def group_pieces(pieces: list, group_col: str, order_col: str) -> dict[int, list]:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_col]):
        groups[piece[group_col]].append(piece)
    return groups


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_library_full_text_encoding(spark, name):
    fragments = [
        *"asTK'.,!?-<|>1 \n\x1c\x85\u0301\u0338ΣİÉ",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = np.random.default_rng(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(fragments, 40)) for _ in range(300)),
    ]
    docs = token_ids.with_token_ids(
        texts_table(spark, list(enumerate(texts))), resolve_tokenizer_path(name), 1
    )
    assert [
        unpack_ids(ids) for _, ids in collect_sorted_tuples(docs, "doc_id", "ids")
    ] == encode_with_library(name, texts)


def test_packs_every_token_exactly_once_into_full_sequences(spark, small, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 300_000)
    rows = [
        *read_stored_texts(small),
        *enumerate([*EDGE_CASE_TEXTS, random_prose(1, 9000), "a " * 2047], 1000),
    ]
    docs = texts_table(spark, rows, "ids", "start", "pool", "offset")
    packed = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 1, step_tokens=8192, devices=4
    )
    pieces = packed.collect()

    expected = encode_with_library(PACKING_TOKENIZER, [text for _, text in rows])
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for (doc_id, _), ids in zip(rows, expected):
        group = pieces_by_doc[doc_id]
        assert [x for piece in group for x in unpack_ids(piece.ids)] == ids
        ends = list(accumulate(piece.length for piece in group))
        assert [0, *ends] == [*(piece.start for piece in group), len(ids)]
        assert {piece.doc_tokens for piece in group} == {len(ids)}

    sequences = group_pieces(pieces, "sequence_id", "offset")
    partials_per_pool = Counter()
    for sequence_id, group in sequences.items():
        ends = list(accumulate(piece.length for piece in group))
        assert [piece.offset for piece in group] == [0, *ends[:-1]] and ends[
            -1
        ] <= group[0].tier
        partials_per_pool[sequence_id >> 32] += ends[-1] < group[0].tier
    assert len(partials_per_pool) == 2 and max(partials_per_pool.values()) <= 1
    assert len({piece.tier for piece in pieces}) >= 3

    for group in group_pieces(pieces, "step_id", "offset").values():
        assert (
            len({piece.tier for piece in group}) == 1
            and sum(x.length for x in group) <= 8192
        )
        sequences_per_device = Counter(
            piece.device for piece in group if piece.offset == 0
        )
        assert (
            max(sequences_per_device.values())
            - min(sequences_per_device[device] for device in range(4))
            <= 1
        )

    repacked = packing.pack_documents(
        docs.repartition(3), resolve_tokenizer_path(PACKING_TOKENIZER), 1
    )
    assert collect_sorted_tuples(
        packing.assemble_sequences(repacked), "sequence_id", "ids"
    ) == [
        (key, b"".join(piece.ids for piece in sequences[key]))
        for key in sorted(sequences)
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_only_last_planned_sequence_can_be_partial(lengths):
    plan = list(packing.plan_sequences(lengths, [8, 16, 32]))
    gaps = [tier - sum(length for length, _, _ in pieces) for tier, pieces in plan]
    assert not any(gaps[:-1]) and min(gaps, default=0) >= 0
    tokens = [
        (chunk, start + i)
        for _, pieces in plan
        for n, chunk, start in pieces
        for i in range(n)
    ]
    assert sorted(tokens) == [
        (chunk, i) for chunk, n in enumerate(lengths) for i in range(n)
    ]


def brute_force_packing_plan(lengths: list[int], tiers: list[int]) -> list[tuple]:
    """Build a reference packing plan by scanning all candidates for each placement."""

    def sum_lengths(pieces: list[tuple]) -> int:
        return sum(length for length, _, _ in pieces)

    pending, plan = [(length, chunk, 0) for chunk, length in enumerate(lengths)], []
    while pending:
        tier_by_piece = {
            piece: min(tier for tier in tiers if tier >= piece[0]) for piece in pending
        }
        tier, sequences = max(tier_by_piece.values()), []
        for piece in sorted(
            (x for x in tier_by_piece if tier_by_piece[x] == tier), reverse=True
        ):
            pending.remove(piece)
            if candidates := [
                seq for seq in sequences if sum_lengths(seq) + piece[0] <= tier
            ]:
                min(candidates, key=lambda seq: (-sum_lengths(seq), seq)).append(piece)
            else:
                sequences.append([piece])
        sequences.sort(key=lambda seq: (-sum_lengths(seq), seq))
        while sequences:
            seq = sequences.pop(0)
            while (gap := tier - sum_lengths(seq)) and (pending or sequences):
                pending = pending or sequences.pop()
                piece = max((x for x in pending if x[0] <= gap), default=min(pending))
                pending.remove(piece)
                seq.append((min(piece[0], gap), *piece[1:]))
                if piece[0] > gap:
                    pending.append((piece[0] - gap, piece[1], piece[2] + gap))
            plan.append((tier, seq))
    return plan


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_plan_matches_brute_force(lengths):
    assert list(
        packing.plan_sequences(lengths, [8, 16, 32])
    ) == brute_force_packing_plan(lengths, [8, 16, 32])


def test_long_text_is_not_truncated_and_device_costs_are_balanced(spark, small):
    long_text = random_prose(1, 500) * 900
    docs = texts_table(spark, [(-1, long_text), *read_stored_texts(small)])
    packed = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 1, devices=4
    )
    pieces = packed.collect()
    long_text_ids = [
        x
        for piece in group_pieces(pieces, "doc_id", "start")[-1]
        for x in unpack_ids(piece.ids)
    ]
    assert [long_text_ids] == encode_with_library(PACKING_TOKENIZER, [long_text])
    for step in group_pieces(pieces, "step_id", "offset").values():
        device_costs = Counter(dict.fromkeys(range(4), 0))
        sequence_costs = Counter()
        for piece in step:
            device_costs[piece.device] += piece.length**2
            sequence_costs[piece.sequence_id] += piece.length**2
        min_cost = min(sequence_costs.values()) if len(sequence_costs) % 4 == 0 else 0
        imbalance = max(device_costs.values()) - min(device_costs.values())
        assert imbalance <= max(sequence_costs.values()) - min_cost


def test_regroups_partial_steps_across_pools(spark, small, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 40_000)
    docs = texts_table(spark, read_stored_texts(small))
    packed = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 1, step_tokens=8192, devices=2
    )
    packed = staging.checkpointed(packed.withColumn("moved", packed["start"]))
    original_pieces = packed.collect()
    expected, pending_by_tier = {}, defaultdict(list)
    for step in group_pieces(original_pieces, "step_id", "offset").values():
        sequences = group_pieces(step, "sequence_id", "offset")
        for sequence_id, pieces in sequences.items():
            expected[sequence_id] = pieces[0].step_id, pieces[0].device
            if len(sequences) * pieces[0].tier < 8192:
                pending_by_tier[pieces[0].tier].append(
                    (-sum(x.length**2 for x in pieces), sequence_id)
                )
    assert any(len(pending) * tier > 8192 for tier, pending in pending_by_tier.items())
    for tier, pending in pending_by_tier.items():
        for step_index, step in enumerate(batched(sorted(pending), 8192 // tier)):
            for (_, sequence_id), device in zip(step, cycle([0, 1, 1, 0])):
                expected[sequence_id] = -(step_index * 8192 + tier), device

    for broadcast_limit in (staging.BROADCAST_LIMIT_BYTES, 0):
        monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", broadcast_limit)
        regrouped = packing.regroup_partial_steps(packed, step_tokens=8192, devices=2)
        assert {
            x.sequence_id: (x.step_id, x.device) for x in regrouped.collect()
        } == expected
    assert collect_sorted_tuples(
        regrouped.drop("step_id", "device")
    ) == collect_sorted_tuples(packed.drop("step_id", "device"))
    assert packing.regroup_partial_steps(packed.limit(0)).collect() == []


def test_fills_gaps_with_whole_documents_before_splitting():
    assert list(packing.plan_sequences([25, 6, 8, 3], [8, 32])) == [
        (32, [(25, 0, 0), (6, 1, 0), (1, 3, 0)]),
        (8, [(8, 2, 0)]),
        (8, [(2, 3, 1)]),
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed = packing.pack_documents(
        texts_table(spark, [(None, "a b"), (1, "c"), (1, "c")]), path, 1
    )
    assert collect_sorted_tuples(packed, "doc_id", "start", "length") == [
        (None, 0, 3),
        (1, 0, 2),
        (1, 0, 2),
    ]
    assert packing.pack_documents(texts_table(spark, []), path, 1).collect() == []
