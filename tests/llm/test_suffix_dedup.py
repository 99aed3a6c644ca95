import random
import re

import numpy as np
import pytest

from flatlens.llm import suffix_dedup, suffix_sort
from flatlens.llm.arrays import sliding_8byte_windows
from tests.comparing import physical_plan, measure_shuffle_rows, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_prose,
    read_stored_texts,
    texts_table,
)


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    results = []
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    x
                    for x, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sorted(results, key=repr)


def removed(spark, rows: list[tuple], width: int) -> list[tuple]:
    deduped_rows = suffix_dedup.remove_duplicate_substrings(
        texts_table(spark, rows), width
    ).collect()
    return sorted(
        ((a, b, [tuple(span) for span in c], bytes(d)) for a, b, c, d in deduped_rows),
        key=repr,
    )


def test_dedup_matches_brute_force_on_stored_and_edge_case_documents(spark, small):
    passage = random_prose(0, 60)
    overlapping_texts = [
        *(
            f"{random_prose(seed, 20)}|{passage}|{random_prose(-seed, 20)}"
            for seed in range(1, 40)
        ),
        f"<{passage[:49]}>",
        f"<{passage[:50]}>",
        passage[:30],
        passage[30:60],
    ]
    rows = [
        *read_stored_texts(small),
        *enumerate([*overlapping_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 1000),
    ]
    rows += (
        [(-5, random_prose(77, 30))] * 2
        + [(None, random_prose(78, 30))] * 2
        + [(None, passage)]
    )
    assert removed(spark, rows, 50) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("parcel_bytes", [0, 1500], ids=["direct", "relayed"])
@pytest.mark.parametrize(
    ("width", "crowded_load"), [(1, 4096), (7, 2), (16, 4096), (50, 2)]
)
def test_small_blocks_and_skewed_signatures_do_not_affect_results(
    spark, monkeypatch, width, crowded_load, parcel_bytes
):
    monkeypatch.setattr(suffix_dedup, "PARCEL_BYTES", parcel_bytes)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(suffix_dedup, "CROWDED_LOAD", crowded_load)
    monkeypatch.setattr(suffix_sort, "SORT_WINDOWS", 200)
    monkeypatch.setattr(suffix_sort, "HASH_POSITIONS", 97)
    rng = random.Random(width)
    fragments = [
        "".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(12)
    ] + ["a" * 70]
    texts = ("".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(150))
    rows = [(rng.randrange(100), text) for text in texts]
    assert removed(spark, rows, width) == brute_force_dedup(rows, width)


def test_relays_bound_fan_in_and_shuffle_rows_for_passage_in_every_block(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 3000)
    rows = [
        (seed, f"{random_prose(0, 30)}|{random_prose(seed, 20)}")
        for seed in range(1, 900)
    ]
    original_init = suffix_dedup._WindowRuns.__init__

    def init_with_fan_in_check(self, batches, width) -> None:
        if len(batches) > 10:
            raise AssertionError(
                "A task heard from more than ten of the hundred blocks"
            )
        original_init(self, batches, width)

    monkeypatch.setattr(suffix_dedup._WindowRuns, "__init__", init_with_fan_in_check)
    assert removed(spark, rows, 50) == brute_force_dedup(rows, 50)
    shuffle_rows = measure_shuffle_rows(
        suffix_dedup.remove_duplicate_substrings(texts_table(spark, rows))
    )
    assert len(shuffle_rows) == 9 and max(shuffle_rows) <= 100 * 10


@pytest.mark.parametrize("depth", [1, 6, 13, 50])
def test_radix_sort_orders_suffixes_up_to_depth(depth):
    data = np.random.default_rng(depth).choice(np.uint8([0, 255]), 3000, p=[0.97, 0.03])
    starts = np.arange(len(data) - depth + 1)
    order, group_offsets = suffix_sort.sort_suffixes(
        sliding_8byte_windows(data, ">u8"), starts, depth
    )
    windows = [data[start : start + depth].tobytes() for start in order]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert [windows[i] for i in group_offsets[:-1]] == sorted(set(windows))


def test_whole_characters_keeps_valid_utf8_and_preserves_extra_columns(spark):
    docs_df = texts_table(
        spark,
        [(1, "ĩ-shared-é"), (2, "aé-shared-èz")],
        "part",
        "rank",
        "kept",
        "others",
    )
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        docs_df, 8, whole_characters=True
    )
    assert deduped_df.columns == [
        "doc_id",
        "part",
        "rank",
        "others",
        "n_bytes",
        "removed",
        "kept",
    ]
    assert collect_sorted_tuples(deduped_df, "doc_id", "rank", "kept") == [
        (1, "extra", "ĩ-shared-é".encode()),
        (2, "extra", b"az"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, [], 50) == []


def test_texts_are_shuffled_once(spark, small):
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        spark.read.parquet(f"{small}/documents.parquet")
    )
    deduped_df.collect()
    plan = physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert [
        plan.count(node) for node in ("FileScan", "ReusedExchange", "- Exchange")
    ] == [1, 2, 5]
