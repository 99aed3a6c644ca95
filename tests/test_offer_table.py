"""Test which data incremental loads into stored tables change and which they leave untouched."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flatlens.plans import offers, offers_sql
from flatlens.sources import offer_table
from flatlens.sources.output import Output
from tests import builders as b
from tests.comparing import (
    assert_matches_sql,
    get_file_mtimes,
    recorded_plans,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that runs a job on 50 fixed listings and a batch with the given URLs."""
    input_dir = Path(
        b.write_tables(tmp_path / "input", listings=list(map(b.listing, range(50))))
    )

    def run_job(job, first_seq: int, *urls: str | None):
        rows = [
            b.scraped(seq, url=url, price=seq, scraped_at=b.at(1, first_seq // 100))
            for seq, url in enumerate(urls, first_seq)
        ]
        return job(spark, b.write_tables(input_dir, topup_listings=rows), out)

    return run_job


def get_plan_ancestors(pattern: str, plan: str) -> list[list[str]]:
    """Return the ancestor node names of each plan line matching ``pattern``, parent first."""
    node_path, ancestors = [], []
    for line in plan.splitlines():
        node = re.match(r"[ :+-]*(?:\*\(\d+\) )?(\w+)", line)
        depth = len(re.match(r"[ :+-]*", line)[0]) // 3
        node_path[depth:] = [node[1]] if node else []
        if re.search(pattern, line):
            ancestors.append(node_path[-2::-1])
    return ancestors


@pytest.mark.parametrize("shuffle_partitions", ["8", "37"])
def test_second_topup_does_not_shuffle_or_rewrite_existing_rows(
    spark, out, deliver, settings, shuffle_partitions
):
    deliver(offers.topup_merge, 100, "u1", "a", "a", "")
    settings({"spark.sql.shuffle.partitions": shuffle_partitions})
    mtimes_before = get_file_mtimes(Output(spark, out)[offers.MERGED].current().path)
    with recorded_plans(spark) as plans:
        merged_df = deliver(
            offers.topup_merge, 200, "a", "u2", "b", "b", None, None, ""
        )
    inserted = collect_sorted_tuples(merged_df.filter("origin = 'new'"), "url", "price")
    assert inserted == [(None, 204), ("", 103), ("a", 101), ("b", 202)]
    counts = Output(spark, out).read_report("merged_listings_counts")
    assert counts == {"existing": 52, "new": 7, "kept": 54, "removed": 5}

    (plan,) = plans
    (ancestors,) = get_plan_ancestors(
        "FileScan.*Bucketed: true.*struct<url:string,url_hash:int>", plan
    )
    assert "SortMergeJoin" in ancestors and not any(
        "Exchange" in node for node in ancestors
    ), plan
    parquet_mtimes = {
        path: mtime
        for path, mtime in mtimes_before.items()
        if path.suffix == ".parquet"
    }
    assert parquet_mtimes.items() <= get_file_mtimes(out).items()
    assert collect_sorted_tuples(
        deliver(offers.topup_merge, 300, None, "b", "u3")
    ) == collect_sorted_tuples(merged_df)
    assert spark.catalog.listTables() == []


def test_topup_ignores_uncommitted_files_from_killed_run(spark, out, deliver):
    deliver(offers.topup_merge, 100, "a")
    table_dir = Path(Output(spark, out)[offers.MERGED].current().path)
    task_dir = table_dir / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    task_dir.mkdir(parents=True)
    shutil.copy(
        next(table_dir.glob("*.parquet")),
        task_dir / "part-00000-left_00000.c000.parquet",
    )
    assert deliver(offers.topup_merge, 200, "b").count() == 52


@pytest.mark.parametrize("limit", ["MAX_FILES_PER_BUCKET", "BUCKET_BYTES"])
def test_table_over_bucket_limit_is_rewritten_and_accepts_new_batches(
    spark, out, deliver, monkeypatch, limit
):
    deliver(offers.topup_merge, 100, "a")
    with monkeypatch.context() as patch:
        patch.setattr(offer_table, limit, 1 if limit == "MAX_FILES_PER_BUCKET" else 700)
        deliver(offers.topup_merge, 200, *"abcdefgh")
    assert len(list(Output(spark, out)[offers.MERGED].newest_first())) == 2
    assert (
        deliver(offers.topup_merge, 300, *"ahi", *map("u{}".format, range(50))).count()
        == 59
    )


def test_upsert_copies_unchanged_offers_without_shuffle(spark, deliver):
    deliver(offers.upsert_latest_listings, 200, "u1", "a", None)
    with recorded_plans(spark) as plans:
        latest_df = deliver(offers.upsert_latest_listings, 100, "u1", "u2")
    assert collect_sorted_tuples(
        latest_df.filter("outcome <> 'kept'"), "url", "price", "outcome"
    ) == [
        (None, 202, "inserted"),
        ("a", 201, "inserted"),
        ("u1", 200, "updated"),
        ("u2", 101, "updated"),
    ]
    assert latest_df.count() == 52
    ancestors = get_plan_ancestors("FileScan.*Bucketed: true", plans[0])[0]
    assert "SortMergeJoin" in ancestors and not any(
        "Exchange" in node for node in ancestors
    )


def test_price_history_recomputes_only_offers_in_batch(spark, tmp_path, deliver):
    deliver(offers.offer_price_history, 200, "a", "b")
    with recorded_plans(spark) as plans:
        history_df = deliver(offers.offer_price_history, 100, "b", "c", None)
    observations = [(200, "a"), (201, "b"), (100, "b"), (101, "c")]
    rows = [
        b.scraped(n, url=url, price=n, scraped_at=b.at(1, n // 100))
        for n, url in observations
    ]
    full_load_dir = b.write_tables(tmp_path / "at_once", topup_listings=rows)
    assert_matches_sql(history_df, offers_sql.OFFER_PRICE_HISTORY, full_load_dir)
    (ancestors,) = get_plan_ancestors(f"FileScan.*/{offers.HISTORY}/", plans[-1])
    assert not any("Exchange" in node for node in ancestors)


def test_lookup_prunes_buckets_and_does_not_shuffle_stored_rows(
    spark, tmp_path, out, deliver
):
    deliver(offers.topup_merge, 100, "a", None)
    deliver(offers.topup_merge, 200, "b")
    files = list(
        Path(Output(spark, out)[offers.MERGED].current().path).glob("*.parquet")
    )
    buckets = {file: file.name.rpartition("_")[2] for file in files}
    matching_files = [
        x for x in files if {"u7", "b"} & set(pq.read_table(x)["url"].to_pylist())
    ]
    pruned_files = [
        file for file in files if buckets[file] not in map(buckets.get, matching_files)
    ]
    assert pruned_files
    # Corrupt the files that should be pruned, so the lookup fails if it reads them.
    for file in pruned_files:
        file.write_bytes(b"\0" * file.stat().st_size)

    lookups = [
        {"lookup_id": n, "url": url}
        for n, url in [(1, "u7"), (2, "b"), (2, "b"), (3, "b")]
    ]
    input_dir = b.write_tables(tmp_path / "questions", price_lookups=lookups)
    with recorded_plans(spark) as plans:
        actual = collect_sorted_tuples(
            offers.look_up_offers(spark, input_dir, out), "lookup_id", "origin", "price"
        )
    assert actual == [(1, "existing", 500_000), (2, "new", 200), (3, "new", 200)]
    (ancestors,) = get_plan_ancestors("FileScan.*Bucketed: true", "".join(plans))
    assert "SortMergeJoin" in ancestors and not any(
        "Exchange" in node for node in ancestors
    )


def test_preview_reports_changed_fields_without_merging(spark, tmp_path, out):
    existing_rows = [
        b.listing(1),
        b.listing(2, floor=None),
        b.listing(3, area_m2=float("nan")),
    ]
    batch = [
        b.scraped(9, url="u1", price=1),
        b.scraped(-(2**63), url="u1", scraped_at=b.at(2)),
        b.scraped(10, url="u2"),
        b.scraped(11, url="u2", city="Birch", price=2, rooms=None),
        b.scraped(12, url="u3", area_m2=None),
        b.scraped(13, url="U3"),
        b.scraped(14, url=None),
    ]
    input_dir = b.write_tables(
        tmp_path / "input", listings=existing_rows, topup_listings=batch * 2
    )
    preview_df = offers.preview_topup(spark, input_dir, out).drop("last_seen")
    assert collect_sorted_tuples(preview_df) == [
        ("U3", "new", "", "", ""),
        ("u1", "unchanged", "", "", ""),
        ("u2", "changed", "city,price", "floor", "rooms"),
        ("u3", "unchanged", "", "", ""),
    ]
    output = Output(spark, out)
    assert output.read_report("topup_preview_counts") == {
        "new": 1,
        "changed": 1,
        "unchanged": 2,
    }
    assert output.read(offers.MERGED).count() == 3
    assert_matches_sql(
        offers.topup_merge(spark, input_dir, out), offers_sql.TOPUP_MERGE, input_dir
    )
    assert (
        offers.preview_topup(spark, input_dir, out).filter("status = 'new'").isEmpty()
    )
