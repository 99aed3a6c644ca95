"""Test the persisted listing index: search results, partition pruning and refresh behavior."""

import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flatlens.operators import budgets, comparables, merging, nearest, staging, tiles
from flatlens.plans import offers, requests, requests_sql, serving, serving_sql
from flatlens.sources.output import Output
from flatlens.sources.prepared import PREPARED, StaleListingsError, PreparedListings
from tests import builders as b
from tests.awkward_tables import build_edge_case_tables
from tests.comparing import (
    assert_matches_sql,
    get_file_mtimes,
    physical_plan,
    recorded_plans,
    collect_sorted_tuples,
)
from tests.stopping import stopping_before
from tests.test_nearest import (
    BUDGET_FIT_SCHEMA,
    REQUEST_SCHEMA,
    make_requests,
    make_skewed_listings,
    compute_distances,
)


@pytest.fixture
def index(spark, tmp_path, out, monkeypatch, settings):
    """Index the skewed listings into eight ``shelf`` partitions of small tiles."""
    monkeypatch.setattr(tiles, "TILE_ROWS", 70)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_dir = b.write_tables(tmp_path / "input", listings=make_skewed_listings())
    return PreparedListings(Output(spark, out)).renewed(f"{input_dir}/listings.parquet")


@pytest.fixture
def tables(tmp_path) -> str:
    return b.write_tables(tmp_path / "input", **build_edge_case_tables())


def test_persisted_index_matches_brute_force_for_both_searches(spark, index):
    rows = make_skewed_listings()
    request_rows = make_requests()
    comparables_df = comparables.comparable_listings(
        spark.createDataFrame(request_rows, REQUEST_SCHEMA), index
    )
    assert collect_sorted_tuples(
        comparables_df, "request_id", "rank", "ingest_seq"
    ) == [
        (request[0], rank, seq)
        for request in request_rows
        for rank, seq in zip(range(1, 7), compute_distances(request, rows))
    ]

    def find_closest(budget: int, rooms: int, city: str, area: float) -> int | None:
        rows_with_url = (row for row in rows if row["city"] == city and row["url"])
        candidates = (
            x
            for x in rows_with_url
            if x["price"] <= budget and (x["rooms"] or 0) >= rooms
        )
        distances = (
            (abs(row["area_m2"] - area), row["ingest_seq"]) for row in candidates
        )
        return min(distances, default=[None])[-1]

    budget_fits = sorted(
        {
            (int(price), rooms, city, area)
            for _, city, area, rooms, price in request_rows
        }
    )
    affordable_df = budgets.closest_affordable_listing(
        spark.createDataFrame(budget_fits, BUDGET_FIT_SCHEMA), index
    )
    actual = collect_sorted_tuples(
        affordable_df, *affordable_df.columns[:4], "listing.ingest_seq"
    )
    assert actual == [(*fit, find_closest(*fit)) for fit in budget_fits]


def test_search_prunes_partitions_and_does_not_sort_listings(spark, index, out):
    request = (1, "Aster", 21.0, 1, 200_000.0)
    (aster_key,) = set(
        collect_sorted_tuples(index.tiles.filter("city = 'Aster'"), "city_key")
    )
    pruned_shelves = {
        shelf
        for (shelf,) in collect_sorted_tuples(
            index.listings.filter("rooms >= 3"), "shelf"
        )
    }
    pruned_shelves -= {
        shelf
        for (shelf,) in collect_sorted_tuples(
            index.listings.filter("rooms <= 1"), "shelf"
        )
    }
    assert len(pruned_shelves) >= 2
    # Corrupt the files that should be pruned, so the search fails if it reads them.
    for file in Path(out).rglob("*.parquet"):
        table, city_key, shelf = (part.rpartition("=")[2] for part in file.parts[-4:-1])
        if (int(city_key),) != aster_key or (
            table == "listings" and int(shelf) in pruned_shelves
        ):
            file.write_bytes(b"\0" * file.stat().st_size)

    with recorded_plans(spark) as plans:
        result_df = comparables.comparable_listings(
            spark.createDataFrame([request], REQUEST_SCHEMA), index
        )
        actual = [
            seq for _, seq in collect_sorted_tuples(result_df, "rank", "ingest_seq")
        ]
    assert actual == list(compute_distances(request, make_skewed_listings()))[:6]
    assert "rangepartitioning" not in "".join(plans)
    tile_scans = re.findall(r"FileScan parquet .*members#.*", "\n".join(plans))
    assert tile_scans and all(
        re.search(r"PartitionFilters: \[[^\]]*shelf", x) for x in tile_scans
    )


def test_readers_reject_stale_index_and_jobs_refresh_it_once(spark, tables, out):
    with pytest.raises(StaleListingsError):
        requests.comparable_listings(spark, tables, prepared_dir=out)
    serving.prepare_listings(spark, tables, out)
    mtimes_before = get_file_mtimes(out)
    new_session = spark.newSession()
    serving.prepare_listings(new_session, tables, out)
    for name in ("comparable_listings", "closest_affordable_listing"):
        result_df = getattr(requests, name)(new_session, tables, prepared_dir=out)
        assert_matches_sql(result_df, getattr(requests_sql, name.upper()), tables)
    assert get_file_mtimes(out) == mtimes_before

    b.write_tables(Path(tables), listings=build_edge_case_tables(seed=2)["listings"])
    with stopping_before(PREPARED):
        serving.prepare_listings(spark, tables, out)
    with pytest.raises(StaleListingsError, match="Run prepare_listings"):
        requests.budget_search(spark, tables, prepared_dir=out)
    answers_df = serving.answer_request_batch(spark, tables, out)
    assert_matches_sql(answers_df, serving_sql.ANSWER_REQUEST_BATCH, tables)
    assert len(list(Output(spark, out)[PREPARED].newest_first())) == 2


def test_topup_is_visible_from_third_batch_including_on_rerun(spark, tables, out):
    b.write_tables(
        Path(tables),
        listings=[b.listing(9), b.listing(10, url="u9")],
        topup_listings=[b.scraped(9, url="new"), b.scraped(1, url="newer")],
        valuation_requests=[b.request(n, requested_at=b.at(n)) for n in (6, 7)],
        budget_requests=[],
    )
    for _ in range(2):
        result_df = serving.serve_prepared_listings(spark, tables, out)
        assert collect_sorted_tuples(
            result_df, "batch_no", "rank", "origin", "ingest_seq"
        ) == [
            (2, 1, "existing", 9),
            (2, 2, "existing", 10),
            (3, 1, "existing", 9),
            (3, 2, "new", 1),
            (3, 3, "new", 9),
        ]
    assert len(list(Output(spark, out)[PREPARED].newest_first())) == 2
    assert Output(spark, out).read("answers_of_quarter_3").count() == 3


def test_refresh_detects_rows_appended_to_merged_table(spark, tmp_path, out):
    b.write_tables(tmp_path / "input", listings=[b.listing(0)])
    for count in (1, 2):
        input_dir = b.write_tables(
            tmp_path / "input", topup_listings=[b.scraped(count)]
        )
        offers.topup_merge(spark, input_dir, out)
        summary_df = serving.prepare_listings(
            spark, input_dir, out, f"{out}/{offers.MERGED}"
        )
        assert collect_sorted_tuples(summary_df) == [("Aster", 1 + count, 1 + count)]


def write_listing_file(source_dir: Path, mtime: int, rows: list[dict]) -> Path:
    """Write a listings Parquet file and set its modification time to ``mtime`` (epoch seconds)."""
    file = source_dir / f"{mtime}.parquet"
    pq.write_table(b.arrow_table("listings", rows), file)
    os.utime(file, (mtime, mtime))
    return file


def test_new_files_are_indexed_incrementally_and_searched_with_existing_rows(
    spark, tmp_path, out
):
    (source_dir := tmp_path / "listings").mkdir()
    rows = sorted(make_skewed_listings(), key=lambda row: row["ingest_seq"])
    request_rows = make_requests()
    prepared = PreparedListings(Output(spark, out))
    midpoint = len(rows) // 2
    for mtime, batch in enumerate([rows[:midpoint], [], rows[midpoint:]], 1):
        file = write_listing_file(source_dir, mtime, batch)
        prepared.renewed(str(source_dir))
        # Corrupt the indexed file but preserve its size and mtime, so it appears unchanged.
        file.write_bytes(b"\0" * file.stat().st_size)
        os.utime(file, (mtime, mtime))

    index = prepared.load(str(source_dir))
    result_df = comparables.comparable_listings(
        spark.createDataFrame(request_rows, REQUEST_SCHEMA), index
    )
    assert collect_sorted_tuples(result_df, "request_id", "rank", "ingest_seq") == [
        (request[0], rank, seq)
        for request in request_rows
        for rank, seq in zip(range(1, 7), compute_distances(request, rows))
    ]


def test_out_of_order_rows_modified_files_or_layer_limit_trigger_full_rebuild(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("flatlens.sources.prepared.MAX_LAYERS", 2)
    (source_dir := tmp_path / "listings").mkdir()
    output = Output(spark, out)

    def write_and_refresh(mtime: int, *ingest_seqs: int) -> list[int]:
        write_listing_file(source_dir, mtime, [b.listing(seq) for seq in ingest_seqs])
        PreparedListings(output).renewed(str(source_dir))
        latest_layer = pq.read_table((output[PREPARED].current() / "listings").path)
        return latest_layer.sort_by("arrival")["ingest_seq"].to_pylist()

    assert write_and_refresh(1, 10) == [10]
    assert write_and_refresh(2, 5, 20) == [5, 10, 20]
    assert write_and_refresh(2, 21) == [10, 21]
    assert write_and_refresh(3, 30) == [30]
    assert write_and_refresh(4, 40) == [10, 21, 30, 40]


@pytest.mark.parametrize(
    "counters", [[5, -3, 9], [2**63 - 1, 0, 1], [2**63 - 1, -(2**63), 7]]
)
def test_existing_rows_precede_new_rows_regardless_of_ingest_seq(spark, counters):
    rows = sorted((origin, seq) for origin in ("existing", "new") for seq in counters)
    merged_df = spark.createDataFrame(rows[::-1], "origin string, ingest_seq long")
    actual = collect_sorted_tuples(
        merging.with_arrival_order(merged_df), "arrival", "origin", "ingest_seq"
    )
    assert [row[1:] for row in actual] == rows and len(
        {row[0] for row in actual}
    ) == len(rows)


def test_listings_stay_distinct_when_batches_reuse_ingest_seq(spark, tables, out):
    request_tables = {"valuation_requests": [b.request(1)], "budget_requests": []}
    b.write_tables(Path(tables), listings=[b.listing(1)], **request_tables)
    for urls in (["c", "d"], ["b", "e"], ["a"]):
        first_seq = 3 if urls == ["a"] else 1
        batch = [b.scraped(seq, url=url) for seq, url in enumerate(urls, first_seq)]
        offers.topup_merge(
            spark, b.write_tables(Path(tables), topup_listings=batch), out
        )
        serving.prepare_listings(spark, tables, out, f"{out}/{offers.MERGED}")
    answers_df = serving.answer_request_batch(
        spark, tables, out, None, f"{out}/{offers.MERGED}"
    )
    assert collect_sorted_tuples(answers_df, "rank", "url") == list(
        enumerate(["u1", "b", "c", "d", "e", "a"], 1)
    )


def test_batch_scans_requests_and_prepared_listings_once(spark, tables, out):
    serving.prepare_listings(spark, tables, out)
    with recorded_plans(spark) as plans:
        answers_df = serving.answer_request_batch(spark, tables, out)
    scanned = re.findall(
        r"FileScan parquet .*?InMemoryFileIndex[^\]]*/([^/\]]+)\]", "".join(plans)
    )
    for table in ("listings", "valuation_requests.parquet", "budget_requests.parquet"):
        assert scanned.count(table) == 1, table
    assert_matches_sql(answers_df, serving_sql.ANSWER_REQUEST_BATCH, tables)


def test_prepare_listings_computes_stats_in_single_scan(
    spark, tables, out, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_first = dataframe_cls.first

    def first_spy(df):
        plans.append(physical_plan(df))
        return original_first(df)

    monkeypatch.setattr(dataframe_cls, "first", first_spy)
    serving.prepare_listings(spark, tables, out)
    assert "".join(plans).count("FileScan parquet") == 1


@pytest.mark.parametrize(
    ("existing", "new"),
    [
        ([], []),
        ([], [0, 4]),
        ([5, -3], [0, 9]),
        ([2, 2], [1]),
        ([None, 3], []),
        ([2**63 - 1], [0]),
    ],
)
def test_arrival_bounds_match_first_and_last_rows(spark, existing, new):
    rows = [("existing", seq) for seq in existing] + [("new", seq) for seq in new]
    merged_df = spark.createDataFrame(rows, "origin string, ingest_seq long")
    seq_stats = merging.compute_ingest_seq_stats(merged_df)
    arrival_df = merging.with_arrival_order(merged_df, seq_stats)
    assert len({row.arrival for row in arrival_df.collect()} - {None}) == len(rows)
    sorted_rows = [list(row) for row in collect_sorted_tuples(arrival_df)] or [None]
    assert merging.get_arrival_bounds(arrival_df, seq_stats) == [
        sorted_rows[0],
        sorted_rows[-1],
    ]


@pytest.mark.parametrize("limit", [staging.BROADCAST_LIMIT_BYTES, 0])
def test_fetch_listings_preserves_duplicate_and_unmatched_rows(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", limit)
    rows = [b.listing(1), b.listing(2, url=None), b.listing(3)]
    index = nearest.build_tile_index(b.table(spark, "listings", rows))
    join_keys = [("Aster", 0, 1), ("Aster", 0, 1), ("Aster", 0, 2), (None, None, None)]
    matches_df = spark.createDataFrame(
        join_keys, "city string, shelf int, arrival long"
    )
    result_df = nearest.fetch_listings(matches_df, index, ["ingest_seq", "url"])
    assert collect_sorted_tuples(result_df, "ingest_seq", "url") == [
        (None, None),
        (1, "u1"),
        (1, "u1"),
        (2, None),
    ]
