"""Tests for overwriting exports: parallel moves, file system support and partial commit recovery."""

import threading
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import length

from flatlens.operators.staging import stage
from flatlens.plans import ingestion
from flatlens.sources import csv_files, exports
from flatlens.sources.csv_files import CITY_CSVS, COMBINED_CSV
from flatlens.sources.output import Output
from flatlens.sources.versions import Folder
from tests import builders as b
from tests.awkward_tables import build_edge_case_tables
from tests.comparing import get_file_mtimes, physical_plan, collect_sorted_tuples
from tests.test_csv import read_csv_urls


@pytest.fixture(params=["mounted disk", "only for Hadoop"])
def output(request, spark, out, tmp_path) -> Output:
    """Return an Output on a local path, or on a viewfs URI that executors cannot open via Arrow."""
    if request.param == "mounted disk":
        return Output(spark, out)
    mount_name = f"mount{abs(hash(out))}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_name}.link./all", tmp_path.as_uri())
    return Output(spark, f"viewfs://{mount_name}/all/{Path(out).name}")


def listings(spark, count: int, cities=("Aster",)):
    rows = [
        b.listing(n, city=cities[n % len(cities)], url=f"u{n:05d}")
        for n in range(count)
    ]
    return b.table(spark, "listings", rows)


def make_urls(count: int) -> list[str]:
    return [f"u{n:05d}" for n in range(count)]


@contextmanager
def stopping_after_one_move():
    original_move_files = exports.move_files

    def move_one_then_fail(moves, *folders) -> None:
        original_move_files(moves.limit(1), *folders)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exports, "move_files", move_one_then_fail)
        yield


def test_overwrite_avoids_duplicates_and_serial_file_moves(
    spark, output, out, monkeypatch
):
    original_move_to = Folder.move_to
    serial_moves = []
    parallel_moves = []

    def spy_move_to(source: Folder, target: Folder) -> None:
        is_serial = threading.current_thread() is threading.main_thread()
        (serial_moves if is_serial else parallel_moves).append(
            original_move_to(source, target)
        )

    monkeypatch.setattr(Folder, "move_to", spy_move_to)
    target = output.export("ż csv")
    for count, n_files in [(30, 6), (40, 10), (5, 2)]:
        written_df = csv_files.write_combined_csv(
            listings(spark, count).repartition(n_files), target
        )
        assert sorted(row.url for row in written_df.collect()) == make_urls(count)
        assert read_csv_urls(out) == make_urls(count)
    assert len(list(Path(out).rglob("*.csv"))) == 10
    assert (len(serial_moves), len(parallel_moves)) == (
        (1, 0) if output.folder.path == out else (0, 18)
    )


def test_readers_reject_interrupted_export_until_it_is_completed(spark, output, out):
    target = output.export(CITY_CSVS)
    slugs_df = b.table(spark, "city_slugs", [])
    csv_files.write_city_csvs(
        listings(spark, 7, ["Aster", "Birch", "100% *x*"]), slugs_df, target
    )
    with stopping_after_one_move():
        csv_files.write_city_csvs(
            listings(spark, 9, ["Aster", "Łąka Dolna"]), slugs_df, target
        )

    mtimes_before = get_file_mtimes(out)
    for read in [
        lambda: csv_files.read_city_csvs(target),
        lambda: csv_files.read_csv_records(spark, f"{target.folder.path}/"),
        lambda: csv_files.read_csv_records(
            spark, f"{target.folder.path}/file_slug=aster"
        ),
    ]:
        with pytest.raises(exports.IncompleteExportError):
            read()
    assert get_file_mtimes(out) == mtimes_before
    assert (Path(out) / CITY_CSVS / "_STATUS").read_text() == "unfinished\n"

    target.complete()
    assert (
        csv_files.read_csv_records(spark, target.folder.path)
        .filter("url <> 'url'")
        .count()
        == 9
    )
    assert read_csv_urls(out) == make_urls(9)


def test_in_place_topup_recovers_its_interrupted_export(spark, tmp_path, out):
    input_dir = b.write_tables(tmp_path / "input", **build_edge_case_tables())
    ingested = collect_sorted_tuples(
        ingestion.ingest_listing_pages(spark, input_dir, out)
    )
    with stopping_after_one_move():
        ingestion.topup_from_pages(spark, input_dir, out, f"{out}/{COMBINED_CSV}")
    merged_df = ingestion.topup_from_pages(
        spark, input_dir, out, f"{out}/{COMBINED_CSV}"
    )
    assert set(ingested) < set(
        collect_sorted_tuples(merged_df)
    ) and merged_df.count() == len(set(collect_sorted_tuples(merged_df, "url")))


def test_city_file_count_depends_on_data_size_not_task_count(spark, out, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k"})
    small_cities = [f"town{n}" for n in range(10)]
    listings_df = listings(spark, 20_000, ["Aster"] * 990 + small_cities).repartition(
        32
    )
    target = Output(spark, out).export(CITY_CSVS)
    csv_files.write_city_csvs(listings_df, b.table(spark, "city_slugs", []), target)
    file_counts = Counter(
        path.parent.name.partition("=")[2] for path in Path(out).rglob("*.csv")
    )
    assert 4 <= file_counts.pop("aster") < 32
    assert file_counts == dict.fromkeys(small_cities, 1)
    assert read_csv_urls(out) == make_urls(20_000)


def test_large_cities_are_written_without_repartitioning(spark, out, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_CITY_RECORDS", 10)
    rows = [b.listing(n, city="Aster" if n % 10 else "Birch") for n in range(200)]
    listings_df = b.table(spark, "listings", rows).repartition(4).localCheckpoint()
    slugs_df = b.table(spark, "city_slugs", [])
    _, city_export_df = csv_files.export_csvs(listings_df, slugs_df, Output(spark, out))
    assert collect_sorted_tuples(
        city_export_df, "city", "url"
    ) == collect_sorted_tuples(listings_df, "city", "url")
    file_counts = Counter(
        file.parent.name for file in (Path(out) / CITY_CSVS).glob("*/*.csv")
    )
    assert file_counts == {"file_slug=aster": 4, "file_slug=birch": 1}


def test_publish_avoids_a_separate_city_count_aggregation(
    spark, tmp_path, out, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        plans.append(physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    monkeypatch.setattr(csv_files, "LARGE_CITY_RECORDS", 1)
    edge_case_rows = [
        b.listing(50, url="u1"),
        b.listing(51, url=None),
        b.listing(52, url=None),
    ]
    input_dir = b.write_tables(
        tmp_path / "input",
        listings=[*map(b.listing, range(50)), *edge_case_rows],
        topup_listings=[b.scraped(1), b.scraped(60, city="Birch", price=None)] * 2,
    )
    ledger_df = ingestion.publish_csv_exports(spark, input_dir, out)
    assert not [plan for plan in plans if "keys=[city" in plan]
    assert collect_sorted_tuples(ledger_df) == [
        (1, "city", "aster", 51, 51, 50),
        (1, "combined", "all", 51, 51, 50),
        (2, "city", "aster", 51, 51, 50),
        (2, "city", "birch", 1, 0, 1),
        (2, "combined", "all", 52, 51, 51),
    ]


@pytest.mark.parametrize(("count", "large"), [(0, []), (60, ["Aster"])])
def test_large_cities_match_with_and_without_staging_metrics(
    spark, monkeypatch, count, large
):
    monkeypatch.setattr(csv_files, "LARGE_CITY_RECORDS", 10)
    listings_df = listings(
        spark, count, ["Aster", "Aster", "Birch", None, None, None]
    ).repartition(2)
    staged = stage(listings_df, cities=csv_files.city_sizes())
    assert csv_files.find_large_cities(staged.rows, staged.metrics["cities"]) == large
    assert csv_files.find_large_cities(staged.rows) == large


@pytest.mark.parametrize(
    ("urls", "n_urls"), [(["a", "bb"], 2), (["a", "b"], 2), (["a", "a"], 1)]
)
def test_distinct_url_count_is_exact_despite_hash_collisions(
    spark, monkeypatch, urls, n_urls
):
    monkeypatch.setattr(ingestion, "_url_hash", lambda: length("url"))
    rows = [("city", "aster", 1, url) for url in urls] + [
        ("city", "aster", None, None)
    ] * 2
    records_df = spark.createDataFrame(
        rows, "scope string, file_slug string, price long, url string"
    )
    assert collect_sorted_tuples(ingestion._count_exports(records_df)) == [
        ("city", "aster", 4, 2, n_urls)
    ]
