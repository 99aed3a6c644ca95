"""Tests for batch job outputs, including reruns and interrupted runs."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from flatlens.plans import (
    ingestion,
    ingestion_sql,
    monitoring,
    offers,
    offers_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    requests,
    requests_sql,
)
from flatlens.sources.bundle import BUNDLE, load_model_bundle
from flatlens.sources.csv_files import (
    CITY_CSVS,
    COMBINED_CSV,
    read_city_csvs,
    read_combined_csv,
)
from flatlens.sources.monthly import MonthlyTable
from flatlens.sources.output import Output
from tests import builders as b
from tests.awkward_tables import build_edge_case_tables
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.stopping import stopping_before


@pytest.fixture
def tables(tmp_path) -> str:
    return b.write_tables(tmp_path / "input", **build_edge_case_tables())


@pytest.fixture
def output(spark, out) -> Output:
    return Output(spark, out)


def test_ingestion_writes_exports_and_reports(spark, tables, out, output):
    first_run = collect_sorted_tuples(
        ingestion.ingest_listing_pages(spark, tables, out)
    )
    assert (
        collect_sorted_tuples(ingestion.ingest_listing_pages(spark, tables, out))
        == first_run
        != []
    )
    assert (
        collect_sorted_tuples(
            read_city_csvs(output.export(CITY_CSVS)).drop("file_slug")
        )
        == first_run
    )
    counts = output.read_report("ingest_counts")
    assert (
        counts["before"] - counts["removed"]
        == counts["after"]
        == len(first_run)
        < counts["before"]
    )
    assert sum(
        n for _, n in collect_sorted_tuples(output.read("ingest_rows_per_city"))
    ) == len(first_run)
    assert output.read("ingest_null_profile").count() == 10


@pytest.mark.parametrize(
    ("job", "emptied"),
    [
        (ingestion.ingest_listing_pages, "listing_pages"),
        (ingestion.topup_from_pages, "listing_pages"),
        (ingestion.topup_from_pages, "listing_csv_lines"),
        (offers.topup_merge, "listings"),
        (offers.topup_merge, "topup_listings"),
    ],
)
def test_nothing_is_written_when_an_input_is_empty(spark, tables, out, job, emptied):
    b.write_tables(Path(tables), **{emptied: []})
    assert job(spark, tables, out).isEmpty()
    assert not Path(out).exists()


def test_interrupted_page_topup_preserves_previous_export(spark, tables, out, output):
    merged = collect_sorted_tuples(ingestion.topup_from_pages(spark, tables, out))
    counts = output.read_report("topup_counts")
    assert (
        counts["existing"] + counts["new"] - counts["removed"]
        == counts["kept"]
        == len(merged)
    )
    assert_matches_sql(output.read("csv_rejects"), ingestion_sql.CSV_REJECTS, tables)
    b.write_tables(Path(tables), **build_edge_case_tables(seed=2))
    with stopping_before(COMBINED_CSV):
        ingestion.topup_from_pages(spark, tables, out)
    assert (
        collect_sorted_tuples(read_combined_csv(output.export(COMBINED_CSV))) == merged
    )


def test_exported_csvs_support_in_place_topup_and_import(spark, tables, out, output):
    ingested = collect_sorted_tuples(ingestion.ingest_listing_pages(spark, tables, out))
    export_path = output.export(COMBINED_CSV).folder.path
    first_run, second_run = (
        collect_sorted_tuples(
            ingestion.topup_from_pages(spark, tables, out, export_path)
        )
        for _ in "12"
    )
    assert set(ingested) < set(first_run) and second_run == first_run
    assert (
        collect_sorted_tuples(
            ingestion.read_listings_csv(spark, tables, out, export_path)
        )
        == first_run
    )
    counts = collect_sorted_tuples(reports.listings_per_city(spark, out), "n_raw")
    assert sum(n for (n,) in counts) == len(first_run)


def test_interrupted_merge_preserves_previous_table(spark, tables, out, output):
    merged = collect_sorted_tuples(
        offers.topup_merge(spark, tables, out), "origin", "ingest_seq"
    )
    n_merged = len(merged)
    expected = {
        "existing": 400,
        "new": 360,
        "kept": n_merged,
        "removed": 760 - n_merged,
    }
    assert output.read_report("merged_listings_counts") == expected
    b.write_tables(Path(tables), **build_edge_case_tables(seed=2))
    with stopping_before("merged_listings"):
        offers.topup_merge(spark, tables, out)
    assert (
        collect_sorted_tuples(output.read("merged_listings"), "origin", "ingest_seq")
        == merged
    )


def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, tables, out, output
):
    with stopping_before("latest_listings/v000002"):
        offers.upsert_latest_listings(spark, tables, out)
    assert set(collect_sorted_tuples(output.read("latest_listings"), "outcome")) == {
        ("kept",)
    }
    for _ in range(2):
        result_df = offers.upsert_latest_listings(spark, tables, out)
        assert_matches_sql(result_df, offers_sql.UPSERT_LATEST_LISTINGS, tables)


def test_monthly_topup_resumes_from_first_incomplete_month(spark, tables, out, output):
    table = MonthlyTable(output)
    with stopping_before("ledger", "2025-05-01"):
        offers.resumable_monthly_topup(spark, tables, out)
    committed_totals = dict(
        collect_sorted_tuples(table.ledger(), "month_start", "total")
    )
    assert list(committed_totals) == [date(2025, 1, 1), date(2025, 3, 1)]
    assert table.listings().count() == committed_totals[date(2025, 3, 1)]

    ledger_df = offers.resumable_monthly_topup(spark, tables, out)
    assert_matches_sql(ledger_df, offers_sql.RESUMABLE_MONTHLY_TOPUP, tables)
    urls = collect_sorted_tuples(table.listings(), "url")
    assert (
        len(set(urls)) == len(urls) == collect_sorted_tuples(ledger_df, "total")[-1][0]
    )

    b.write_tables(
        Path(tables), topup_listings=[b.scraped(1, url="new", scraped_at=b.at(3))]
    )
    assert collect_sorted_tuples(
        offers.resumable_monthly_topup(spark, tables, out)
    ) == collect_sorted_tuples(ledger_df)
    assert collect_sorted_tuples(table.listings(), "url") == urls


def test_exploration_writes_each_report(spark, tables, out, output):
    summary = collect_sorted_tuples(reports.exploration_report(spark, tables, out))
    assert (
        collect_sorted_tuples(reports.exploration_report(spark, tables, out)) == summary
    )
    for name, *_ in summary:
        assert_matches_sql(
            output.read(name), getattr(reports_sql, name.upper()), tables
        )
    for name, n_rows, *_ in summary:
        assert pq.read_table(Path(out) / name).num_rows == n_rows


@pytest.mark.parametrize("job", [reports.exploration_report])
def test_schema_mismatch_fails_fast_and_names_invalid_columns(
    spark, tmp_path, out, job
):
    table = b.arrow_table("listings", [b.listing(1)]).drop_columns(["rooms", "price"])
    pq.write_table(
        table.append_column("price", pa.array(["1"])), tmp_path / "listings.parquet"
    )
    with pytest.raises(
        ValueError, match="price is string, not bigint; rooms is missing"
    ):
        job(spark, str(tmp_path), out)
    assert not Path(out).exists()


def test_market_overview_tables_have_consistent_listing_counts(
    spark, tables, out, output
):
    n_listings = reports.market_overview(spark, tables, out).first().listings
    assert (
        sum(
            dict(
                collect_sorted_tuples(output.read("city_summary"), "city", "listings")
            ).values()
        )
        == n_listings
        > 0
    )
    assert collect_sorted_tuples(output.read("room_distribution")) == [(2, n_listings)]
    bin_counts = dict(
        collect_sorted_tuples(output.read("unit_price_histogram"), "bin", "n")
    )
    assert (len(bin_counts), sum(bin_counts.values())) == (50, n_listings)


def test_valuation_report_writes_auxiliary_tables(spark, tables, out, output):
    n_valid = requests.valuation_report(spark, tables, out).count()
    assert n_valid + output.read("invalid_requests").count() == 150
    for name in (
        "cross_city_benchmark",
        "neighborhood_benchmark",
        "comparable_listings",
        "neighborhood_vs_city_histogram",
        "price_sensitivity",
    ):
        assert_matches_sql(
            output.read(name), getattr(requests_sql, name.upper()), tables
        )


def test_budget_requests_are_split_into_matched_unmatched_and_invalid(
    spark, tables, out, output
):
    budgets = [
        b.budget(1, 3_000_000),
        b.budget(2, 100_000),
        b.budget(3, None),
        b.budget(4, 5, 9),
    ]
    b.write_tables(Path(tables), budget_requests=budgets)
    assert set(
        collect_sorted_tuples(requests.budget_search(spark, tables, out), "request_id")
    ) == {(1,)}
    assert collect_sorted_tuples(output.read("budgets_without_fit"), "request_id") == [
        (2,)
    ]
    invalid = collect_sorted_tuples(
        output.read("invalid_budget_requests"), "request_id", "status"
    )
    assert invalid == [(3, "missing_field"), (4, "out_of_range")]


@pytest.mark.parametrize("job", [requests.valuation_report, requests.budget_search])
@pytest.mark.parametrize("missing", ["model_trees", "model_labels", "model_catalog"])
def test_missing_model_table_fails_the_job(spark, tables, out, job, missing):
    (Path(tables) / f"{missing}.parquet").unlink()
    with pytest.raises(AnalysisException, match=missing):
        job(spark, tables, out)


def test_loading_missing_or_incomplete_model_bundle_raises(spark, tables, out, output):
    with pytest.raises(FileNotFoundError, match="no complete version"):
        load_model_bundle(output[BUNDLE])
    monitoring.model_bundle_round_trip(spark, tables, out)
    model = load_model_bundle(output[BUNDLE])
    with output[BUNDLE].publish() as version:
        model.trees.write.parquet((version / "trees").path)
    with pytest.raises(FileNotFoundError, match="lacks its labels"):
        load_model_bundle(output[BUNDLE])


def test_jobs_write_count_reports_and_json_catalog(spark, tables, out, output):
    n_deduped = offers.dedup_by_url(spark, tables, out).count()
    counts = output.read_report("offers_counts")
    assert counts == {"before": 360, "after": n_deduped, "removed": 360 - n_deduped}

    preparation.cleaning_rejects(spark, tables, out)
    rejects_sql = preparation_sql.CLEANING_REJECTS
    per_reason_sql = f"SELECT reason, count(*) AS count FROM ({rejects_sql}) GROUP BY 1"
    assert_matches_sql(output.read("rejects_per_reason"), per_reason_sql, tables)

    catalog = collect_sorted_tuples(preparation.location_catalog(spark, tables, out))
    files = Path(output["catalog_json"].current().path).glob("*.json")
    cities = [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]
    flattened = [
        (c["city"], name, n)
        for c in cities
        for n, name in enumerate(c["neighborhoods"])
    ]
    assert sorted(flattened) == catalog
