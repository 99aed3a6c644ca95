import random
from fractions import Fraction

import pytest

from flatlens.operators import crawl, crawl_plan, staging
from flatlens.operators.extraction import extract_page_payload
from flatlens.sources.tables import read_table
from tests import builders as b
from tests.comparing import measure_shuffle_rows, collect_sorted_tuples

FLATS = [b.flat("a"), b.flat("b")]
HOUSES = [b.flat("h", estate="HOUSE")]
FAILED = None

# Per crawl: its (page, items) fetches and the expected (pages accepted, stop reason, pages ignored).
CRAWLS = {
    "houses": ([(1, FLATS), (2, HOUSES), (3, FLATS)], (1, "no_flats", 2)),
    "gap": ([(0, FLATS), (1, FLATS), (2, FLATS), (4, FLATS)], (2, "missing", 1)),
    "late start": ([(2, FLATS)], (0, "missing", 1)),
    "failure": ([(1, FLATS), (2, FAILED), (2, FAILED), (3, FLATS)], (1, "failed", 2)),
    "retry": ([(1, FAILED), (1, FLATS), (2, FLATS)], (2, "missing", 0)),
    "second fetch": ([(1, HOUSES), (1, FLATS)], (0, "no_flats", 1)),
    "long": ([(page, FLATS) for page in range(1, 29)], (25, "page_limit", 3)),
}


@pytest.fixture(scope="module")
def fetches(spark):
    all_attempts = [
        (slug, *attempt)
        for slug, (attempts, _) in CRAWLS.items()
        for attempt in attempts
    ]
    rows = [
        b.fetch(n, page, items, slug=slug)
        for n, (slug, page, items) in enumerate(all_attempts)
    ]
    return extract_page_payload(b.table(spark, "listing_pages", rows[::-1] * 2))


def test_crawl_is_accepted_up_to_first_invalid_page(fetches):
    expected = [
        (slug, p + 1) for slug, (_, (n, *_)) in sorted(CRAWLS.items()) for p in range(n)
    ]
    assert (
        collect_sorted_tuples(crawl.accepted_page_prefix(fetches), "slug", "page")
        == expected
    )


def test_accepted_wide_pages_match_accepted_page_prefix(fetches):
    columns = ["slug", "page", "fetch_id", "n_flats"]
    wide_df = crawl.accepted_wide_pages(fetches.filter("status <> 'failed'"))
    assert collect_sorted_tuples(wide_df, *columns) == collect_sorted_tuples(
        crawl.accepted_page_prefix(fetches), *columns
    )


def test_hot_page_is_deduplicated_per_partition_before_shuffle(spark, tmp_path):
    hot_rows = [
        b.fetch(1000 + n % 7, 1, [b.flat(f"try{n % 7}")], batch_id=0) for n in range(60)
    ]
    other_rows = [b.fetch(n, 1, FLATS, batch_id=n) for n in range(1, 121)]
    input_dir = b.write_split_tables(tmp_path, 3, listing_pages=hot_rows + other_rows)
    pages_df = read_table(spark, input_dir, "listing_pages")
    targets = b.TARGETS
    crawled_df = crawl.crawled_listings(
        pages_df, b.table(spark, "crawl_targets", targets)
    )
    assert measure_shuffle_rows(crawled_df) == [120 + pages_df.rdd.getNumPartitions()]
    assert collect_sorted_tuples(
        crawled_df.filter("batch_id = 0"), "fetch_id", "url"
    ) == [(1000, f"{b.URL}try0")]


def build_crawl_plan(spark, target_pages: dict[int, list[list]]) -> list[tuple]:
    """Build and collect a crawl plan from the URLs on each target's pages."""
    rows = [
        (x, 1, page, url)
        for x in target_pages
        for page, urls in enumerate(target_pages[x])
        for url in urls
    ]
    crawled_df = spark.createDataFrame(
        rows, "target_ord long, batch_id long, page int, url string"
    )
    targets_df = b.table(
        spark, "crawl_targets", [{"target_ord": x} for x in target_pages]
    )
    return collect_sorted_tuples(
        crawl_plan.plan_targets(crawled_df, targets_df).drop("slug", "city")
    )


def test_crawl_plan_ranks_targets_by_new_offers_per_page(spark):
    target_pages = {
        1: ["ab", "cd"],
        2: ["abe"],
        3: ["eab"],
        4: ["f"],
        5: [[None]],
        6: [],
    }
    assert build_crawl_plan(spark, target_pages) == [
        (1, 2, 4, 2, 2, 3, 5 / 6),
        (2, 1, 3, 1, 3, 1, 3 / 6),
        (3, 1, 3, None, 0, None, None),
        (4, 1, 1, 3, 1, 4, 1.0),
        (5, 1, 0, None, 0, None, None),
        (6, 0, 0, None, 0, None, None),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_crawl_plan_matches_reference_greedy_set_cover(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(3)
    urls = list(map(str, range(40)))
    target_pages = {
        x: [rng.sample(urls, 4) for _ in range(rng.randint(1, 4))] for x in range(12)
    }
    uncovered, expected = {x: set().union(*target_pages[x]) for x in target_pages}, []
    while any(uncovered.values()):
        best_target = max(
            target_pages,
            key=lambda x: Fraction(len(uncovered[x]), len(target_pages[x])),
        )
        expected.append((len(expected) + 1, len(uncovered[best_target]), best_target))
        uncovered = {x: uncovered[x] - uncovered[best_target] for x in target_pages}
    assert (
        sorted(
            (*row[3:5], row[0])
            for row in build_crawl_plan(spark, target_pages)
            if row[3]
        )
        == expected
    )


def test_stop_reasons(fetches):
    columns = ["slug", "pages_accepted", "stop_reason", "pages_ignored", "flats"]
    expected = [
        (slug, *summary, 2 * summary[0])
        for slug, (_, summary) in sorted(CRAWLS.items())
    ]
    assert collect_sorted_tuples(crawl.summarize_crawls(fetches), *columns) == expected


def test_duplicate_slug_resolves_to_first_target(spark, fetches):
    targets = [{"target_ord": n, "slug": "retry", "city": f"c{n}"} for n in (9, 4)]
    enriched_df = crawl.attach_target_city(
        fetches, b.table(spark, "crawl_targets", targets)
    )
    assert collect_sorted_tuples(enriched_df, "city") == [("c4",)] * 6


def test_overlap_and_district_gain(spark):
    offers_by_slug = {"aster": "ab", "north/aster/mill": "bcd", "lake": "bd"}
    rows = [
        b.fetch(n, 1, [b.flat(None), *map(b.flat, offers)], slug=slug)
        for n, (slug, offers) in enumerate(offers_by_slug.items())
    ]
    targets_df = b.table(spark, "crawl_targets", b.TARGETS)
    crawled_df = crawl.crawled_listings(
        b.table(spark, "listing_pages", rows), targets_df
    )
    assert collect_sorted_tuples(crawl.district_gain(crawled_df)) == [
        ("Aster", 2, 3, 4, 2.0),
        ("Łąka Dolna", 2, 0, 2, 1.0),
    ]
    assert collect_sorted_tuples(crawl.target_overlap(crawled_df, targets_df)) == [
        ("aster", "lake", 2, 2, 1, 0.5),
        ("aster", "north/aster/mill", 2, 3, 1, 1 / 3),
        ("north/aster/mill", "lake", 3, 2, 2, 1.0),
    ]


def test_payload_extraction_raises_when_session_disallows_duplicate_keys(
    spark, settings
):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    with pytest.raises(RuntimeError, match="allowDuplicateKeys=true"):
        extract_page_payload(b.table(spark, "listing_pages", []))
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
