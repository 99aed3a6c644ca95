from pyspark.sql.functions import count

from flatlens.operators import merging, staging
from tests import builders as b
from tests.comparing import collect_sorted_tuples


def offers(spark, *url_price_pairs):
    rows = [
        b.listing(seq, url=url, price=price)
        for seq, (url, price) in enumerate(url_price_pairs)
    ]
    return b.table(spark, "listings", rows[::-1])


def test_dedup_keeps_first_row_per_url_and_treats_nulls_as_equal(spark):
    listings_df = offers(spark, ("a", None), ("a", 2), (None, 3), (None, 4), ("A", 5))
    deduped_df = merging.dedup_by_url(listings_df, sightings=count("*"))
    assert collect_sorted_tuples(deduped_df, "url", "price", "sightings") == [
        (None, 3, 2),
        ("A", 5, 1),
        ("a", None, 2),
    ]
    assert collect_sorted_tuples(
        merging.dedup_by_url(deduped_df)
    ) == collect_sorted_tuples(deduped_df)


def test_insert_only_merge_prefers_existing_rows_and_is_idempotent(spark):
    existing_df = offers(spark, ("b", 0), ("a", 1), (None, 2), ("a", 3))
    new_df = offers(spark, ("a", 9), ("c", 7), (None, 8), ("c", 6))
    merged_df = merging.merge_insert_only(existing_df, new_df)
    assert collect_sorted_tuples(merged_df, "url", "price", "origin") == [
        (None, 2, "existing"),
        ("a", 1, "existing"),
        ("b", 0, "existing"),
        ("c", 7, "new"),
    ]
    assert collect_sorted_tuples(merged_df.agg(*merging.merge_totals().values())) == [
        (4, 4, 4, 4)
    ]
    remerged_df = merging.merge_insert_only(
        merged_df.select(existing_df.columns), new_df
    )
    assert collect_sorted_tuples(
        remerged_df, *existing_df.columns
    ) == collect_sorted_tuples(merged_df, *existing_df.columns)


def test_upsert_is_order_independent_and_idempotent(spark):
    initial_df = merging.init_upsert_table(offers(spark, ("kept", 1), ("known", 2)))
    older_batch = [
        b.scraped(9, url="known", price=3),
        b.scraped(8, url="fresh", price=4),
    ]
    newer_batch = [
        b.scraped(1, url="known", price=5, scraped_at=b.at(2)),
        b.scraped(2, url="known", price=None, scraped_at=b.at(2)),
        b.scraped(3, url="fresh", price=6, scraped_at=b.at(2)),
    ]
    for batches in (
        [older_batch + newer_batch],
        [newer_batch, older_batch, newer_batch],
    ):
        target_df = initial_df
        for batch in batches:
            target_df = merging.upsert_latest(
                target_df, b.table(spark, "topup_listings", batch)
            )
        assert collect_sorted_tuples(target_df, "url", "price", "outcome") == [
            ("fresh", 6, "inserted"),
            ("kept", 1, "kept"),
            ("known", None, "updated"),
        ]


def test_finds_new_offers_with_and_without_broadcast(spark, monkeypatch):
    candidates = staging.stage(offers(spark, ("a", 1), ("b", 2), (None, 3)))
    existing_df = offers(spark, ("a", 0), ("a", 0), (None, 0), ("z", 0))
    for limit in (staging.BROADCAST_LIMIT_BYTES, 0):
        monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", limit)
        assert collect_sorted_tuples(
            merging.find_new_offers(candidates, existing_df), "url", "price"
        ) == [("b", 2)]


def test_offer_lifetimes_order_by_scrape_time_and_ignore_null_prices(spark):
    observations = [
        (3, b.at(1, 1), None),
        (2, b.at(1, 2), 500_000),
        (1, b.at(1, 4, 0), 450_000),
    ]
    rows = [
        b.scraped(seq, url="a", scraped_at=ts, price=price)
        for seq, ts, price in observations
    ]
    scraped_df = b.table(
        spark, "topup_listings", [*rows, *rows, b.scraped(4, url=None)]
    )
    lifetimes_df = merging.compute_offer_lifetimes(scraped_df)
    columns = ["url", "days_listed", "first_price", "last_price"]
    assert collect_sorted_tuples(lifetimes_df, *columns) == [
        ("a", 2.5, 500_000, 450_000)
    ]


def test_merge_of_stored_tables_skips_shuffle_for_most_unique_urls(spark, monkeypatch):
    existing_df = offers(
        spark, (None, 1), ("u0", 2), *((f"u{n}", 3) for n in range(300))
    )
    new_df = offers(
        spark, (None, 4), ("u1", 5), ("twice", 6), ("twice", 7), ("once", 8)
    )
    expected = collect_sorted_tuples(merging.merge_insert_only(existing_df, new_df))
    original_dedup = merging.dedup_by_url
    shuffled_counts = []

    def spy_dedup(df, *order_by, **aggregations):
        shuffled_counts.append(df.count())
        return original_dedup(df, *order_by, **aggregations)

    monkeypatch.setattr(merging, "dedup_by_url", spy_dedup)
    assert (
        collect_sorted_tuples(
            merging.merge_insert_only(existing_df, new_df, is_stored=True)
        )
        == expected
    )
    assert 8 <= sum(shuffled_counts) < 15
