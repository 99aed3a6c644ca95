from flatlens.operators import cleaning
from tests import builders as b
from tests.comparing import collect_sorted_tuples

# (price, area, rejection reason); the reason is None for valid rows.
CASES = [
    (50_000, 15.0, None),
    (5_000_000, 250.0, None),
    (2_000_000, 50.0, None),
    (2_000_001, 50.0, "unit_price_cap"),
    (49_999, 200.0, "price_range"),
    (5_000_001, 0.0, "price_range"),
    (500_000, 0.0, "area_range"),
    (500_000, 14.9, "area_range"),
    (500_000, 250.1, "area_range"),
    (None, 200.0, "incomplete"),
    (1, None, "incomplete"),
    (500_000, float("nan"), "incomplete"),
]


def test_each_row_is_valid_or_rejected_by_first_failed_rule(spark):
    rows = [
        b.listing(seq, price=price, area_m2=area)
        for seq, (price, area, _) in enumerate(CASES)
    ]
    listings_df = b.table(spark, "listings", rows)
    assert collect_sorted_tuples(
        cleaning.filter_valid_listings(listings_df), "ingest_seq"
    ) == [(0,), (1,), (2,)]
    expected_rejects = [
        (seq, reason) for seq, (*_, reason) in enumerate(CASES) if reason
    ]
    assert (
        collect_sorted_tuples(
            cleaning.cleaning_rejects(listings_df), "ingest_seq", "reason"
        )
        == expected_rejects
    )


def test_serving_imputes_neighborhood_and_training_imputes_seller_type(spark):
    row = b.listing(1, price_per_m2=1.0, neighborhood=None, is_private_owner=None)
    listings_df = b.table(spark, "listings", [row])
    columns = ["price_per_m2", "neighborhood", "is_private_owner"]
    serving_df = cleaning.clean_for_serving(listings_df)
    assert collect_sorted_tuples(serving_df, *columns) == [(10_000.0, "Aster", None)]
    assert collect_sorted_tuples(
        cleaning.clean_for_training(listings_df), *columns
    ) == [(10_000.0, None, True)]
    assert collect_sorted_tuples(
        cleaning.clean_for_serving(serving_df)
    ) == collect_sorted_tuples(serving_df)


def test_thresholds_are_configurable(spark):
    listings_df = b.table(spark, "listings", [b.listing(1, price=900), b.listing(2)])
    rental_rules = cleaning.CleaningRules(price=(500, 20_000))
    assert collect_sorted_tuples(
        cleaning.clean_for_serving(listings_df, rental_rules), "ingest_seq"
    ) == [(1,)]
