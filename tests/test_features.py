import math

import pytest
from pyspark.sql.functions import col, when

from flatlens.operators import features
from flatlens.plans import preparation
from tests import builders as b
from tests.comparing import collect_sorted_tuples


def test_imputes_nulls_with_city_median_when_available(spark):
    data = [("A", 2), ("A", 3), ("A", None), ("B", None)]
    rows = [
        b.listing(seq, city=city, rooms=rooms) for seq, (city, rooms) in enumerate(data)
    ]
    imputed_df = features.impute_city_median(b.table(spark, "listings", rows))
    assert collect_sorted_tuples(
        imputed_df, "ingest_seq", "rooms", "rooms_imputed"
    ) == [
        (0, 2.0, False),
        (1, 3.0, False),
        (2, 2.5, True),
        (3, None, False),
    ]


def test_neighborhood_label_codes_are_shared_across_cities(spark):
    locations = [
        ("Łąka", "Włoki"),
        ("Łąka", "Wola"),
        *(("Aster", n) for n in ("Wola", None, "")),
    ]
    rows = [
        b.listing(n, city=city, neighborhood=name)
        for n, (city, name) in enumerate(locations)
    ]
    listings_df = b.table(spark, "listings", rows)
    assert collect_sorted_tuples(features.fit_label_codes(listings_df)) == [
        ("city", "Aster", 0),
        ("city", "Łąka", 1),
        ("neighborhood", "", 0),
        ("neighborhood", "Aster", 1),
        ("neighborhood", "Wola", 2),
        ("neighborhood", "Włoki", 3),
    ]
    catalog_df = features.nest_catalog(features.locations(listings_df))
    assert collect_sorted_tuples(catalog_df) == [
        ("Aster", ["", "Aster", "Wola"]),
        ("Łąka", ["Wola", "Włoki"]),
    ]


def test_split_holds_out_about_20_percent_per_group_regardless_of_partitioning(
    spark, medium
):
    split_df = preparation.split_train_test(spark, medium)
    repartitioned_df = preparation.clean_for_training(spark, medium).repartition(7)
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(
        features.split_train_test(repartitioned_df), *split_df.columns
    )
    pandas_df = split_df.toPandas()
    for group_key in (
        pandas_df.city,
        pandas_df.ingest_seq // 2000,
        pandas_df.ingest_seq % 10,
        pandas_df.city.isna(),
    ):
        for _, is_test in pandas_df.groupby(group_key).is_test:
            assert (
                abs(is_test.sum() - 0.2 * len(is_test)) <= 2 * len(is_test) ** 0.5 + 1
            )


def test_target_encoding_uses_only_out_of_fold_training_rows(spark):
    data = [
        ("A", "Mill", 1),
        ("A", "Zoo", 4),
        ("A", "Mill", 9),
        ("A", "New", 9),
        ("B", "Zoo", 9),
    ]
    rows = [
        b.listing(seq, city=city, neighborhood=name, price=unit_price * 50)
        for seq, (city, name, unit_price) in enumerate(data)
    ]
    listings_df = b.table(spark, "listings", rows)
    fold = when(col("ingest_seq") < 2, col("ingest_seq"))
    encoded_df = features.target_encode_locations(listings_df, fold, prior_rows=1)
    levels = [
        level
        for _, level in collect_sorted_tuples(
            encoded_df, "ingest_seq", "neighborhood_level"
        )
    ]
    city = 100 * math.log(2)
    assert levels == pytest.approx([2 * city, 0, city / 2, city, None])


def test_target_encoding_uses_lookups_instead_of_per_row_computation(spark):
    data = [
        (1, "Aster", "Mill", 0, math.exp(1), 1.0),
        (2, "Aster", "Mill", 1, math.exp(2), 1.0),
        (2, "Aster", "Mill", 1, math.exp(2), 1.0),
        (3, "Aster", None, 1, math.exp(5), 1.0),
        (4, "Aster", "Quay", None, math.exp(9), 0.0),
        (5, None, "Mill", 0, math.exp(9), 1.0),
    ]
    columns = ["ingest_seq", "city", "neighborhood", "part", "price", "area_m2"]
    encoded_df = features.target_encode_locations(
        spark.createDataFrame(data, columns), col("part"), 2
    )
    assert (
        "lambdafunction"
        not in encoded_df._jdf.queryExecution().optimizedPlan().toString()
    )
    levels_df = encoded_df.selectExpr(
        "ingest_seq", "round(city_level) a", "round(neighborhood_level) b"
    )
    assert collect_sorted_tuples(levels_df) == [
        (1, 300, 250),
        (2, 100, 100),
        (2, 100, 100),
        (3, 100, 100),
        (4, 250, 250),
        (5, None, None),
    ]
