from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from flatlens.operators import joins, staging
from tests.comparing import physical_plan, collect_sorted_tuples


def test_lookup_is_broadcast_only_below_size_limit(spark, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", 1000)
    large_df = spark.range(10_000)
    assert "BroadcastHashJoin" in physical_plan(
        large_df.join(joins.broadcast_if_small(spark.range(10)), "id")
    )
    assert "Broadcast" not in physical_plan(
        large_df.join(joins.broadcast_if_small(spark.range(1000)), "id")
    )


def test_salted_join_balances_skewed_key_without_losing_rows(
    spark, monkeypatch, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(10_000).selectExpr("id div 2 as key", "id as partner")
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], "id")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key")
    )
    partition_sizes = [
        n
        for (n,) in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * min(partition_sizes)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) key")
    key_hashes = staging.stage(df.filter("id < 1000").select(xxhash64("key")))
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in joins.split_by_bloom_filter(df, "key", key_hashes)
    )
    assert set(range(1000)) <= candidate_ids and len(candidate_ids) < 1500
    assert sorted([*candidate_ids, *unmatched_ids]) == list(range(20_000))
