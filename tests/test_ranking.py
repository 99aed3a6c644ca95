import pytest
from pyspark.sql.functions import col, desc, when

from flatlens.operators import ranking, staging
from tests.comparing import collect_sorted_tuples


def test_top_k_handles_skewed_groups(spark):
    df = spark.range(5000).withColumn("g", when(col("id") < 2, "rare").otherwise("hot"))
    top_df = ranking.top_k(df, ["g"], [desc("id")], 3)
    assert collect_sorted_tuples(top_df, "id", "rank") == [
        (0, 2),
        (1, 1),
        (4997, 3),
        (4998, 2),
        (4999, 1),
    ]


@pytest.mark.parametrize("small_limit", [2**20, 0])
def test_sorted_position_uses_code_point_order_regardless_of_size(
    spark, monkeypatch, settings, small_limit
):
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", small_limit)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = ["", "Z", "a", "Ł", "\N{FULLWIDTH TILDE}", "🏠", *map(str, range(300))]
    groups = {"big": names, "tiny": names[:2]}
    df = spark.createDataFrame(
        [(g, n) for g in groups for n in groups[g]], "g string, x string"
    )
    expected = [
        (g, name, n) for g in groups for n, name in enumerate(sorted(groups[g]))
    ]
    assert (
        collect_sorted_tuples(ranking.add_sorted_position(df, "g", "x", "position"))
        == expected
    )
