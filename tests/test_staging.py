from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flatlens.operators import staging
from flatlens.sources.versions import Folder


def test_stage_collects_metrics_during_write(spark):
    df = spark.range(100).withColumn("text", lit("x" * 1000))
    staged = staging.stage(df, largest=F.max("id"))
    assert (staged.count, staged.metrics) == (100, {"largest": 99})
    assert 100_000 < staged.size_bytes < 110_000
    assert staging.stage(df.limit(0)).size_bytes == 0


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert staging.get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_run_concurrently_propagates_exceptions(spark):
    assert staging.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        staging.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_folder_is_deleted_on_exit(spark):
    with staging.scratch_folder(spark) as path:
        Folder(spark, path).write_text("note", "")
        assert Folder(spark, path).exists()
    assert not Folder(spark, path).exists()
