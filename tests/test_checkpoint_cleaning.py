"""Test checkpoint cleanup in a Spark session started without the library's configuration."""

import gc
import multiprocessing
import time
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

from flatlens.operators.staging import checkpointed, stage


def surviving_checkpoints(folder: str) -> tuple[list[str], int]:
    """Return the checkpoints left after garbage collection and the row count read from the one in use."""
    settings = {"spark.ui.enabled": "false", "spark.checkpoint.dir": folder}
    with SparkSession.builder.master("local[1]").config(
        map=settings
    ).getOrCreate() as spark:
        checkpoint_paths = {}

        def record_checkpoint(name: str) -> None:
            (checkpoint_paths[name],) = set(Path(folder).glob("*/rdd-*")) - set(
                checkpoint_paths.values()
            )

        spark.range(3).checkpoint()
        record_checkpoint("the caller's")
        derived_df = checkpointed(spark.range(5)).filter("id > 0")
        record_checkpoint("in use")
        stage(spark.range(7))
        record_checkpoint("unused")
        deadline = time.monotonic() + 30
        while checkpoint_paths["unused"].exists() and time.monotonic() < deadline:
            gc.collect()
            spark._jvm.System.gc()
            time.sleep(0.5)
        return [
            name for name, path in checkpoint_paths.items() if path.exists()
        ], derived_df.count()


def test_only_unreferenced_library_checkpoints_are_deleted(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        actual = pool.submit(surviving_checkpoints, str(tmp_path)).result()
    assert actual == (["the caller's", "in use"], 4)
