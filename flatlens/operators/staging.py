"""Materialize intermediate results as fault-tolerant checkpoints with size metrics."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

BROADCAST_LIMIT_BYTES = 32 * 2**20

_CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flatlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path on shared storage and delete it recursively on exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/flatlens-scratch-{uuid.uuid4().hex}"
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, keeping the files while the result is referenced.

    Spark only cleans up unreferenced checkpoints if ``cleanCheckpoints`` was enabled at startup. If
    it is unset, this checkpoint is registered for cleanup; the caller's checkpoints are unaffected.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpoint_df = rows.checkpoint()
    if spark.conf.get(_CLEAN_CHECKPOINTS, None) is None:
        cleaner = spark._jsc.sc().cleaner()
        rdd = checkpoint_df._jdf.logicalPlan().rdd()
        if cleaner.isDefined():
            cleaner.get().registerRDDCheckpointDataForCleanup(rdd, rdd.id())
    return checkpoint_df


@dataclass(frozen=True)
class StagedTable:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame to use in a join, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows


def stage(rows: DataFrame, **metrics: Column) -> StagedTable:
    """Checkpoint ``rows``, observing row count, estimated size and ``metrics`` in the same pass."""
    row_bytes = lit(8 + 8 * len(rows.columns))
    for field in rows.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    observation = Observation()
    observed = rows.observe(
        observation,
        F.count("*").alias("_count"),
        F.sum(row_bytes).alias("_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    checkpoint_df = checkpointed(observed)
    stats = observation.get
    return StagedTable(
        checkpoint_df, stats.pop("_count"), stats.pop("_bytes") or 0, stats
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive steps: the larger of shuffle partitions and cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, by ``keys`` if given, before an expensive fan-out step.

    Adaptive query execution sizes partitions by bytes and would run the whole fan-out in one task.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a freshly read or staged DataFrame if it has too few partitions for the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() * 2 > cores else df.repartition(cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
