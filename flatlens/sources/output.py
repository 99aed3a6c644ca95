"""A job's output folder of named tables and reports, each fully replaced on write."""

import io
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flatlens.operators.staging import run_concurrently, get_checkpoint_dir
from flatlens.sources.exports import Export
from flatlens.sources.versions import Folder, VersionedOutput, resolve_current_version

log = logging.getLogger(__name__)


class Output:
    """Read and write the outputs under ``path``, which defaults to a new folder on shared storage.

    Tables are written as new versions, so an interrupted job cannot corrupt them. Reproducible
    reports can instead be overwritten ``in_place``, as exports that keep only one copy.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, in_place: bool = False
    ):
        self.spark, self.in_place = spark, in_place
        self.folder = Folder(
            spark, path or f"{get_checkpoint_dir(spark)}/flatlens-{uuid.uuid4().hex}"
        )

    def __getitem__(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.folder / name)

    def export(self, name: str) -> Export:
        return Export(self.folder / name)

    def write(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace a Parquet table and return a DataFrame over the written files."""
        if self.in_place:
            empty_parquet = io.BytesIO()
            target = self.export(name)
            pq.write_table(
                to_arrow_schema(df.schema.toNullable()).empty_table(), empty_parquet
            )
            target.replace(df.write.parquet, "parquet", empty_parquet.getvalue(), tag)
            return self.spark.read.schema(df.schema).parquet(target.folder.path)
        with self[name].publish(tag) as version:
            df.write.parquet(version.path)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def write_counted(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column],
        counter_cols: Sequence[str],
    ) -> DataFrame:
        """Write ``df`` without ``counter_cols`` and report ``metrics`` observed during the write."""
        observation = Observation()
        observed_df = df.observe(
            observation, *(metric.alias(key) for key, metric in metrics.items())
        )
        written_df = self.write(name, observed_df.drop(*counter_cols))
        self.report(f"{name}_counts", **observation.get)
        return written_df

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return the written tables by name."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        written_dfs = run_concurrently(
            self.spark, *(partial(build_and_write, name) for name in builders)
        )
        return dict(zip(builders, written_dfs))

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a UTF-8 JSON Lines table and return a DataFrame over the written files."""
        with self[name].publish() as version:
            df.write.json(version.path, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(version.path)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        return self.spark.read.parquet(
            resolve_current_version(self.export(name).finished()).path
        )

    def report(self, name: str, **metrics: int) -> None:
        """Log metrics and save them as a single-row JSON table."""
        log.info("%s: %s", name, metrics)
        with self[name].publish() as version:
            version.write_text("report.json", json.dumps(metrics) + "\n")

    def read_report(self, name: str) -> dict[str, int]:
        return self.spark.read.json(self[name].current().path).first().asDict()
