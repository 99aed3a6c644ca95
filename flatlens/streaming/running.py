"""Helpers for reading input tables as streams and running queries over the available data."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flatlens.schemas import TABLES
from flatlens.session import set_if_unset
from flatlens.sources.output import Output
from flatlens.sources.tables import read_table, table_path
from flatlens.sources.versions import Folder

DEFAULT_INCREMENTS = 3
# Split a large backlog into more micro-batches, so that an interruption loses little work.
MAX_FILES_PER_INCREMENT = 10_000

# Rows can arrive months late, so state is never evicted by a watermark and must be kept on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    output: Output,
    n_batches: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Read a table as a stream, splitting its existing data into several micro-batches.

    A directory is streamed in place, and files added later are picked up by later runs. A single
    file cannot be streamed, so it is first split into smaller files under the job's output.
    """
    source = Folder(spark, table_path(spark, input_dir, name))
    if source.is_file():
        table = read_table(spark, input_dir, name)
        landing_dir = output.folder / f"{name}_increments"
        marker_name = f"_cut_{source.modified_at()}"
        if not (landing_dir / marker_name).exists():
            rows_per_file = ceil(
                table.count() / n_batches / spark.sparkContext.defaultParallelism
            )
            table.write.option("maxRecordsPerFile", rows_per_file).parquet(
                landing_dir.path, "append"
            )
            landing_dir.write_text(marker_name, "")
        source = landing_dir
    n_files = spark.read.load(source.path, "binaryFile").count()
    files_per_trigger = min(ceil(n_files / n_batches) or 1, MAX_FILES_PER_INCREMENT)
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(source.path)


def read_static_as_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a static table as a stream that emits all rows once, in a single micro-batch."""
    source = Folder(spark, table_path(spark, input_dir, name))
    # A single file can only be streamed through a glob pattern.
    pattern = f"{source.path.removesuffix(source.name)}{{{source.name}}}"
    path = pattern if source.is_file() else source.path
    return spark.readStream.schema(TABLES[name]).parquet(path)


def run_available(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: Folder
) -> None:
    """Process all data that has arrived since the last commit to ``checkpoint``, then stop."""
    temp_conf_keys = set_if_unset(spark, STATE_SETTINGS)
    try:
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint.path
        )
    finally:
        for key in temp_conf_keys:
            spark.conf.unset(key)
    query.awaitTermination()
