"""Read input tables, stored as a Parquet file or folder ``NAME.parquet`` or a job output ``NAME``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    lit,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from flatlens.schemas import TABLES, require_columns
from flatlens.sources.versions import Folder, resolve_current_version


class TableState(NamedTuple):
    """A summary of a table's files. ``tag`` changes when a file is added, removed or rewritten."""

    tag: str
    n_files: int
    size_bytes: int
    # Latest file modification time, in microseconds since the epoch.
    newest: int


def get_table_state(
    spark: SparkSession, path: str, until: int = 2**63 - 1
) -> TableState:
    """Compute a table's state from its file listing, ignoring files modified after ``until``."""
    modified_at = unix_micros("modificationTime")
    files_df = Folder(spark, path).files().filter(modified_at <= until)
    digest = F.hex(coalesce(bit_xor(xxhash64(*files_df.columns)), lit(0)))
    size_bytes = zeroifnull(F.sum("length"))
    last_modified = zeroifnull(F.max(modified_at))
    return TableState(
        *files_df.agg(digest, count("*"), size_bytes, last_modified).first()
    )


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve a table's path. ``NAME.parquet`` takes precedence over a job output of that name."""
    parquet_path = Folder(spark, folder) / f"{name}.parquet"
    output_path = Folder(spark, folder) / name
    return (
        parquet_path
        if parquet_path.exists() or not output_path.exists()
        else resolve_current_version(output_path)
    ).path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, failing fast if the table is missing."""
    return spark.read.schema(TABLES[name]).parquet(table_path(spark, folder, name))


def read_validated_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like ``read_table``, but first validate the stored columns and types against the schema."""
    require_columns(
        spark.read.parquet(table_path(spark, folder, name)), TABLES[name], name
    )
    return read_table(spark, folder, name)
