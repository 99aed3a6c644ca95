"""Helpers for applying Arrow functions to DataFrames in bounded batches, preserving other columns."""

import io
import pickle
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, forall, lit
from pyspark.sql.types import StructType

from flatlens.llm.arrays import text_slices
from flatlens.operators.staging import get_parallelism


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    with_struct_df = df.withColumn(temp_col, struct)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def map_texts(
    df: DataFrame, text_col: str, batch_fn: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from the texts, a few megabytes at a time.

    Only the text column is sent from the JVM to Python, as bytes, and there is no shuffle.
    """

    def process_in_chunks(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(batch_fn(texts[chunk])) for chunk in text_slices(texts)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic, or Spark would duplicate it in every filter on its results.
    text_udf = arrow_udf(process_in_chunks, schema).asNondeterministic()
    return with_struct_fields(df, text_udf(to_utf8_bytes(text_col)))


def replace_texts(
    df: DataFrame, text_col: str, batch_fn: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Like ``map_texts``, but drop the text column and stream chunks, for outputs larger than it."""
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = df.drop(text_col, *added_schema.names).columns
    aliased_cols = (
        df[f"`{name}`"].alias(f"_{i}") for i, name in enumerate(passthrough_cols)
    )
    input_df = df.select(*aliased_cols, to_utf8_bytes(text_col).alias("text"))

    def process_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                columns = dict(zip(batch.schema.names[:-1], batch[chunk].columns))
                yield pa.record_batch(columns | batch_fn(batch["text"][chunk]))
            pa.default_memory_pool().release_unused()

    output_schema = StructType([*input_df.schema[:-1], *added_schema])
    return input_df.mapInArrow(process_in_chunks, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code via cloudpickle. Python workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def group_round_robin(
    df: DataFrame, bucket_col: str, *extra_group_cols: str
) -> GroupedData:
    """Group by evenly sized, consecutively numbered buckets, assigned to partitions round-robin."""
    return df.repartitionById(get_parallelism(df.sparkSession), bucket_col).groupBy(
        bucket_col, *extra_group_cols
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that an array of doubles is non-null and contains only finite numbers."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def serialize_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    """Serialize named arrays to bytes in NumPy's ``.npz`` format."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    return archive.getvalue()


def deserialize_arrays(blob: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(blob)))
