"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from flatlens.schemas import TABLES


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that rows match in any order: floats within a 1e-9 tolerance, other values exactly."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.cast(schema).sort_by(
        sort_keys
    )
    for name in schema.names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]] == [], name


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(sql, folder))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(list(columns) or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle, last shuffle first."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    for node in nodes:
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return counts


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written inside the block."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(physical_plan(df))
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        yield plans


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
