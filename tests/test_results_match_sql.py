"""Test each deterministic query against its reference SQL on sample, edge-case and empty tables."""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from flatlens.cli import COMMANDS
from tests.awkward_tables import build_edge_case_tables
from tests.builders import write_split_tables, write_tables
from tests.comparing import assert_matches_sql, physical_plan


def get_command_sql(name: str) -> str | None:
    module_name = f"{COMMANDS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


COMMANDS_WITH_SQL = [name for name in COMMANDS if get_command_sql(name)]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_split_tables(
        tmp_path_factory.mktemp("awkward"), 3, **build_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    model_tables = {
        name: rows
        for name, rows in build_edge_case_tables().items()
        if name.startswith("model_")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **model_tables)


@pytest.fixture(scope="module", autouse=True)
def no_plan_that_cannot_scale(spark):
    """Fail any checkpoint, write or toArrow whose plan has a cross join or row-at-a-time UDF."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args):
            forbidden_nodes = (
                r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
            )
            assert not re.search(forbidden_nodes, physical_plan(df))
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
        )
        patch.setattr(dataframe_cls, "toArrow", with_plan_check(dataframe_cls.toArrow))
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request, no_plan_that_cannot_scale):
    """Start the selected comparisons in a thread pool, as a single one leaves most cores idle."""

    def compare(name: str, input_dir: str) -> None:
        assert_matches_sql(
            COMMANDS[name](spark, input_dir), get_command_sql(name), input_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        (name, fixture_name): pool.submit(
            compare, name, request.getfixturevalue(fixture_name)
        )
        for item in request.session.items
        if item.originalname == "test_result_matches_sql"
        for name, fixture_name in [itemgetter("name", "tables")(item.callspec.params)]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in COMMANDS if name not in COMMANDS_WITH_SQL]
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty, name
):
    assert COMMANDS[name](spark, empty).collect() == []
