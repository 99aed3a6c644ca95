"""Test physical plan properties that do not affect results but determine cost at scale."""

import re

import pytest

from flatlens.cli import COMMANDS
from flatlens.plans.inputs import read_parsed_csv_lines, read_topup_flats
from flatlens.sources.csv_lines import accepted_lines
from tests.comparing import physical_plan


@pytest.fixture
def plan_of(spark, small):
    return lambda name: physical_plan(COMMANDS[name](spark, small))


def test_cleaning_filters_and_projection_are_pushed_down(plan_of):
    plan = plan_of("price_area_grid")
    assert (
        "GreaterThanOrEqual(price,50000)" in plan
        and "LessThanOrEqual(area_m2,250.0)" in plan
    )
    assert "ReadSchema: struct<price:bigint,area_m2:double>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "page_payload_status",
        "explode_listing_items",
        "extract_listings",
        "extraction_loss_audit",
        "accepted_pages",
        "crawl_stop_report",
        "district_crawl_gain",
    ],
)
def test_page_payload_is_extracted_and_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_extract(") == plan.count("parseJson(") == 1


def test_topup_parses_only_target_pages_and_shuffles_items_once(spark, small):
    plan = physical_plan(read_topup_flats(spark, small))
    after_parsing, _, before_parsing = plan.partition("regexp_extract(")
    assert "BroadcastHashJoin" in before_parsing and "Join" not in after_parsing
    assert after_parsing.count("Exchange hashpartitioning") == 1


def test_correlations_do_not_explode_rows_before_aggregation(plan_of):
    assert "Generate" not in plan_of("feature_correlations").partition("Exchange")[2]


def test_csv_line_is_parsed_once(spark, small):
    lines_df = accepted_lines(read_parsed_csv_lines(spark, small, None)).filter(
        "price > 0"
    )
    assert physical_plan(lines_df).count("from_csv(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "estimate_price",
        "cross_city_benchmark",
        "neighborhood_benchmark",
        "price_sensitivity",
        "regression_metrics",
        "underpriced_listings",
    ],
)
def test_plan_has_single_arrow_udf_evaluation(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


def test_shap_values_join_uses_no_python_udf(plan_of):
    assert "Python" not in plan_of("shap_values")


@pytest.mark.parametrize(
    "name", ["impute_city_median", "assemble_features", "shap_values"]
)
def test_lookup_joins_do_not_shuffle_listings(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


@pytest.mark.parametrize(
    "name", ["cross_city_benchmark", "neighborhood_benchmark", "price_sensitivity"]
)
def test_exploded_rows_are_not_shuffled(plan_of, name):
    after_explode = plan_of(name).partition("Generate")[0]
    assert "Exchange" not in after_explode


@pytest.mark.parametrize(
    "name", ["accepted_pages", "price_area_sample", "underpriced_listings"]
)
def test_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))
