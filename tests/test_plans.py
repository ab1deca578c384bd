"""Physical plan tests for predicate pushdown, column pruning, shuffles and Python UDF usage."""

import re

import pytest

from epiloom.queries.catalog import QUERIES
from tests.support import get_physical_plan


def plan(spark, data_dir: str, name: str) -> str:
    return get_physical_plan(QUERIES[name](spark, data_dir))


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_date_range_filter_is_pushed_down(spark, sample_dir):
    plan_text = plan(spark, sample_dir, "scan_date_range")
    assert (
        "GreaterThanOrEqual(date,2022-04-01), LessThanOrEqual(date,2022-11-07)"
        in plan_text
    )
    assert count_shuffles(plan_text) == 0


def test_location_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(location,Quorvane)" in plan(
        spark, sample_dir, "single_location_series"
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    plan_text = plan(spark, sample_dir, "daily_death_totals")
    assert (
        "ReadSchema: struct<location:string,date:string,new_deaths:string>" in plan_text
    )
    assert "LessThan(date,2022-11-01)" in plan_text


def test_target_and_rolling_mean_share_one_shuffle(spark, sample_dir):
    assert count_shuffles(plan(spark, sample_dir, "next_row_target")) == 1


def test_feed_bodies_are_parsed_once(spark, sample_dir):
    assert plan(spark, sample_dir, "infer_feed_schema").count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    ["describe_columns", "target_correlations", "target_histograms", "baseline_r2"],
)
def test_statistics_avoid_python_udfs_and_cross_joins(spark, sample_dir, name):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan(spark, sample_dir, name)
    )


@pytest.mark.parametrize("name", ["next_row_target", "rolling_case_mean"])
def test_window_over_hot_key_scans_only_for_required_boundary(
    spark, awkward_dir, as_if_large, name
):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet", plan(spark, awkward_dir, name), re.MULTILINE
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["location_target_correlations", "target_line_fits", "location_box_stats"]
)
def test_single_location_analysis_pushes_down_filter(spark, awkward_dir, name):
    assert "EqualTo(location,Alba)" in get_physical_plan(
        QUERIES[name](spark, awkward_dir, location="Alba")
    )
