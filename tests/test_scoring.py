"""Tests for the output that scoring jobs write to the score table."""

import json
from datetime import date, timedelta

import pytest

from epiloom.ml.trees import TreeEnsemble
from epiloom.plans import end_to_end, rescoring
from epiloom.plans.store import Store
from epiloom.queries.common import load_saved_model, read_stored_tables
from epiloom.sources.inputs import read_input
from epiloom.sources.sizes import SMALL_INPUT_BYTES_KEY
from epiloom.sources.table import Table
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_dataframe,
    run_sql,
    session_settings,
    get_reference_sql,
    stopping_at,
)


@pytest.fixture
def scores(spark, tmp_path):
    return Table.by_month(spark, str(tmp_path / "scores"), file_format="json")


@pytest.fixture
def inputs(spark, awkward_dir):
    return *read_stored_tables(spark, awkward_dir), load_saved_model(spark, awkward_dir)


def test_retry_after_interrupted_scoring_skips_load(
    spark, scores, awkward_dir, tmp_path
):
    feed_files_df = read_input(spark, awkward_dir, "feed_files")
    model = load_saved_model(spark, awkward_dir)

    def run_pipeline(run_id: str):
        return end_to_end.load_and_score(
            feed_files_df, Store(spark, str(tmp_path / "store")), model, scores, run_id
        )

    with stopping_at(scores):
        run_pipeline("monday")
    loaded_files = list_data_files(tmp_path / "store")
    expected = run_sql(awkward_dir, get_reference_sql("feed_to_scores"))
    assert_same_rows(run_pipeline("monday").select(*expected.column_names), expected)
    assert list_data_files(tmp_path / "store") == loaded_files
    assert_same_rows(run_pipeline("tuesday").select(*expected.column_names), expected)
    assert list_data_files(tmp_path / "store") > loaded_files


def test_refresh_recovers_from_interruption_and_is_idempotent(spark, inputs, tmp_path):
    observations_df, *other_inputs = inputs
    scores = Table.by_month(spark, str(tmp_path))
    rescoring.refresh_scores(
        observations_df.filter("obs_id % 7 != 0"), *other_inputs, scores
    )
    with stopping_at(scores):
        rescoring.refresh_scores(*inputs, scores)
    refreshed_rows = rescoring.refresh_scores(*inputs, scores).collect()
    assert {row.action for row in refreshed_rows} == {"inserted", "rescored"} and len(
        refreshed_rows
    ) < scores.read().count()
    folders_before = scores.folders()
    assert (
        rescoring.refresh_scores(*inputs, scores).isEmpty()
        and scores.folders() == folders_before
    )


def count_shuffled_wide_rows(node) -> int:
    """Count the wide rows (those with all measure columns) shuffled by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_wide_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_wide_rows(node.plan())
    is_wide_shuffle = (
        node.nodeName() == "Exchange" and "total_cases" in node.output().toString()
    )
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if is_wide_shuffle else 0
    )
    return records_written + sum(
        count_shuffled_wide_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_point_in_time_scoring_does_not_shuffle_full_history(spark):
    start_date = date(2022, 4, 1)
    end_date = date(2022, 11, 7)
    days = [start_date + timedelta(days=offset) for offset in range(-801, 300)]
    records = [
        {"obs_id": n, "location": "A", "date": str(day), "new_cases": str(n)}
        for n, day in enumerate(days)
    ]
    facts_df = create_dataframe(spark, records, "observations").drop("loaded_at")
    facts_df = facts_df.selectExpr("*", "cast(date AS timestamp_ntz) AS loaded_at")
    locations_df = create_dataframe(
        spark, [{"info_id": 1, "location": "A", "continent": "B"}], "location_info"
    )
    root = {
        "node_id": 0,
        "node_depth": 0,
        "feature": "total_cases",
        "yes_id": 1,
        "no_id": 1,
        "missing_id": 1,
    }
    leaf = {
        "node_id": 1,
        "node_depth": 1,
        "feature": "",
        "is_leaf": True,
        "leaf_value": 1.0,
    }
    model = TreeEnsemble.load(
        create_dataframe(
            spark, [node | {"threshold": 0.0} for node in (root, leaf)], "model_nodes"
        )
    )
    with session_settings(
        spark,
        {SMALL_INPUT_BYTES_KEY: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        result_df = rescoring.scores_as_known(
            facts_df, locations_df, model, start_date, end_date
        )
        actual_rows = sorted(
            (row.run_date, row.obs_id, row.new_cases_avg_3g, row.actual)
            for row in result_df.collect()
        )
    latest_id_by_date = {
        start_date + timedelta(days=offset): offset + 801
        for offset in range((end_date - start_date).days + 1)
    }
    assert actual_rows == [
        (day, obs_id, obs_id - 1, obs_id + 1)
        for day, obs_id in latest_id_by_date.items()
    ]
    assert (
        0
        < count_shuffled_wide_rows(result_df._jdf.queryExecution().executedPlan())
        <= 2 * len(set(latest_id_by_date.values()))
    )
