"""End-to-end CLI tests that run commands in sequence, each on the output of earlier ones."""

import pytest

from epiloom.cli import main
from epiloom.sources.table import Table
from tests.support import assert_same_rows, run_sql, get_reference_sql


def run(command: str) -> None:
    main(command.split())


def test_pipeline_loads_trains_and_scores_end_to_end(
    spark, awkward_dir, tmp_path, caplog
):
    store_arg = f"--store {tmp_path}/store"
    run(f"load --feed-table {awkward_dir}/feed_files.parquet {store_arg}")
    run(
        f"load --feed-table {awkward_dir}/feed_files.parquet {store_arg} --date 2021-5-3"
    )
    run(f"explore {store_arg} --out {tmp_path}/report")
    run(
        f"train {store_arg} --model {tmp_path}/model --trees 10 --max-depth 2 --test-start 2022-03-31"
    )
    run(f"tune {store_arg} --out {tmp_path}/grid --trees 5 --rates 0.1 --depths 1 2")
    run(f"score {store_arg} --model {tmp_path}/model --out {tmp_path}/scores")
    score_count = Table(spark, f"{tmp_path}/scores", file_format="json").read().count()
    run(
        f"score {store_arg} --model {tmp_path}/model --out {tmp_path}/scores --date 2022-11-07"
    )

    assert (
        Table(spark, f"{tmp_path}/scores", file_format="json").read().count()
        == score_count
        > 0
    )
    assert (
        Table(spark, f"{tmp_path}/report").read().select("section").distinct().count()
        == 8
    )
    assert Table(spark, f"{tmp_path}/grid").read().count() == 10
    assert all(
        message in caplog.text
        for message in ("rejected as malformed", "R-squared on", "best settings")
    )

    model_arg = f"--model {tmp_path}/model"
    feed_arg = f"--feed-table {awkward_dir}/feed_files.parquet"
    run(f"forecast {store_arg} {model_arg} --out {tmp_path}/week")
    run(f"refresh {store_arg} {model_arg} --out {tmp_path}/refreshed")
    run(
        f"load-and-score {feed_arg} {store_arg} {model_arg} --out {tmp_path}/loaded --run second"
    )
    for table_name, file_format in (
        ("week", "parquet"),
        ("refreshed", "parquet"),
        ("loaded", "json"),
    ):
        assert (
            Table(spark, f"{tmp_path}/{table_name}", file_format=file_format)
            .read()
            .first()
            .score
            is not None
        )
    (scaled_nodes_path,) = (tmp_path / "model").glob("*/nodes")
    with pytest.raises(ValueError, match="load a trained model as a whole"):
        run(f"forecast {store_arg} --nodes {scaled_nodes_path} --out {tmp_path}/week")


def test_load_and_score_with_node_table(spark, awkward_dir, tmp_path):
    input_args = f"--feed-table {awkward_dir}/feed_files.parquet --nodes {awkward_dir}/model_nodes.parquet"
    run(
        f"load-and-score {input_args} --store {tmp_path}/store --out {tmp_path}/scores --run first"
    )
    expected = run_sql(awkward_dir, get_reference_sql("feed_to_scores"))
    scores_df = Table(spark, f"{tmp_path}/scores", file_format="json").read()
    assert_same_rows(scores_df.select(*expected.column_names), expected)


def test_validate_replay_and_backtest(spark, awkward_dir, tmp_path):
    run(f"validate --feed-table {awkward_dir}/feed_files.parquet --store {tmp_path}")
    run(f"replay --data {awkward_dir} --store {tmp_path}")
    run(
        f"backtest --store {tmp_path} --out {tmp_path}/errors --test-start 2022-10-01 --trees 3 --max-depth 1"
    )
    assert not Table(spark, f"{tmp_path}/rejected_files").read().isEmpty()
    assert Table(spark, f"{tmp_path}/errors").read().first().model_rmse > 0


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        ("compact", "facts", "compact_fact_store"),
        ("merge", "current_facts", "upsert_revised_facts"),
        ("forecast --nodes {data}/model_nodes.parquet", "", "recursive_week_forecast"),
    ],
)
def test_command_is_idempotent(spark, awkward_dir, tmp_path, command, table, query):
    expected = run_sql(
        awkward_dir,
        f"SELECT COLUMNS(lambda name: name <> 'action') FROM ({get_reference_sql(query)})",
    )
    for _ in range(2):
        run(f"{command.format(data=awkward_dir)} --data {awkward_dir} --out {tmp_path}")
        assert_same_rows(
            Table(spark, str(tmp_path / table)).read().select(*expected.column_names),
            expected,
        )


def test_query_command_writes_result_table(spark, awkward_dir, tmp_path):
    run(f"query contiguous_folds --data {awkward_dir} --out {tmp_path}")
    assert_same_rows(
        Table(spark, str(tmp_path)).read(),
        run_sql(awkward_dir, get_reference_sql("contiguous_folds")),
    )


def test_invalid_date_exits_without_writing_output(tmp_path):
    with pytest.raises(SystemExit):
        run(
            f"load --files {tmp_path}/feed.json --store {tmp_path}/store --date 2021-02-30"
        )
    assert not list(tmp_path.iterdir())
