"""Tests for output tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from epiloom.sources import storage
from epiloom.sources.table import Table
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_dataframe,
    stopping_at,
)

DAILY_CASES_SCHEMA = "date string, cases int"
ROWS = [("2021-04-30", 1), ("2021-05-02", 2), ("2021-05-03", 3), (None, 4)]


@pytest.fixture
def table(spark, tmp_path):
    return Table.by_month(spark, str(tmp_path)).replace(
        create_dataframe(spark, ROWS, DAILY_CASES_SCHEMA)
    )


def reopen_table(table: Table) -> Table:
    return Table.by_month(table.spark, table.path)


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_interrupted_write_preserves_previous_snapshot(spark, table):
    with stopping_at(table):
        table.replace(create_dataframe(spark, [("2022-01-01", 9)], DAILY_CASES_SCHEMA))
    assert_same_rows(reopen_table(table).read(), ROWS)


def test_replace_retains_old_files_for_existing_readers(spark, table, tmp_path):
    snapshot_df = table.read()
    files_before = list_data_files(tmp_path)
    table.replace(snapshot_df.filter("cases = 1"))
    assert files_before < list_data_files(tmp_path)
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(reopen_table(table).read(), ROWS[:1])


def test_replace_where_with_empty_input_deletes_matching_rows(spark, table):
    april_folders = table.folders(["2021-04"])
    table.replace_where(
        create_dataframe(spark, [], DAILY_CASES_SCHEMA),
        col("date") == "2021-05-03",
        ["2021-05"],
    )
    assert_same_rows(table.read(), [*ROWS[:2], ROWS[3]])
    assert table.folders(["2021-04"]) == april_folders


def test_inserting_then_overwriting_date_does_not_rewrite_other_dates(spark, table):
    folders_before = set(table.folders())
    for cases in (5, 6):
        table.replace_where(
            create_dataframe(spark, [("2021-05-04", cases)], DAILY_CASES_SCHEMA),
            col("date") == "2021-05-04",
            ["2021-05"],
        )
        assert_same_rows(table.read(), [*ROWS, ("2021-05-04", cases)])
        assert folders_before < set(table.folders())


def test_upsert_rewrites_only_affected_partitions(spark, table):
    april_folders = table.folders(["2021-04"])
    table.upsert(
        create_dataframe(
            spark, [("2021-05-03", 30), ("2021-06-01", 5)], DAILY_CASES_SCHEMA
        ),
        ["date"],
    )
    assert_same_rows(
        table.read(), [*ROWS[:2], ("2021-05-03", 30), ("2021-06-01", 5), ROWS[3]]
    )
    assert table.folders(["2021-04"]) == april_folders


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(
        create_dataframe(spark, [("2021-05-04", "x")], "date string, `a.b/c` string")
    )
    assert_same_rows(
        reopen_table(table).read(),
        [*((*row, None) for row in ROWS), ("2021-05-04", None, "x")],
    )
    with pytest.raises(ValueError, match="stored as int"):
        table.append(
            create_dataframe(spark, [("2021-05-04", "x")], "date string, cases string")
        )


def test_append_is_idempotent_per_batch_id(spark, table):
    batch_df = create_dataframe(spark, [("2021-05-04", 7)], DAILY_CASES_SCHEMA)
    table.append(batch_df, batch_id=0)
    assert_same_rows(
        reopen_table(table).append(batch_df, batch_id=0).read(),
        [*ROWS, ("2021-05-04", 7)],
    )


def test_stale_writer_fails_after_concurrent_commit(spark, table):
    reopen_table(table).append(create_dataframe(spark, ROWS, DAILY_CASES_SCHEMA))
    with pytest.raises(RuntimeError, match="another job"):
        table.append(create_dataframe(spark, ROWS, DAILY_CASES_SCHEMA))


def test_scratch_scope_uses_shared_storage_and_cleans_up_on_exit(spark):
    def get_scratch_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parents[1]

    outer_dir = get_scratch_dir(storage.materialize(spark.range(3)))
    with storage.scratch_scope(spark):
        scoped_dir = get_scratch_dir(storage.materialize(spark.range(3)))
        assert scoped_dir.parent == Path(urlparse(storage.shared_folder(spark)).path)
    assert outer_dir.exists() and not scoped_dir.exists()


def test_local_folder_is_rejected_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage._local_folder("yarn")
