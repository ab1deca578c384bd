"""Tests for the tables that maintenance jobs write in addition to their returned reports."""

import json
from datetime import date
from unittest import mock

import pytest

from epiloom.operators.panel import current_locations
from epiloom.operators.profiling import cast_with_failures
from epiloom.plans import maintenance
from epiloom.queries.catalog import QUERIES
from epiloom.queries.common_sql import MEASURE_LIST, TYPED
from epiloom.schema import DECLARED_COLUMNS, MEASURES
from epiloom.sources.inputs import read_input
from epiloom.sources.table import Table
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    stopping_at,
)


@pytest.fixture
def observations(spark, awkward_dir):
    return read_input(spark, awkward_dir, "observations")


@pytest.fixture
def records(spark, awkward_dir):
    return read_input(spark, awkward_dir, "raw_locations")


@pytest.fixture
def tables(spark, tmp_path):
    return Table.by_month(spark, str(tmp_path / "main")), Table(
        spark, str(tmp_path / "aside")
    )


def test_valid_rows_are_cast_and_invalid_rows_are_quarantined_unchanged(
    observations, tables, awkward_dir
):
    clean_table, quarantine_table = tables
    maintenance.quarantine_invalid_facts(observations, clean_table, quarantine_table)
    invalid_filter = (
        f"obs_id IN (SELECT obs_id FROM ({get_reference_sql('quarantine_bad_values')}))"
    )
    assert_same_rows(
        quarantine_table.read(),
        run_sql(awkward_dir, f"FROM observations WHERE {invalid_filter}"),
    )
    expected = run_sql(
        awkward_dir, f"WITH {TYPED} FROM typed WHERE NOT {invalid_filter}"
    )
    assert_same_rows(clean_table.read().select(*expected.column_names), expected)


def test_strict_cast_evaluates_one_regex_per_column(observations):
    assert get_physical_plan(cast_with_failures(observations)).count("RLIKE") == len(
        ["date", *MEASURES]
    )


def test_compaction_accounts_for_every_row(observations, tables):
    current_table, quarantine_table = tables
    maintenance.compact_facts(observations, current_table, quarantine_table)
    assert (
        current_table.read().groupBy().sum("stored_rows").first()[0]
        + quarantine_table.read().count()
        == observations.count()
    )
    assert (
        quarantine_table.read().columns == observations.columns
        and "remark" in current_table.read().columns
    )


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, observations, records, tables, awkward_dir
):
    facts_table = tables[0].replace(maintenance.current_facts(observations))
    with stopping_at(facts_table):
        maintenance.merge_download(records, facts_table)
    facts_table = Table.by_month(spark, facts_table.path)
    expected = run_sql(awkward_dir, get_reference_sql("upsert_revised_facts"))
    assert_same_rows(
        maintenance.merge_download(records, facts_table).select(*expected.column_names),
        expected,
    )

    folders_before = facts_table.folders()
    actions_df = (
        maintenance.merge_download(records, facts_table).select("action").distinct()
    )
    assert collect_sorted_rows(actions_df) == [("kept",), ("unchanged",)]
    assert facts_table.folders() == folders_before


def test_merge_locations_is_idempotent(spark, records, tables, awkward_dir):
    locations_table = tables[1].replace(
        current_locations(read_input(spark, awkward_dir, "location_info"))
    )
    first_run_df = maintenance.merge_locations(records, locations_table)
    second_run_df = maintenance.merge_locations(records, locations_table)
    assert_same_rows(second_run_df.drop("action"), first_run_df.drop("action"))
    assert second_run_df.filter("action IN ('inserted', 'updated')").isEmpty()


def test_backfill_preserves_existing_rows_and_is_idempotent(
    observations, records, tables
):
    facts_table = tables[1].replace(observations)
    added_df = maintenance.backfill(records, facts_table)
    assert (
        not added_df.isEmpty() and maintenance.backfill(records, facts_table).isEmpty()
    )
    assert_same_rows(facts_table.read().dropna(subset="obs_id"), observations)
    assert_same_rows(
        facts_table.read().filter("obs_id IS NULL").select(*DECLARED_COLUMNS),
        added_df.drop("kind"),
    )


def test_malformed_documents_are_quarantined_without_duplicates(
    spark, tables, awkward_dir
):
    aligned_df = maintenance.align_to_declared(
        read_input(spark, awkward_dir, "fact_documents"), ["absent"], tables[1]
    )
    assert aligned_df.columns == ["doc_id", "absent"]
    malformed_sql = f"SELECT DISTINCT * FROM fact_documents ANTI JOIN ({get_reference_sql('align_documents')}) USING (doc_id)"
    assert_same_rows(tables[1].read(), run_sql(awkward_dir, malformed_sql))


@pytest.mark.parametrize("tables_in", ["awkward_dir", "sample_dir", "empty_dir"])
def test_json_export_round_trip_is_lossless(spark, request, tables_in):
    data_dir = request.getfixturevalue(tables_in)
    exported = QUERIES["export_json_documents"](spark, data_dir).toArrow()
    expected_sql = f"""WITH {TYPED} SELECT obs_id, location, date, tests_units, remark, {MEASURE_LIST}
                   FROM typed JOIN (SELECT obs_id, remark FROM observations) USING (obs_id)"""
    assert collect_sorted_rows(
        exported.drop_columns(["field_count", "document"])
    ) == collect_sorted_rows(run_sql(data_dir, expected_sql))
    for row in exported.to_pylist():
        document = json.loads(row.pop("document"))
        field_count = row.pop("field_count")
        row["date"] = row["date"] and row["date"].isoformat()
        assert document == {
            name: value for name, value in row.items() if value is not None
        }
        assert field_count == len(document)


def count_wide_row_shuffles(df) -> int:
    """Count shuffles that carry full rows as columns, a struct, or a max_by/min_by aggregation buffer."""
    exchanges = [
        node for node in get_physical_plan(df).split("\n\n") if ") Exchange" in node
    ]
    wide_row_markers = ("total_cases#", "old#", "new#", "valueWithExtremum")
    return sum(any(marker in node for marker in wide_row_markers) for node in exchanges)


def test_compaction_and_merge_shuffle_each_wide_input_once(
    spark, observations, as_if_large
):
    current_table = mock.Mock(spark=spark)
    maintenance.compact_facts(observations, current_table, mock.Mock())
    assert count_wide_row_shuffles(current_table.replace.call_args.args[0]) == 1
    merged_df = maintenance.merged_with_actions(
        observations, observations.filter("obs_id > 0"), ["obs_id"]
    )
    assert count_wide_row_shuffles(merged_df) == 2


def test_merge_does_not_read_unaffected_partitions(spark, tables, tmp_path):
    schema = "location string, date date, new_cases double"
    april = date(2021, 4, 1)
    may = date(2021, 5, 1)
    facts_table = tables[0].replace(
        create_dataframe(spark, [("Alba", april, 1.0), ("Alba", may, 2.0)], schema)
    )
    for file in list_data_files(tmp_path):
        if file.parent.name.endswith("2021-04"):
            file.write_bytes(b"damaged on purpose")
    maintenance.merge_rows(
        create_dataframe(spark, [("Alba", may, 3.0)], schema),
        facts_table,
        ["location", "date"],
    )
    assert_same_rows(facts_table.read(["2021-05"]), [("Alba", may, 3.0)])
