"""Queries that validate, compact, upsert, scan and export the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators.auditing import build_revision_history, audit_series
from epiloom.operators.columns import typed
from epiloom.operators.panel import DAY_KEY, current_locations
from epiloom.operators.profiling import profile_cardinality
from epiloom.plans import maintenance
from epiloom.queries.common import new_table
from epiloom.schema import (
    DECLARED_COLUMNS,
    MEASURES,
    REPORTED_COLUMNS,
    SCORING_END,
    STATIC_COLUMNS,
    TEST_START,
)
from epiloom.sources.documents import detect_key_drift, parse_documents
from epiloom.sources.inputs import (
    get_declared_column_names,
    read_input,
    read_inputs,
    read_input_all_columns,
)


def quarantine_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the facts into typed and quarantine tables and return every value that fails to parse."""
    observations = read_input_all_columns(spark, data_dir, "observations")
    return maintenance.quarantine_invalid_facts(
        observations, new_table(spark, "facts"), new_table(spark, "quarantine")
    )


def compact_fact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only facts to the latest row per location and date."""
    current_table = new_table(spark, "current_facts", month_of="date")
    maintenance.compact_facts(
        read_input_all_columns(spark, data_dir, "observations"),
        current_table,
        new_table(spark, "unplaced"),
    )
    return current_table.read().select(
        *DAY_KEY, "obs_id", "stored_rows", "versions", "tests_units", *MEASURES
    )


def upsert_revised_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new download into the current facts and return the merge action per location and date."""
    observations, records = read_inputs(
        spark, data_dir, "observations", "raw_locations"
    )
    facts = new_table(spark, "current_facts", month_of="date").replace(
        maintenance.current_facts(observations)
    )
    output_columns = [
        "action",
        "total_cases",
        "new_cases",
        "total_deaths",
        "new_deaths",
        "tests_units",
    ]
    return maintenance.merge_download(records, facts).select(*DAY_KEY, *output_columns)


def upsert_location_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new download into the current locations and return the merge action per location."""
    location_info, records = read_inputs(
        spark, data_dir, "location_info", "raw_locations"
    )
    locations = new_table(spark, "current_locations").replace(
        current_locations(location_info)
    )
    return maintenance.merge_locations(records, locations).select(
        "location", "action", "continent", *STATIC_COLUMNS
    )


def backfill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing days from a download into a copy of the facts and return the inserted rows."""
    facts = new_table(spark, "facts").replace(
        read_input_all_columns(spark, data_dir, "observations")
    )
    inserted = maintenance.backfill(read_input(spark, data_dir, "raw_locations"), facts)
    return typed(inserted.select(*DAY_KEY, "kind", "total_cases", "new_cases"))


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    first: str = TEST_START.isoformat(),
    last: str = SCORING_END.isoformat(),
) -> DataFrame:
    """Return the declared columns of the stored facts within an inclusive range of date strings."""
    return maintenance.scan_dates(
        read_input(spark, data_dir, "observations"), first, last
    )


def export_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts as typed JSON Lines and return each document with its round-tripped values."""
    documents = new_table(spark, "documents", file_format="json")
    return maintenance.export_documents(
        read_input(spark, data_dir, "observations"), documents
    )


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project schemaless fact documents onto exactly the declared columns."""
    documents, declared = read_inputs(
        spark, data_dir, "fact_documents", "declared_columns"
    )
    return maintenance.align_to_declared(
        documents, get_declared_column_names(declared), new_table(spark, "unreadable")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per date, the declared columns absent from every document and any undeclared keys."""
    documents, declared = read_inputs(
        spark, data_dir, "fact_documents", "declared_columns"
    )
    return detect_key_drift(
        parse_documents(documents), get_declared_column_names(declared)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each declared column."""
    return profile_cardinality(
        read_input(spark, data_dir, "observations"), DECLARED_COLUMNS
    )


def audit_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps, negative daily values, decreasing totals and mismatches between totals and daily values."""
    return audit_series(read_input(spark, data_dir, "observations"))


def fact_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 report history and return each version's changed columns and validity interval."""
    history = build_revision_history(read_input(spark, data_dir, "observations"))
    return (
        new_table(spark, "revisions", month_of="date")
        .replace(history)
        .read()
        .drop(*REPORTED_COLUMNS)
    )
