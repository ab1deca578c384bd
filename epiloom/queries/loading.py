"""Queries for ingesting, flattening and profiling feed files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    desc_nulls_last,
    isnotnull,
    lit,
    map_entries,
    size,
    sort_array,
    when,
)

from epiloom.functions.parsing import parse_finite_number, parse_run_date, parse_long
from epiloom.operators.columns import fill_missing_category, typed
from epiloom.operators.flatten import (
    SOURCE_ORDER,
    STORED_ORDER,
    entries_to_facts,
    explode_entries,
    unpivot_facts,
    flatten,
    summarize_key_usage,
    location_rows,
    select_entry_keys,
    entry_with_location,
)
from epiloom.operators.ranking import rank_top_n
from epiloom.plans import loading
from epiloom.plans.exploration import peak_locations
from epiloom.queries.common import new_store, new_table
from epiloom.schema import LOCATION_COLUMNS
from epiloom.sources.feed import explode_feed_records, infer_field_types, parse_feed
from epiloom.sources.inputs import read_input, read_inputs

RUN_DATE = date(2021, 5, 3)


def ingest_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed files into empty fact and location tables, and return the stored facts."""
    store = new_store(spark)
    loading.load_feed(read_input(spark, data_dir, "feed_files"), store)
    return loading.select_declared_columns(store.facts.read())


def ingest_daily_load(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE.isoformat()
) -> DataFrame:
    """Load one date from full-history feed files and return the facts stored for that date.

    A malformed ``run_date`` raises ValueError before anything is read.
    """
    load_date = parse_run_date(run_date)
    store = new_store(spark)
    loading.load_feed(read_input(spark, data_dir, "feed_files"), store, load_date)
    return loading.select_declared_columns(
        loading.read_facts_for_date(store, load_date)
    )


def replay_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the queued initial and daily load requests, and return the row counts written by each run."""
    return loading.replay_runs(
        *read_inputs(spark, data_dir, "run_requests", "raw_locations"), new_store(spark)
    )


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed file's validation status and write invalid files to a quarantine table."""
    return loading.validate_files(
        read_input(spark, data_dir, "feed_files"), new_table(spark, "rejected_files")
    )


def append_loads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run an initial and a daily load in append mode, and return row and location counts by date."""
    records = read_input(spark, data_dir, "raw_locations")
    store = new_store(spark)
    loading.load_records(records, store, append=True)
    loading.load_records(records, store, run_date, append=True)
    location_counts = (
        store.facts.read().groupBy(fill_missing_category("date"), "location").count()
    )
    return location_counts.groupBy("date").agg(
        F.sum("count").alias("stored_rows"), F.count("location").alias("locations")
    )


def append_changing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yearly batches with schema evolution, and return non-null counts by year and column."""
    return loading.load_by_year(
        read_input(spark, data_dir, "raw_locations"), new_table(spark, "facts")
    )


def extract_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per feed record, with population cast to long."""
    records = explode_feed_records(
        parse_feed(read_input(spark, data_dir, "feed_files"))
    )
    records = typed(
        records.withColumn("population", parse_long("population")), keep=["population"]
    )
    stored_records = new_table(spark, "records").replace(records).read()
    return stored_records.select(
        "record_id.file_id", *LOCATION_COLUMNS, array_size("data").alias("entries")
    )


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types observed for each feed field and infer a common type."""
    return infer_field_types(read_input(spark, data_dir, "feed_files"))


def explode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode nested reports into rows, emitting one row with ``entry_no`` 0 for a record without reports."""
    entries = explode_entries(
        read_input(spark, data_dir, "raw_locations"), keep_empty=True
    )
    with_key_count = entries.withColumn(
        "key_count", when(isnotnull("entry"), size("entry"))
    )
    observations = select_entry_keys(
        with_key_count, [*SOURCE_ORDER, "location", "key_count"], ["date", "new_cases"]
    )
    return observations.select(
        *SOURCE_ORDER, "location", "date", "new_cases", "key_count"
    )


def tag_observation_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parent record's location into each nested report, and return key and value arrays sorted by key."""
    entries = explode_entries(read_input(spark, data_dir, "raw_locations"))
    pairs = entries.select(
        *SOURCE_ORDER, sort_array(map_entries(entry_with_location())).alias("pairs")
    )
    return pairs.selectExpr(
        *SOURCE_ORDER, "pairs.key AS entry_keys", "pairs.value AS entry_values"
    )


def discover_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts and the date range for each key in the nested reports."""
    return summarize_key_usage(
        explode_entries(read_input(spark, data_dir, "raw_locations"))
    )


def widen_discovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports with one column per discovered key, and return the non-null values in long format."""
    wide_table = new_table(spark, "wide_facts").replace(
        flatten(read_input(spark, data_dir, "raw_locations"))
    )
    return unpivot_facts(wide_table.read(), STORED_ORDER).withColumnsRenamed(
        dict(zip(STORED_ORDER, SOURCE_ORDER))
    )


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension from records with a non-null location, excluding nested reports."""
    return (
        new_table(spark, "locations")
        .replace(location_rows(read_input(spark, data_dir, "raw_locations")))
        .read()
    )


def peak_rolling_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten feed locations by peak three-row rolling mean of new cases."""
    return peak_locations(read_input(spark, data_dir, "raw_locations"))


def top_death_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top reports by total deaths under both lexicographic and numeric ordering."""
    facts = entries_to_facts(
        read_input(spark, data_dir, "raw_locations"), ["date", "total_deaths"]
    )
    facts = facts.withColumnRenamed("total_deaths", "total_deaths_text")
    facts = facts.withColumn("total_deaths", parse_finite_number("total_deaths_text"))

    def get_top_rows(ordering: str, sort_column: str) -> DataFrame:
        ranked = rank_top_n(facts, [desc_nulls_last(sort_column), *SOURCE_ORDER], count)
        return ranked.select(lit(ordering).alias("ordering"), "*")

    return get_top_rows("text", "total_deaths_text").unionByName(
        get_top_rows("number", "total_deaths")
    )
