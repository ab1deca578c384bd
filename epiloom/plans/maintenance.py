"""Table maintenance jobs: validation, compaction, upserts, backfills and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from epiloom.operators.columns import align_columns, typed
from epiloom.operators.flatten import SOURCE_ORDER, entries_to_facts, select_entry_keys
from epiloom.operators.panel import (
    DAY_KEY,
    LOAD_ORDER,
    current_locations,
    has_location_and_date,
    filter_valid_facts,
    reports,
)
from epiloom.operators.profiling import (
    CAST_FAILURE_COLUMN,
    find_cast_failures,
    cast_with_failures,
)
from epiloom.operators.ranking import latest_per_key
from epiloom.schema import DECLARED_COLUMNS, FACT_COLUMNS, MEASURES
from epiloom.session import run_in_parallel
from epiloom.sources.documents import parse_documents
from epiloom.sources.sizes import repartition_if_small
from epiloom.sources.storage import materialize
from epiloom.sources.table import Table


def quarantine_invalid_facts(
    observations: DataFrame, clean_table: Table, quarantine: Table
) -> DataFrame:
    """Cast and store valid facts, quarantine the rest unchanged, and return the values that failed to cast.

    The facts are read and cast once, then routed to the two tables.
    """
    validated = materialize(
        cast_with_failures(repartition_if_small(observations, "obs_id"))
    )
    writes = [
        lambda: clean_table.replace(
            validated.filter(isnull(CAST_FAILURE_COLUMN)).drop(CAST_FAILURE_COLUMN)
        ),
        lambda: quarantine.replace(
            validated.filter(isnotnull(CAST_FAILURE_COLUMN)).select(
                f"{CAST_FAILURE_COLUMN}.*"
            )
        ),
    ]
    run_in_parallel(clean_table.spark, writes)
    return find_cast_failures(quarantine.read())


def compact_facts(
    observations: DataFrame, current_table: Table, quarantine: Table
) -> None:
    """Cast and store the latest row per location and date, and quarantine rows missing either key.

    ``stored_rows`` is the row count before deduplication and ``versions`` is the distinct row count.
    Versions are counted from content hashes, so the wide rows are shuffled only once.
    """
    valid_facts = repartition_if_small(filter_valid_facts(observations), *DAY_KEY)
    content_hash = unhex(sha2(to_json(array(*DECLARED_COLUMNS)), 256)).alias("content")
    version_counts = (
        valid_facts.select(*DAY_KEY, content_hash)
        .distinct()
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("versions"))
    )
    latest_facts = latest_per_key(
        valid_facts, DAY_KEY, LOAD_ORDER, stored_rows=count("*")
    ).join(version_counts, list(DAY_KEY))
    writes = [
        lambda: current_table.replace(typed(latest_facts)),
        lambda: quarantine.replace(observations.filter(~has_location_and_date())),
    ]
    run_in_parallel(current_table.spark, writes)


def current_facts(observations: DataFrame) -> DataFrame:
    """Return the latest stored report per location and date, with typed columns."""
    return reports(observations, ids=LOAD_ORDER, newest_only=True).select(*FACT_COLUMNS)


def merge_download(records: DataFrame, facts: Table) -> DataFrame:
    """Upsert a download into the current facts table and return the table with each row's ``action``."""
    incoming = reports(entries_to_facts(records), ids=SOURCE_ORDER, newest_only=True)
    return merge_rows(incoming.select(*FACT_COLUMNS), facts, DAY_KEY)


def merge_locations(records: DataFrame, locations: Table) -> DataFrame:
    """Upsert a download into the current locations table and return the table with each row's ``action``."""
    return merge_rows(
        current_locations(records, version="record_id"), locations, ["location"]
    )


def merge_rows(incoming: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
    """Upsert incoming rows, which must be unique per key, replacing matched rows in full.

    Returns the merged table, where ``action`` is 'inserted', 'updated', 'unchanged' or 'kept'. Only
    partitions with incoming rows are joined, in a single join, and only those with an inserted or
    updated row are rewritten, so repeating a merge writes no rows.
    """
    incoming = materialize(incoming)
    affected_partitions = table.partitions_of(incoming)
    unaffected_rows = table.read(
        name for name in table.partitions if name not in affected_partitions
    )
    merged = materialize(
        merged_with_actions(table.read(affected_partitions), incoming, keys)
    )
    changed_partitions = table.partitions_of(
        merged.filter(col("action").isin("inserted", "updated"))
    )
    table.replace_partitions(merged.drop("action"), changed_partitions)
    return merged.unionByName(unaffected_rows.withColumn("action", lit("kept")))


def merged_with_actions(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, preferring incoming rows, and label each row with its merge ``action``."""
    values = struct(*[name for name in incoming.columns if name not in keys])
    old = existing.select(*keys, values.alias("old"))
    new = incoming.select(*keys, values.alias("new"))
    joined = old.join(new, list(keys), "full")
    action = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("merged", coalesce("new", "old")).select(
        *keys, "merged.*", action.alias("action")
    )


def backfill(records: DataFrame, facts: Table) -> DataFrame:
    """Append downloaded facts whose (location, date) is missing from the table, leaving existing rows unchanged.

    Returns the appended facts, where ``kind`` is each row's position relative to its location's
    stored history: 'new_location', 'before', 'after' or 'gap'.
    """
    candidates = latest_per_key(
        filter_valid_facts(entries_to_facts(records)), DAY_KEY, SOURCE_ORDER
    )
    existing_keys = filter_valid_facts(facts.read()).select(*DAY_KEY).distinct()
    date_ranges = existing_keys.groupBy("location").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    kind = (
        when(isnull("first"), "new_location")
        .when(col("date") < col("first"), "before")
        .when(col("date") > col("last"), "after")
        .otherwise("gap")
    )
    # Both sides have at most one row per location and date, so the join keys are not skewed.
    missing = candidates.join(existing_keys, list(DAY_KEY), "left_anti").join(
        date_ranges, "location", "left"
    )
    missing = materialize(missing.select(*DECLARED_COLUMNS, kind.alias("kind")))
    facts.append(missing.drop("kind"))
    return missing


def scan_dates(facts: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Return the declared columns of facts with a date string from ``start_date`` to ``end_date``, inclusive."""
    return align_columns(
        facts.filter(col("date").between(start_date, end_date)), DECLARED_COLUMNS
    )


def export_documents(observations: DataFrame, documents: Table) -> DataFrame:
    """Export typed facts as JSON Lines, omitting null fields, then read back and return the documents."""
    columns = ["obs_id", "location", "date", "tests_units", "remark", *MEASURES]
    documents.replace(
        typed(repartition_if_small(align_columns(observations, columns), "obs_id"))
    )
    lines = documents.spark.read.text(documents.folders())
    parsed = lines.select(
        from_json("value", documents.schema, {"mode": "FAILFAST"}).alias("fact"),
        "value",
    )
    field_count = array_size(json_object_keys("value")).alias("field_count")
    return parsed.select("fact.*", field_count, col("value").alias("document"))


def align_to_declared(
    documents: DataFrame, declared_columns: Sequence[str], quarantine: Table
) -> DataFrame:
    """Project parsed documents onto ``declared_columns`` and quarantine those that fail to parse."""
    parsed = parse_documents(documents)
    parsed = materialize(parsed.withColumn("doc", when(isnull("entry"), col("doc"))))
    quarantine.replace(parsed.filter(isnull("entry")).drop("entry"))
    return select_entry_keys(
        parsed.filter(isnotnull("entry")), ["doc_id"], declared_columns
    )
