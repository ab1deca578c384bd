"""Jobs that load downloads into the fact and location tables.

A download always contains the full history. An initial load stores all of it; a daily load stores
only the facts for its run date and does not write locations.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date

from epiloom.functions.parsing import parse_entry_date, parse_run_date, quoted
from epiloom.operators.columns import align_columns, typed
from epiloom.operators.flatten import (
    STORED_ORDER,
    discover_keys,
    explode_entries,
    unpivot_facts,
    flatten,
    get_column_key_mapping,
    location_rows,
    pivot_entries,
)
from epiloom.plans.store import Store
from epiloom.schema import DECLARED_COLUMNS, FACT_COLUMNS
from epiloom.session import run_in_parallel, create_small_dataframe
from epiloom.sources.feed import (
    count_contents,
    explode_feed_records,
    filter_entries_by_date,
    parse_feed,
    rejected_files,
)
from epiloom.sources.storage import materialize
from epiloom.sources.table import Table

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = (
    "run_id bigint, mode string, run_date date, fact_rows bigint, location_rows bigint"
)


def load_feed(
    files: DataFrame, store: Store, run_date: date | None = None, append: bool = False
) -> None:
    """Load downloaded feed files and upsert invalid ones into ``store.rejected_files``.

    The JSON is parsed once; a daily load filters to its run date before anything is written.
    """
    parsed = parse_feed(files)
    parsed = materialize(
        filter_entries_by_date(parsed, run_date.isoformat()) if run_date else parsed
    )

    def report_rejected() -> None:
        rejected = rejected_files(parsed)
        store.rejected_files.upsert(rejected, ["file_id"])
        for verdict, count in sorted(rejected.groupBy("verdict").count().collect()):
            log.warning(
                "%d files rejected as %s; see %s",
                count,
                verdict,
                store.rejected_files.path,
            )

    run_in_parallel(
        store.spark,
        [
            report_rejected,
            lambda: load_records(explode_feed_records(parsed), store, run_date, append),
        ],
    )


def load_records(
    records: DataFrame, store: Store, run_date: date | None = None, append: bool = False
) -> None:
    """Load parsed records, creating a fact column for every key found in their entries.

    By default a run overwrites existing data for its dates, so it is idempotent and safe to restart.
    With ``append`` it only adds rows, so a rerun creates duplicates.
    """
    entries = explode_entries(records)
    if run_date:
        entries = entries.filter(col("entry")["date"] == run_date.isoformat())
    facts = pivot_entries(entries, discover_keys(entries), store.facts.schema)
    _store_run(facts, location_rows(records), store, run_date, append)


def _store_run(
    facts: DataFrame,
    locations: DataFrame,
    store: Store,
    run_date: date | None,
    append: bool,
) -> None:
    if run_date is None:
        write = Table.append if append else Table.replace
        run_in_parallel(
            store.spark,
            [
                lambda: write(store.facts, facts),
                lambda: write(store.locations, locations),
            ],
        )
        return
    is_run_date = col("date") == run_date.isoformat()
    if append:
        store.facts.append(facts.filter(is_run_date))
    else:
        store.facts.replace_where(
            facts.filter(is_run_date), is_run_date, [run_date.isoformat()[:7]]
        )


def read_facts_for_date(store: Store, day: date) -> DataFrame:
    """Read the facts for one date, scanning only its month partition."""
    return store.facts.read([day.isoformat()[:7]]).filter(
        col("date") == day.isoformat()
    )


def select_declared_columns(facts: DataFrame) -> DataFrame:
    """Select the declared fact columns, cast the measures and count non-null undeclared values in ``other_values``."""
    undeclared_columns = [
        quoted(name)
        for name in facts.columns
        if name not in {*DECLARED_COLUMNS, *STORED_ORDER}
    ]
    with_counts = facts.withColumn(
        "other_values",
        expr(f"array_size(array_compact(array({', '.join(undeclared_columns)})))"),
    )
    return typed(
        align_columns(with_counts, [*FACT_COLUMNS, "other_values"]), keep=["date"]
    )


def replay_runs(
    requests: DataFrame, records: DataFrame, store: Store, block_runs: int = 1000
) -> DataFrame:
    """Process load requests in ``run_id`` order and return the log of all completed runs.

    A run is logged after its tables are written, and logged runs are skipped, so an interrupted replay
    resumes at the first incomplete run. Requests are fetched in batches of ``block_runs`` to support
    queues of any length, and all daily runs in a batch share one pass over the download.
    """
    if store.load_runs.exists:
        requests = requests.join(store.load_runs.read(), "run_id", "left_anti")
    queue = pending = requests.select("run_id", "date_arg")
    while batch := pending.orderBy("run_id").take(block_runs):
        _replay_block(
            [(run_id, *_parse_load_request(date_arg)) for run_id, date_arg in batch],
            records,
            store,
        )
        pending = queue.filter(col("run_id") > batch[-1].run_id)
    return (
        store.load_runs.read()
        if store.load_runs.exists
        else create_small_dataframe(store.spark, [], _RUN_LOG_SCHEMA)
    )


def _replay_block(
    runs: Sequence[tuple[int, str, date | None]], records: DataFrame, store: Store
) -> None:
    facts = flatten(records, store.facts.schema)
    locations = location_rows(records)
    daily_facts = materialize(
        facts.filter(col("date").isin([day.isoformat() for _, _, day in runs if day]))
    )
    row_counts_by_date = dict(daily_facts.groupBy(to_date("date")).count().collect())
    for run_id, mode, run_date in runs:
        counts = 0, 0
        if mode == "initial":
            _store_run(facts, locations, store, None, append=False)
            counts = store.facts.read().count(), store.locations.read().count()
        elif mode == "daily":
            _store_run(daily_facts, locations, store, run_date, append=False)
            counts = row_counts_by_date.get(run_date, 0), 0
        store.load_runs.append(
            create_small_dataframe(
                store.spark, [(run_id, mode, run_date, *counts)], _RUN_LOG_SCHEMA
            )
        )


def _parse_load_request(date_arg: str | None) -> tuple[str, date | None]:
    if date_arg is None:
        return "initial", None
    try:
        return "daily", parse_run_date(date_arg)
    except ValueError as error:
        log.warning("load request rejected: %s", error)
        return "rejected", None


def validate_files(files: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine invalid feed files and return each file's validation status and content counts."""
    validated = materialize(count_contents(parse_feed(files)))
    quarantine.upsert(rejected_files(validated), ["file_id"])
    return validated.select(
        "file_id", "verdict", "records", "unnamed_records", "entries"
    )


def load_by_year(records: DataFrame, table: Table) -> DataFrame:
    """Append entries with valid dates in yearly batches, each with columns for its own keys only.

    Returns one row per year and column of the final table, with whether the batch contained the
    column, the batch's row count and the column's non-null count.
    """
    entries = explode_entries(records).withColumn(
        "load_year", F.year(parse_entry_date())
    )
    entries = materialize(entries.dropna(subset="load_year"))
    batches = {}
    for year, batch_rows in sorted(entries.groupBy("load_year").count().collect()):
        batch = entries.filter(col("load_year") == year)
        keys = discover_keys(batch)
        table.append(pivot_entries(batch, keys, table.schema))
        batches[year] = set(keys), batch_rows

    columns = [
        key
        for key in get_column_key_mapping(table.schema).values()
        if key not in ("location", "date")
    ]
    rows = [
        (year, key, key in keys, count)
        for year, (keys, count) in batches.items()
        for key in columns
    ]
    report = create_small_dataframe(
        table.spark,
        rows,
        "load_year int, column_name string, in_batch boolean, batch_rows bigint",
    )
    if not rows:
        return report.withColumn("non_null", lit(0).cast("long"))
    unpivoted = unpivot_facts(table.read(), ["date"], skip=["location"])
    non_null_counts = unpivoted.groupBy(
        F.year("date").alias("load_year"), "column_name"
    ).agg(F.count("*").alias("non_null"))
    return report.join(non_null_counts, ["load_year", "column_name"], "left").fillna(
        0, "non_null"
    )
