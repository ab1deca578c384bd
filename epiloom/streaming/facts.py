"""Streaming jobs that maintain the latest facts and daily totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from epiloom.functions.parsing import extract_year_month
from epiloom.operators.columns import fill_missing_category
from epiloom.operators.flatten import SOURCE_ORDER, entries_to_facts
from epiloom.operators.panel import (
    DAY_KEY,
    LOAD_ORDER,
    ContinentFilter,
    current_locations,
    reports,
)
from epiloom.operators.ranking import latest_per_key
from epiloom.operators.skew import lookup_join
from epiloom.plans.exploration import daily_deaths
from epiloom.sources.changes import ChangeLog
from epiloom.sources.feed import explode_feed_records, parse_feed, rejected_files
from epiloom.sources.sizes import materialize_if_large
from epiloom.sources.storage import materialize
from epiloom.sources.table import Table
from epiloom.streaming.batches import for_each_batch

HEADLINE_MEASURES = ("total_cases", "new_cases", "total_deaths", "new_deaths")


def feed_facts_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the sink for ``ingest_feed``: the most recently fetched entry per location and date."""
    return ChangeLog(
        spark,
        path,
        lambda df: latest_per_key(df, DAY_KEY, SOURCE_ORDER),
        extract_year_month("date"),
    )


def ingest_feed(
    files_df: DataFrame,
    facts_table: ChangeLog,
    rejected_table: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest facts from downloaded feed files, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_feed(batch_df))
        rejected_table.append(rejected_files(parsed_df), batch_id)
        facts_table.add(
            reports(
                entries_to_facts(explode_feed_records(parsed_df)), ids=SOURCE_ORDER
            ),
            batch_id,
        )

    return for_each_batch(files_df, process_batch, checkpoint, trigger_interval)


def latest_facts_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the sink for ``track_latest_facts``: the latest report and ``reports`` count per location and date."""

    def get_latest_reports(df: DataFrame) -> DataFrame:
        return latest_per_key(df, DAY_KEY, LOAD_ORDER, reports=F.sum("reports"))

    return ChangeLog(spark, path, get_latest_reports, extract_year_month("date"))


def track_latest_facts(
    observations_df: DataFrame,
    latest_table: ChangeLog,
    checkpoint: str,
    trigger_interval: str | None = None,
    measures: Sequence[str] = HEADLINE_MEASURES,
) -> StreamingQuery:
    """Maintain the most recently loaded report per location and date."""
    reports_df = reports(observations_df, measures, ids=LOAD_ORDER).withColumn(
        "reports", lit(1)
    )
    return for_each_batch(reports_df, latest_table.add, checkpoint, trigger_interval)


def death_totals_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the sink for ``track_death_totals``: totals per continent and report date."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("new_deaths", "reports", "reported")
        ]
        return df.groupBy("continent", "date").agg(*sums)

    return ChangeLog(spark, path, aggregate_totals)


def track_death_totals(
    observations_df: DataFrame,
    location_info_df: DataFrame,
    totals_table: ChangeLog,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the report count and the sum of new deaths per continent and report date."""
    locations_df = current_locations(location_info_df, ContinentFilter.NOT_EMPTY)
    continents_df = materialize_if_large(
        locations_df.select("location", fill_missing_category("continent"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.add(
            daily_deaths(
                lookup_join(batch_df, continents_df, "location"), ["continent"]
            ),
            batch_id,
        )

    return for_each_batch(
        reports(observations_df, ["new_deaths"]),
        process_batch,
        checkpoint,
        trigger_interval,
    )
