"""Build the panel dataset: typed facts joined to the current attributes of their location."""

from collections.abc import Sequence
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, nullif, to_json

from epiloom.functions.parsing import parse_iso_date
from epiloom.operators.columns import align_columns, fill_missing_category, typed
from epiloom.operators.ranking import latest_per_key
from epiloom.operators.skew import lookup_join
from epiloom.schema import FORECAST_START, LOCATION_COLUMNS, REPORTED_COLUMNS
from epiloom.sources.sizes import repartition_if_small
from epiloom.sources.table import STORED_MONTH

DAY_KEY = ("location", "date")
# Orders stored reports for the same day. Higher values mean a newer report.
LOAD_ORDER = ("loaded_at", "obs_id")

# With at least this many columns, casting a row costs more than shuffling it to another core.
_WIDE_COLUMN_THRESHOLD = 10


class ContinentFilter(Enum):
    """SQL predicates for filtering locations. A null continent marks an aggregate region, such as the world."""

    ANY = "true"
    NOT_EMPTY = "continent IS NULL OR continent != ''"
    NOT_NULL = "continent IS NOT NULL"
    NAMED = "continent != ''"


def get_latest_location_rows(
    location_info: DataFrame, version: str = "info_id"
) -> DataFrame:
    """Return the latest stored row for each location, without casting."""
    df = location_info.filter(col("location").isNotNull()).select(
        version, *LOCATION_COLUMNS
    )
    return latest_per_key(df, ["location"], [version]).drop(version)


def current_locations(
    location_info: DataFrame,
    continents: ContinentFilter = ContinentFilter.ANY,
    version: str = "info_id",
) -> DataFrame:
    """Return one row per location with its latest typed attributes, filtered by ``continents``."""
    return typed(get_latest_location_rows(location_info, version)).filter(
        continents.value
    )


def has_location_and_date() -> Column:
    """Return a predicate for stored facts with the location and valid date that a time series requires."""
    return col("location").isNotNull() & parse_iso_date("date").isNotNull()


def filter_valid_facts(
    facts: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Keep the stored facts with a location and a valid date in ``[since, before)``, without casting.

    Valid dates sort lexicographically, so the bounds are compared as strings and pushed down to the
    file scan. If the facts are partitioned by month, partitions outside the range are pruned.
    """
    if STORED_MONTH in facts.columns:
        start_date = since or date.min
        end_date = before - timedelta(days=1) if before else date.max
        facts = facts.filter(
            col(STORED_MONTH).between(
                start_date.isoformat()[:7], end_date.isoformat()[:7]
            )
        )
    if since:
        facts = facts.filter(col("date") >= since.isoformat())
    if before:
        facts = facts.filter(col("date") < before.isoformat())
    return facts.filter(has_location_and_date())


def text_reports(
    facts: DataFrame,
    columns: Sequence[str] = REPORTED_COLUMNS,
    since: date | None = None,
    before: date | None = None,
    ids: Sequence[str] = ("obs_id",),
    newest_only: bool = False,
) -> DataFrame:
    """Select ``ids``, location, date and ``columns`` from valid facts, allowing for missing columns.

    With ``newest_only``, deduplicate by location and date, keeping the row with the highest ``ids``.
    """
    df = align_columns(
        filter_valid_facts(facts, since, before), [*ids, *DAY_KEY, *columns]
    )
    return latest_per_key(df, DAY_KEY, ids) if newest_only else df


def reports(
    facts: DataFrame, columns: Sequence[str] = REPORTED_COLUMNS, **kwargs
) -> DataFrame:
    """Return the rows selected by ``text_reports``, cast to their target types."""
    if len(columns) >= _WIDE_COLUMN_THRESHOLD:
        facts = repartition_if_small(facts, "location")
    return typed(text_reports(facts, columns, **kwargs))


def build_panel(
    observations: DataFrame,
    location_info: DataFrame,
    columns: Sequence[str] = REPORTED_COLUMNS,
    continents: ContinentFilter = ContinentFilter.NOT_EMPTY,
    before: date = FORECAST_START,
) -> DataFrame:
    """Select ``columns`` from reports before the cutoff date and inner-join the current location attributes."""
    locations = current_locations(location_info, continents)
    return lookup_join(
        reports(observations, columns, before=before), locations, "location"
    )


def fill_missing_categories(panel: DataFrame) -> DataFrame:
    """Fill null continents and test units with a placeholder category, then convert empty continents to null."""
    continent = nullif(fill_missing_category("continent"), lit(""))
    return panel.withColumns(
        {"continent": continent, "tests_units": fill_missing_category("tests_units")}
    )


def summarize_locations(
    observations: DataFrame,
    location_info: DataFrame,
    measures: Sequence[str] = (),
    continents: ContinentFilter = ContinentFilter.NOT_EMPTY,
    before: date = FORECAST_START,
) -> DataFrame:
    """Return the attributes, ``row_count`` and maximum of each measure for every location in the panel.

    The facts are aggregated to one row per location before the join, which avoids join skew.
    """
    max_exprs = [expr(f"max({name}) AS {name}") for name in measures]
    grouped = reports(observations, measures, before=before).groupBy("location")
    summary = grouped.agg(count("*").alias("row_count"), *max_exprs)
    return summary.join(current_locations(location_info, continents), "location")


def left_join_facts_to_locations(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each fact to every stored row for its location, keeping facts with unknown locations."""
    return lookup_join(facts, locations, "location", "left")


def left_join_locations_to_facts(locations: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each stored location row to its facts, keeping locations without facts.

    The nullable side of an outer join cannot be salted, so the matched and unmatched rows are
    computed separately.
    """
    unmatched = locations.join(
        facts.select("location").distinct(), "location", "left_anti"
    )
    return lookup_join(facts, locations, "location").unionByName(
        unmatched, allowMissingColumns=True
    )


def summarize_stored_history(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarize the stored facts for each record's location, using a null-safe join."""
    # JSON encoding turns a null location into a non-null join key that cannot collide with a real name.
    join_key = to_json(array("location")).alias("match")
    daily_counts = facts.groupBy(
        "location", parse_iso_date("date").alias("date")
    ).count()
    history = daily_counts.groupBy(join_key).agg(
        F.sum("count").alias("stored_rows"),
        count("date").alias("stored_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    joined = lookup_join(
        records.select("record_id", "location", join_key), history, "match", "left"
    )
    return joined.drop("match").fillna(0, ["stored_rows", "stored_dates"])
