"""Exploratory analysis of the panel: counts, rankings and daily totals."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    day,
    desc_nulls_last,
    min_by,
    month,
    struct,
    try_divide,
    year,
)

from epiloom.functions.arithmetic import sum_or_zero
from epiloom.operators.columns import fill_missing_category, unpivot_columns
from epiloom.operators.features import with_case_mean
from epiloom.operators.flatten import SOURCE_ORDER, entries_to_facts
from epiloom.operators.panel import (
    ContinentFilter,
    build_panel,
    current_locations,
    reports,
)
from epiloom.operators.ranking import rank_top_n
from epiloom.schema import CASE_MEAN, FORECAST_START
from epiloom.sources.sizes import materialize_if_large
from epiloom.sources.storage import materialize
from epiloom.sources.table import Table

DESCRIBE_COLUMN_NAMES = ("total_deaths", "population", "new_cases")
RATE_COLUMNS = ("total_cases_per_million", "total_deaths_per_million")
TOP_GDP_COUNT = 15
TOP_CASES_COUNT = 10


def top_locations(summary: DataFrame, metric: str, n: int) -> DataFrame:
    """Rank the top ``n`` locations by ``metric``, with nulls last and ties broken by location name."""
    return rank_top_n(summary, [desc_nulls_last(metric), "location"], n)


def daily_deaths(panel: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``new_deaths`` by ``keys`` and date: sum, row count (``reports``) and non-null count (``reported``)."""
    return panel.groupBy(*keys, "date").agg(
        sum_or_zero("new_deaths").alias("new_deaths"),
        count("*").alias("reports"),
        count("new_deaths").alias("reported"),
    )


def calendar_parts() -> list[Column]:
    """Return year, month and day columns derived from ``date``."""
    return [
        year("date").alias("year"),
        month("date").alias("month"),
        day("date").alias("day"),
    ]


def monthly_deaths(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the mean, minimum and maximum daily death totals for each month in ``years``."""
    daily_totals = daily_deaths(panel.filter(year("date").isin(list(years))))
    return daily_totals.groupBy(*calendar_parts()[:2]).agg(
        count("*").cast("int").alias("days"),
        avg("new_deaths").alias("mean_daily_deaths"),
        F.min("new_deaths").alias("min_daily_deaths"),
        F.max("new_deaths").alias("max_daily_deaths"),
    )


def unpivot_rates(panel: DataFrame, nulls: bool = False) -> DataFrame:
    """Unpivot cases and deaths per million to long format, with ``continent`` and ``measure`` columns."""
    unpivoted = unpivot_columns(
        panel.withColumn("continent", fill_missing_category("continent")),
        ["obs_id", "continent"],
        RATE_COLUMNS,
        nulls,
    )
    return unpivoted.withColumnRenamed("column_name", "measure")


def peak_locations(records: DataFrame, n: int = 10) -> DataFrame:
    """Return a download's top ``n`` locations by peak three-row rolling case mean, with their peak dates."""
    series = reports(
        entries_to_facts(records, ["date", "new_cases"]),
        ["new_cases"],
        ids=SOURCE_ORDER,
    )
    rolling_means = with_case_mean(
        materialize_if_large(series), order=["date", *SOURCE_ORDER]
    ).dropna(subset=CASE_MEAN)
    highest_then_earliest = struct(-col(CASE_MEAN), "date")
    peaks = rolling_means.groupBy("location").agg(
        F.max(CASE_MEAN).alias("peak"),
        min_by("date", highest_then_earliest).alias("peak_date"),
    )
    enriched = peaks.join(
        current_locations(records, ContinentFilter.NAMED, "record_id"), "location"
    )
    return top_locations(
        enriched.select("location", "continent", "peak", "peak_date"), "peak", n
    )


def write_report(
    observations: DataFrame,
    location_info: DataFrame,
    path: str,
    before: date = FORECAST_START,
) -> DataFrame:
    """Write the exploration report partitioned by section and return its (section, item, value) rows.

    The panel is aggregated by location and by date in one pass; all sections derive from those aggregates.
    """
    panel = build_panel(
        observations,
        location_info,
        ["total_deaths", "new_cases", "new_deaths", *RATE_COLUMNS],
        before=before,
    )
    panel = panel.withColumn("continent", fill_missing_category("continent"))
    mean_columns = (*DESCRIBE_COLUMN_NAMES, *RATE_COLUMNS)
    aggregates = materialize(
        panel.groupingSets(
            [["continent", "location"], ["date"]], "continent", "location", "date"
        ).agg(
            count("*").alias("rows"),
            F.max("gdp_per_capita").alias("gdp"),
            F.max("total_cases_per_million").alias("case_rate"),
            sum_or_zero("new_deaths").alias("deaths"),
            *[F.sum(name).alias(f"{name}_sum") for name in mean_columns],
            *[count(name).alias(f"{name}_count") for name in mean_columns],
        )
    )
    by_location = aggregates.dropna(subset="location")
    by_date = aggregates.dropna(subset="date")

    def mean(name: str) -> Column:
        return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)

    by_continent = by_location.groupBy("continent").agg(
        F.sum("rows").alias("rows"), *map(mean, RATE_COLUMNS)
    )
    sections = {
        "continent_rows": by_continent.select("continent", "rows"),
        "location_rows": by_location.select("location", "rows"),
        "mean": unpivot_columns(
            by_date.agg(*map(mean, DESCRIBE_COLUMN_NAMES)),
            [],
            DESCRIBE_COLUMN_NAMES,
            nulls=True,
        ),
        "top_gdp": top_locations(by_location, "gdp", TOP_GDP_COUNT).select(
            "location", "gdp"
        ),
        "top_cases": top_locations(by_location, "case_rate", TOP_CASES_COUNT).select(
            "location", "case_rate"
        ),
        "daily_deaths": by_date.select("date", "deaths"),
        "continent_cases": by_continent.select("continent", RATE_COLUMNS[0]),
        "continent_deaths": by_continent.select("continent", RATE_COLUMNS[1]),
    }
    section_dfs = [
        df.toDF("item", "value").selectExpr(
            f"'{name}' AS section", "string(item) AS item", "double(value) AS value"
        )
        for name, df in sections.items()
    ]
    report = Table(observations.sparkSession, path, partition=col("section"))
    return report.replace(reduce(DataFrame.unionByName, section_dfs)).read()
