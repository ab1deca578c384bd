"""Queries for building and profiling the panel dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, desc_nulls_last, lit

from epiloom.operators import bootstrap, distributions, panel, profiling
from epiloom.operators.columns import fill_missing_category, typed
from epiloom.operators.panel import ContinentFilter
from epiloom.operators.ranking import number_rows, rank_top_n
from epiloom.operators.skew import lookup_join
from epiloom.plans import exploration
from epiloom.queries.common import new_table, read_panel, read_stored_tables
from epiloom.schema import (
    FACT_COLUMNS,
    FORECAST_START,
    MEASURES,
    NUMERIC_COLUMNS,
    PANEL_COLUMNS,
)
from epiloom.sources.inputs import read_inputs
from epiloom.sources.sizes import repartition_if_small
from epiloom.sources.storage import new_folder


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report: row counts, means, rankings and daily death totals."""
    return exploration.write_report(
        *read_stored_tables(spark, data_dir), new_folder(spark, "report")
    )


def join_locations_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join location rows to facts, keeping locations without facts."""
    observations, location_info = read_stored_tables(spark, data_dir)
    facts = observations.select(
        "obs_id", "location", "date", "total_cases", "new_cases"
    )
    locations = typed(
        location_info.select("info_id", "location", "continent", "population")
    )
    joined = panel.left_join_locations_to_facts(locations, facts)
    return joined.select(
        "info_id", "obs_id", *locations.columns[1:], *facts.columns[2:]
    )


def join_facts_to_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join facts to all matching location rows, keeping unmatched facts."""
    observations, location_info = read_stored_tables(spark, data_dir)
    facts = observations.select("obs_id", "location", "date", "new_cases")
    locations = typed(
        location_info.select(
            "info_id", "location", "continent", "population", "gdp_per_capita"
        )
    )
    joined = panel.left_join_facts_to_locations(facts, locations)
    return joined.select(
        "obs_id", "info_id", *facts.columns[1:], *locations.columns[2:]
    )


def null_safe_location_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored history of each raw record using a null-safe join on location."""
    return panel.summarize_stored_history(
        *read_inputs(spark, data_dir, "raw_locations", "observations")
    )


def typed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed panel of facts and location attributes used for exploration."""
    panel_df = panel.fill_missing_categories(
        read_panel(spark, data_dir, continents=ContinentFilter.ANY)
    )
    return (
        new_table(spark, "panel")
        .replace(panel_df.select("obs_id", *PANEL_COLUMNS))
        .read()
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's date range, distinct date count and row count."""
    daily_counts = (
        read_panel(spark, data_dir, [], ContinentFilter.ANY).groupBy("date").count()
    )
    return daily_counts.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("dates"),
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel column's data type and its non-null counts before and after casting."""
    observations, location_info = read_stored_tables(spark, data_dir)
    facts = panel.filter_valid_facts(observations, before=FORECAST_START).select(
        "obs_id", *FACT_COLUMNS
    )
    joined = lookup_join(
        repartition_if_small(facts, "obs_id"),
        panel.get_latest_location_rows(location_info),
        "location",
    )
    return profiling.profile_columns(joined.select(*PANEL_COLUMNS))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate panel rows, both including and excluding the date column."""
    observations, location_info = read_stored_tables(spark, data_dir)
    # Location determines the continent and static attributes, so they need not be compared.
    reports = panel.reports(observations, before=FORECAST_START, ids=[])
    return profiling.count_duplicates(
        reports, location_info.select("location").distinct()
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continents and locations by panel row count."""
    summary = panel.summarize_locations(*read_stored_tables(spark, data_dir))
    location_counts = summary.select(
        fill_missing_category("continent"), "location", "row_count"
    )
    return profiling.rank_categories(location_counts, ["continent", "location"])


def describe_columns(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = exploration.DESCRIBE_COLUMN_NAMES,
) -> DataFrame:
    """Compute exact summary statistics and quartiles, by default for deaths, population and new cases."""
    return distributions.describe(read_panel(spark, data_dir, names), names)


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all numeric panel columns in a single pass without sorting."""
    return distributions.compute_approximate_quartiles(
        read_panel(spark, data_dir), NUMERIC_COLUMNS
    )


def first_and_last_rows(
    spark: SparkSession, data_dir: str, head: int = 5, tail: int = 7
) -> DataFrame:
    """Return the first ``head`` and last ``tail`` panel rows, ordered by location, date and ID."""
    sort_columns = ["location", "date", "obs_id"]
    panel_df = read_panel(
        spark, data_dir, ["total_cases", "new_cases"], ContinentFilter.ANY
    )
    panel_df = panel_df.select(
        "obs_id", "location", "date", "continent", "total_cases", "new_cases"
    )

    def rank_and_label(side: str, df: DataFrame, count: int) -> DataFrame:
        return rank_top_n(df, sort_columns, count, "position").select(
            lit(side).alias("side"), "*"
        )

    return rank_and_label("head", panel_df, head).unionByName(
        rank_and_label(
            "tail", panel_df.orderBy(*map(desc, sort_columns)).limit(tail), tail
        )
    )


def location_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each numeric column per location."""
    return panel.summarize_locations(
        *read_stored_tables(spark, data_dir), MEASURES
    ).select("location", *NUMERIC_COLUMNS)


def top_gdp_locations(
    spark: SparkSession, data_dir: str, count: int = exploration.TOP_GDP_COUNT
) -> DataFrame:
    """Return the top reporting locations by GDP per capita."""
    summary = panel.summarize_locations(*read_stored_tables(spark, data_dir)).select(
        "location", "gdp_per_capita"
    )
    return exploration.top_locations(summary, "gdp_per_capita", count)


def top_case_rate_locations(
    spark: SparkSession, data_dir: str, count: int = exploration.TOP_CASES_COUNT
) -> DataFrame:
    """Return the top locations by cases per million, along with their deaths per million."""
    measures = [*exploration.RATE_COLUMNS, "total_cases", "total_deaths"]
    summary = panel.summarize_locations(*read_stored_tables(spark, data_dir), measures)
    location_metrics = summary.select("location", *measures, "population")
    return exploration.top_locations(location_metrics, "total_cases_per_million", count)


def sorted_case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each panel row a global row number, ordered by cases per million descending."""
    rates = read_panel(spark, data_dir, exploration.RATE_COLUMNS).select(
        "obs_id", "continent", *exploration.RATE_COLUMNS
    )
    numbered, _ = number_rows(
        rates, [desc_nulls_last("total_cases_per_million"), "obs_id"]
    )
    return numbered.select("position", *rates.columns)


def daily_death_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new deaths across all locations for each calendar day."""
    daily_totals = exploration.daily_deaths(read_panel(spark, data_dir, ["new_deaths"]))
    return daily_totals.select(
        *exploration.calendar_parts(), "new_deaths", "reports", "reported"
    )


def monthly_mean_daily_deaths(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2020, 2021, 2022)
) -> DataFrame:
    """Compute the mean, minimum and maximum daily death totals for each month in ``years``."""
    return exploration.monthly_deaths(
        read_panel(spark, data_dir, ["new_deaths"]), years
    )


def continent_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cases and deaths per million by continent, with normal-approximation 95% confidence intervals."""
    unpivoted = exploration.unpivot_rates(
        read_panel(spark, data_dir, exploration.RATE_COLUMNS), nulls=True
    )
    return distributions.compute_mean_intervals(unpivoted, ["continent", "measure"])


def continent_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cases and deaths per million by continent, with bootstrap 95% confidence intervals."""
    unpivoted = exploration.unpivot_rates(
        read_panel(spark, data_dir, exploration.RATE_COLUMNS)
    )
    return bootstrap.bootstrap_mean_intervals(unpivoted, ["continent", "measure"])


def log_cases_and_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log10 of total cases and total deaths, where both are positive, for a log-log plot."""
    panel_df = read_panel(spark, data_dir, ["total_cases", "total_deaths"])
    positive_totals = panel_df.filter("total_cases > 0 AND total_deaths > 0")
    log_exprs = ["log10(total_cases) AS log_cases", "log10(total_deaths) AS log_deaths"]
    return positive_totals.selectExpr("obs_id", "location", "date", *log_exprs)
