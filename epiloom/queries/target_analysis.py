"""Exploratory analysis of the target variable, ``new_cases`` from a location's next report.

Per-location queries accept a ``location`` to restrict the read and computation to that location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from epiloom.operators import bootstrap, correlation, distributions
from epiloom.operators.box_plots import compute_box_stats
from epiloom.operators.columns import unpivot_columns
from epiloom.operators.features import with_target
from epiloom.operators.panel import ContinentFilter, current_locations, reports
from epiloom.operators.ranking import rank_top_n
from epiloom.plans.location_study import write_study
from epiloom.queries.common import (
    FOCUS_LOCATION,
    read_labelled,
    read_observations,
    read_stored_tables,
)
from epiloom.schema import FORECAST_START, MEASURES, NUMERIC_COLUMNS, PREDICTORS
from epiloom.sources.storage import new_folder


def _read_labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    observations, location_info = read_stored_tables(spark, data_dir)
    locations = current_locations(location_info, ContinentFilter.NOT_EMPTY)
    return with_target(reports(observations, before=FORECAST_START), locations)


def target_correlations(
    spark: SparkSession, data_dir: str, at_least: float = 0.29
) -> DataFrame:
    """Rank numeric columns by panel-wide correlation with the target, dropping those below ``at_least``."""
    correlations = correlation.compute_target_correlations(
        _read_labelled_panel(spark, data_dir), [], NUMERIC_COLUMNS, low=at_least
    )
    ranked = rank_top_n(
        correlations,
        [F.round("correlation", 9).desc(), "column_name"],
        len(NUMERIC_COLUMNS),
    )
    return ranked.select(*correlations.columns, "rank")


def location_target_correlations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute each measure's correlation with the target per location."""
    return correlation.compute_target_correlations(
        read_labelled(spark, data_dir, MEASURES, location), ["location"], MEASURES
    )


def transposed_target_correlations(
    spark: SparkSession,
    data_dir: str,
    low: float | None = None,
    high: float | None = None,
) -> DataFrame:
    """Pivot target correlations for a heatmap, with one row per location and one column per measure.

    Correlations that are undefined or outside the bounds are null.
    """
    correlations = correlation.compute_target_correlations(
        read_labelled(spark, data_dir, MEASURES), ["location"], MEASURES, low, high
    )
    return (
        correlations.groupBy("location")
        .pivot("column_name", list(MEASURES))
        .max("correlation")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric panel columns and the target."""
    return correlation.compute_correlation_matrix(
        _read_labelled_panel(spark, data_dir), [*NUMERIC_COLUMNS, "target"]
    )


def single_location_series(
    spark: SparkSession, data_dir: str, location: str = FOCUS_LOCATION
) -> DataFrame:
    """Return one location's daily time series of mean target and mean total cases."""
    grouped_by_date = read_labelled(spark, data_dir, ["total_cases"], location).groupBy(
        "date"
    )
    return grouped_by_date.agg(
        count("*").alias("reports"),
        avg("target").alias("mean_target"),
        avg("total_cases").alias("mean_total_cases"),
    )


def single_location_bands(
    spark: SparkSession, data_dir: str, location: str = FOCUS_LOCATION
) -> DataFrame:
    """Bootstrap 95% confidence intervals for one location's daily means, showing variation among same-day reports."""
    labelled = read_labelled(spark, data_dir, ["total_cases"], location)
    unpivoted = unpivot_columns(labelled, ["obs_id", "date"], ["target", "total_cases"])
    return bootstrap.bootstrap_mean_intervals(
        unpivoted.withColumnRenamed("column_name", "curve"), ["curve", "date"]
    )


def target_histograms(
    spark: SparkSession,
    data_dir: str,
    bins: int | None = 20,
    location: str | None = None,
) -> DataFrame:
    """Compute an equal-width histogram of the target per location."""
    targets = read_labelled(spark, data_dir, location=location).selectExpr(
        "location", "target AS value"
    )
    return distributions.histogram(targets, ["location"], bins)


def auto_binned_target_histograms(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute target histograms, choosing the bin count from each location's sample size and spread."""
    return target_histograms(spark, data_dir, None, location)


def target_line_fits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Fit simple linear regressions of the target on test positivity and on tests per case for each location."""
    fits = correlation.fit_regression_lines(
        read_labelled(spark, data_dir, PREDICTORS, location), ["location"], PREDICTORS
    )
    return fits.selectExpr(
        "location",
        "column_name AS predictor",
        "pairs",
        "slope",
        "intercept",
        "pow(correlation, 2) AS r2",
    )


def line_fit_bootstrap_bands(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Bootstrap 95% confidence bands for the regression lines at 20 points across each predictor's range."""
    bands = bootstrap.bootstrap_regression_bands(
        read_labelled(spark, data_dir, PREDICTORS, location), ["location"], PREDICTORS
    )
    return bands.withColumnRenamed("column_name", "predictor")


def location_box_stats(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute box plot statistics for every measure per location."""
    df = reports(
        read_observations(spark, data_dir, location), MEASURES, before=FORECAST_START
    )
    return compute_box_stats(df, "location", MEASURES)


def location_study_report(
    spark: SparkSession, data_dir: str, location: str = FOCUS_LOCATION
) -> DataFrame:
    """Write a report of one location's correlations, daily series, histogram, regressions and box plot statistics."""
    return write_study(
        read_observations(spark, data_dir),
        location,
        new_folder(spark, "location_study"),
    )
