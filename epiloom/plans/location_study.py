"""Single-location analysis: correlations with the next report's new cases, and measure distributions."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from epiloom.operators.box_plots import compute_box_stats
from epiloom.operators.columns import unpivot_columns
from epiloom.operators.correlation import fit_regression_lines
from epiloom.operators.distributions import QUARTILES, histogram
from epiloom.operators.features import with_target
from epiloom.operators.panel import reports
from epiloom.schema import FORECAST_START, MEASURES, PREDICTORS
from epiloom.session import run_in_parallel
from epiloom.sources.storage import materialize
from epiloom.sources.table import Table


def write_study(
    observations: DataFrame, location: str, path: str, before: date = FORECAST_START
) -> DataFrame:
    """Write each section as a table under ``path`` and return their union as (section, item, figure, value).

    The location filter is pushed down to the scan, and the labelled reports are materialized once for
    all sections. An unknown location produces empty tables.
    """
    spark = observations.sparkSession
    location_observations = observations.filter(col("location") == location)
    labelled = materialize(with_target(reports(location_observations, before=before)))

    def write_section(name: str) -> DataFrame:
        metrics = _SECTION_BUILDERS[name](labelled).select(
            lit(name).alias("section"), "*"
        )
        return Table(spark, f"{path}/{name}").replace(metrics).read()

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(write_section, name) for name in _SECTION_BUILDERS]
        ),
    )


def _correlation_section(labelled: DataFrame) -> DataFrame:
    fits = fit_regression_lines(labelled, [], MEASURES).withColumnRenamed(
        "correlation", "pearson"
    )
    return _unpivot_metrics(fits, "column_name", ["pearson"])


def _series_section(labelled: DataFrame) -> DataFrame:
    series_columns = ["target", "total_cases"]
    return _unpivot_metrics(
        labelled.groupBy("date").agg(
            *[avg(name).alias(name) for name in series_columns]
        ),
        "date",
        series_columns,
    )


def _histogram_section(labelled: DataFrame) -> DataFrame:
    bins = histogram(
        labelled.selectExpr("location", "target AS value"),
        ["location"],
        None,
        sparse=True,
    )
    return _unpivot_metrics(
        bins.withColumnRenamed("row_count", "rows"), "bin", ["rows"]
    )


def _line_fit_section(labelled: DataFrame) -> DataFrame:
    return _unpivot_metrics(
        fit_regression_lines(labelled, [], PREDICTORS),
        "column_name",
        ["slope", "intercept"],
    )


def _box_plot_section(labelled: DataFrame) -> DataFrame:
    box_stats = compute_box_stats(labelled, "location", ["target", *MEASURES])
    return _unpivot_metrics(
        box_stats,
        "column_name",
        [*QUARTILES, "outliers", "whisker_low", "whisker_high"],
    )


def _unpivot_metrics(
    summary: DataFrame, item_column: str, metric_columns: Sequence[str]
) -> DataFrame:
    wide = summary.select(
        col(item_column).cast("string").alias("item"),
        *[col(name).cast("double") for name in metric_columns],
    )
    return unpivot_columns(wide, ["item"], metric_columns).withColumnRenamed(
        "column_name", "figure"
    )


_SECTION_BUILDERS = {
    "correlation": _correlation_section,
    "series": _series_section,
    "histogram": _histogram_section,
    "fit": _line_fit_section,
    "box": _box_plot_section,
}
