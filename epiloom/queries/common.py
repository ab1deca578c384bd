"""Shared input readers and output table helpers for the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epiloom.ml.trees import TreeEnsemble
from epiloom.operators.features import with_target
from epiloom.operators.panel import ContinentFilter, build_panel, reports
from epiloom.plans.store import Store
from epiloom.schema import FORECAST_START, REPORTED_COLUMNS
from epiloom.sources.inputs import read_input, read_inputs
from epiloom.sources.storage import new_folder
from epiloom.sources.table import Table

# Default location for single-location analysis.
FOCUS_LOCATION = "Quorvane"


def read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the stored fact and location tables."""
    return read_inputs(spark, data_dir, "observations", "location_info")


def read_panel(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = REPORTED_COLUMNS,
    continents: ContinentFilter = ContinentFilter.NOT_EMPTY,
) -> DataFrame:
    """Read the typed panel before the forecast start, with all location attributes and the requested reported columns."""
    reported_columns = [name for name in columns if name in REPORTED_COLUMNS]
    return build_panel(
        *read_stored_tables(spark, data_dir), reported_columns, continents
    )


def read_observations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Read the stored facts, with an optional location filter pushed down to the scan."""
    observations = read_input(spark, data_dir, "observations")
    return (
        observations
        if location is None
        else observations.filter(observations.location == location)
    )


def read_labelled(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (),
    location: str | None = None,
    with_mean: bool = False,
) -> DataFrame:
    """Read reports before the forecast start that have a target, including those of unknown locations."""
    columns = list(dict.fromkeys(["new_cases", *measures]))
    reports_df = reports(
        read_observations(spark, data_dir, location), columns, before=FORECAST_START
    )
    return with_target(reports_df, with_mean=with_mean)


def load_saved_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the saved model from the ``model_nodes`` input table."""
    return TreeEnsemble.load(read_input(spark, data_dir, "model_nodes"))


def new_store(spark: SparkSession) -> Store:
    """Create an empty store for the load jobs."""
    return Store(spark, new_folder(spark, "store"))


def new_table(
    spark: SparkSession, label: str, month_of: str | None = None, **options
) -> Table:
    """Create an empty table, optionally partitioned by the month of a column."""
    path = new_folder(spark, label)
    return (
        Table.by_month(spark, path, month_of, **options)
        if month_of
        else Table(spark, path, **options)
    )
