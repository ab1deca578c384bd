"""Queries that prepare reports for model training: labels, features, encoding, splits and scaling."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from epiloom.operators import features, scaling
from epiloom.operators.columns import (
    discover_column_names,
    fill_missing_category,
    typed,
)
from epiloom.operators.encoding import (
    CODE_COLUMNS,
    GEO_COLUMNS,
    Dictionaries,
    one_hot_encode,
)
from epiloom.operators.panel import (
    DAY_KEY,
    LOAD_ORDER,
    ContinentFilter,
    current_locations,
    summarize_locations,
    reports,
)
from epiloom.operators.ranking import assign_folds
from epiloom.operators.skew import lookup_join
from epiloom.plans.training import FOLD_ORDER
from epiloom.queries.common import new_table, read_panel, read_stored_tables
from epiloom.schema import (
    CASE_MEAN,
    FORECAST_START,
    NUMERIC_COLUMNS,
    RATIOS,
    SCORING_END,
    TEST_START,
)
from epiloom.session import create_small_dataframe
from epiloom.sources.inputs import read_input
from epiloom.sources.storage import materialize, new_folder

_REPORT = ("obs_id", *DAY_KEY)


def _read_case_series(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    return reports(
        read_input(spark, data_dir, "observations"), ["new_cases"], **selection
    )


def next_row_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each report with ``new_cases`` from the next report for the same location."""
    return features.with_target(_read_case_series(spark, data_dir)).select(
        *_REPORT, "new_cases", "target", "target_date"
    )


def two_pass_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the reports in two passes (exploration, then training), dropping unlabelled rows after each."""
    labelled = features.with_second_target(
        _read_case_series(spark, data_dir, before=FORECAST_START)
    )
    return labelled.select(*_REPORT, "new_cases", "first_target", "target")


def next_calendar_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the latest report per location and date with the next calendar day's ``new_cases``."""
    latest_reports = _read_case_series(
        spark, data_dir, ids=LOAD_ORDER, newest_only=True
    )
    return features.with_next_day_target(latest_reports).select(
        *DAY_KEY, "obs_id", "new_cases", "has_next_day", "target"
    )


def rolling_case_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-report rolling mean of ``new_cases`` per location."""
    means = features.with_case_mean(_read_case_series(spark, data_dir))
    return means.select(*_REPORT, "new_cases", "values_used", CASE_MEAN)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four rounded ratio features for every stored fact."""
    return features.with_ratios(
        typed(read_input(spark, data_dir, "observations"))
    ).select("obs_id", *RATIOS)


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the continent and location of every modelling row as consecutive integers."""
    observations, location_info = read_stored_tables(spark, data_dir)
    locations = materialize(
        summarize_locations(
            observations, location_info, [], ContinentFilter.NAMED
        ).select(*GEO_COLUMNS)
    )
    encoded_locations = Dictionaries.fit(locations).look_up(locations)
    df = lookup_join(
        reports(observations, [], before=FORECAST_START), encoded_locations, "location"
    )
    return df.select("obs_id", *GEO_COLUMNS, "continent_num", "location_num")


def encode_with_training_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring period using saved dictionaries fitted on the training period."""
    observations, location_info = read_stored_tables(spark, data_dir)
    path = new_folder(spark, "dictionaries")
    train_categories = reports(observations, ["tests_units"], before=TEST_START).select(
        "location", fill_missing_category("tests_units")
    )
    train_df = lookup_join(
        train_categories.distinct(),
        current_locations(location_info, ContinentFilter.NAMED),
        "location",
    )
    Dictionaries.fit(train_df, list(CODE_COLUMNS), path)

    dictionaries = Dictionaries(spark, path)
    df = reports(
        observations,
        ["tests_units"],
        since=TEST_START,
        before=SCORING_END + timedelta(days=1),
    )
    df = dictionaries.encode(
        df.withColumn("tests_units", fill_missing_category("tests_units")),
        ["tests_units"],
    )
    locations = dictionaries.encode(
        current_locations(location_info, ContinentFilter.NOT_NULL)
    )
    return lookup_join(df, locations, "location").select(
        *_REPORT, *CODE_COLUMNS.values()
    )


def one_hot_test_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ``tests_units``, write the indicator columns and return them as an array per row."""
    df = read_input(spark, data_dir, "observations").select(
        "obs_id", fill_missing_category("tests_units")
    )
    categories = discover_column_names(df.select("tests_units"))
    categories_df = create_small_dataframe(
        spark, list(enumerate(categories)), "place int, category string"
    )
    new_table(spark, "categories").replace(categories_df)
    encoded_df, indicator_columns = one_hot_encode(df, "tests_units", categories)
    stored_df = new_table(spark, "indicators").replace(encoded_df).read()
    indicators = array(*indicator_columns).cast("array<int>").alias("indicators")
    return stored_df.select("obs_id", col("tests_units").alias("category"), indicators)


def time_split(
    spark: SparkSession,
    data_dir: str,
    test_start: date = TEST_START,
    forecast_start: date = FORECAST_START,
) -> DataFrame:
    """Write the labelled reports to a train partition or, from ``test_start`` onward, a test partition."""
    labelled = features.with_target(
        _read_case_series(spark, data_dir, before=forecast_start)
    )
    df = labelled.select(*_REPORT, "target", features.train_test_label(test_start))
    return new_table(spark, "splits", partition=col("split")).replace(df).read()


def _split_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return all modelling rows with a ``split`` column, and the training subset."""
    panel = read_panel(spark, data_dir, NUMERIC_COLUMNS, ContinentFilter.NAMED)
    df = materialize(
        panel.select("obs_id", features.train_test_label(TEST_START), *NUMERIC_COLUMNS)
    )
    return df, df.filter(col("split") == "train")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all numeric columns using saved ranges fitted on the training period."""
    df, train_df = _split_panel(spark, data_dir)
    ranges = new_table(spark, "ranges").replace(
        scaling.fit_ranges(train_df, NUMERIC_COLUMNS)
    )
    return scaling.scale(df, scaling.as_ranges(ranges.read()))


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in all numeric columns with saved training means and add missing-value flags."""
    df, train_df = _split_panel(spark, data_dir)
    fill_values = new_table(spark, "fill_values").replace(
        scaling.fit_fill_values(train_df, NUMERIC_COLUMNS)
    )
    return scaling.fill_missing(df, fill_values.read(), NUMERIC_COLUMNS)


def contiguous_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Split the training period into contiguous, unshuffled cross-validation folds."""
    return assign_folds(
        reports(read_input(spark, data_dir, "observations"), [], before=TEST_START),
        FOLD_ORDER,
        folds,
    )
