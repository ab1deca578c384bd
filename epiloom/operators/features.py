"""Target labels and model features derived from each location's reports.

Functions that accept ``locations`` inner-join it to the reports, adding its columns without an
extra shuffle of the reports.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, count, date_add, isnotnull, lag, lead, when

from epiloom.functions.arithmetic import rounded_ratio
from epiloom.operators.columns import typed
from epiloom.operators.panel import text_reports
from epiloom.operators.series import (
    DAY_ORDER,
    REPORT_ORDER,
    get_last_reports,
    with_series_windows,
)
from epiloom.operators.skew import find_hot_keys
from epiloom.schema import CASE_MEAN, RATIOS
from epiloom.sources.sizes import materialize_if_large, repartition_if_small
from epiloom.sources.storage import materialize

# Number of preceding reports that the rolling case mean covers in addition to the current one.
LOOKBACK = 2


def rolling_case_mean(window: WindowSpec) -> Column:
    """Average the non-null ``new_cases`` over the current and two preceding rows (not calendar days)."""
    return avg("new_cases").over(window.rowsBetween(-LOOKBACK, 0))


def lead_new_cases(window: WindowSpec) -> Column:
    """Return ``new_cases`` from the next row, even if it is null or dated weeks later."""
    return lead("new_cases").over(window)


def with_case_mean(
    df: DataFrame,
    locations: DataFrame | None = None,
    order: Sequence[str] = REPORT_ORDER,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add the three-row rolling case mean and ``values_used``, its count of non-null inputs."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        non_null_count = count("new_cases").over(window.rowsBetween(-LOOKBACK, 0))
        return {
            "values_used": non_null_count.cast("int"),
            CASE_MEAN: rolling_case_mean(window),
        }

    return with_series_windows(
        df,
        build_columns,
        back=LOOKBACK,
        order=order,
        locations=locations,
        may_be_hot=may_be_hot,
    )


def with_target(
    df: DataFrame,
    locations: DataFrame | None = None,
    with_mean: bool = False,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add ``target``, ``target_date`` and optionally the case mean, then drop rows with a null target."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        labels = {
            "target": lead_new_cases(window),
            "target_date": lead("date").over(window),
        }
        return labels | {CASE_MEAN: rolling_case_mean(window)} if with_mean else labels

    lookback = LOOKBACK if with_mean else 0
    labelled = with_series_windows(
        df,
        build_columns,
        back=lookback,
        ahead=1,
        locations=locations,
        may_be_hot=may_be_hot,
    )
    return labelled.filter(isnotnull("target"))


def with_second_target(df: DataFrame) -> DataFrame:
    """Label the rows, then relabel those that remain, keeping the first label as ``first_target``."""
    first_pass = with_target(df).select(
        *df.columns, col("target").alias("first_target")
    )
    return with_target(materialize_if_large(first_pass))


def label_in_passes(df: DataFrame, locations: DataFrame, passes: int = 1) -> DataFrame:
    """Label rows and drop null targets ``passes`` times, and add the rolling case mean.

    With one pass the mean covers all reports; with more, it covers only those left after the last pass.
    All passes share one shuffle, except for hot locations, whose block overlap rows change after each pass.
    """
    if passes < 1:
        raise ValueError("the target needs at least one pass")
    if passes == 1:
        return with_target(df, locations, with_mean=True)

    def apply_passes(subset: DataFrame, may_be_hot: bool) -> DataFrame:
        for _ in range(passes):
            subset = with_target(
                subset.drop("target", "target_date"), may_be_hot=may_be_hot
            )
            subset = materialize_if_large(subset) if may_be_hot else subset
        return with_case_mean(subset, locations, may_be_hot=may_be_hot)

    hot_keys = find_hot_keys(df, "location")
    if not hot_keys:
        return apply_passes(df, may_be_hot=False)
    is_hot = col("location").isin(list(hot_keys))
    return apply_passes(df.filter(~is_hot), may_be_hot=False).unionByName(
        apply_passes(df.filter(is_hot), may_be_hot=True)
    )


def with_next_day_target(days: DataFrame) -> DataFrame:
    """Label each row with the next calendar day's new cases. Expects one row per location and date."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        has_next_day = lead("date").over(window).eqNullSafe(date_add("date", 1))
        return {
            "has_next_day": has_next_day,
            "target": when(has_next_day, lead_new_cases(window)),
        }

    return with_series_windows(days, build_columns, ahead=1, order=DAY_ORDER)


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the four ratio features."""
    return df.withColumns(
        {name: rounded_ratio(*operands) for name, operands in RATIOS.items()}
    )


def read_period_with_lookback(
    facts: DataFrame,
    since: date,
    before: date | None,
    ids: Sequence[str] = ("obs_id",),
    newest_only: bool = False,
) -> DataFrame:
    """Read the reports in ``[since, before)`` plus each location's two preceding reports, regardless of age.

    The only measure read from the history is ``new_cases``, and each task shuffles at most two rows per location.
    """
    read_reports = partial(text_reports, facts, ids=ids, newest_only=newest_only)
    lookback_rows = materialize(
        get_last_reports(
            read_reports(["new_cases"], before=since), LOOKBACK, ["date", *ids]
        )
    )
    df = read_reports(since=since, before=before).unionByName(
        lookback_rows, allowMissingColumns=True
    )
    return typed(repartition_if_small(df, "location"))


def get_recent_reports(df: DataFrame) -> DataFrame:
    """Return each location's latest report and the preceding reports needed for its case mean."""
    return get_last_reports(df, LOOKBACK + 1)


def get_latest_with_case_mean(recent_reports: DataFrame) -> DataFrame:
    """Return each location's latest report with typed columns, its case mean and ``previous_cases``."""
    window = Window.partitionBy("location").orderBy(*REPORT_ORDER)
    columns = {
        CASE_MEAN: rolling_case_mean(window),
        "previous_cases": lag("new_cases").over(window),
        "_is_last": lead("date").over(window).isNull(),
    }
    return (
        typed(recent_reports).withColumns(columns).filter("_is_last").drop("_is_last")
    )


def train_test_label(test_start: date) -> Column:
    """Return a ``split`` column that is 'train' before ``test_start`` and 'test' otherwise."""
    return when(col("date") < test_start, "train").otherwise("test").alias("split")
