"""Scoring with late-arriving reports: incremental refresh and point-in-time reconstruction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    to_json,
    transform,
    try_divide,
    when,
)

from epiloom.ml.trees import TreeEnsemble
from epiloom.operators.columns import typed
from epiloom.operators.features import LOOKBACK, rolling_case_mean
from epiloom.operators.panel import DAY_KEY, LOAD_ORDER, reports, text_reports
from epiloom.operators.ranking import top_n_per_key, latest_per_key
from epiloom.operators.series import REPORT_ORDER, with_series_windows
from epiloom.operators.skew import lookup_join
from epiloom.plans.scoring import coded_locations, score_reports
from epiloom.schema import CASE_MEAN, SCORING_END, TEST_START
from epiloom.sources.sizes import broadcast_if_small, repartition_if_small
from epiloom.sources.storage import materialize
from epiloom.sources.table import Table


def refresh_scores(
    observations: DataFrame,
    location_info: DataFrame,
    model: TreeEnsemble,
    scores: Table,
) -> DataFrame:
    """Score reports missing from ``scores`` and rescore those whose two preceding reports have changed.

    Returns obs_id, ``action`` ('inserted' or 'rescored') and ``old_score`` for each report scored. Each
    stored score lists the preceding report IDs in ``window``, so stale rows are detected from a few
    columns and only those rows are cast and scored. A rerun on the same input finds no stale rows.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        preceding_ids = [
            lag("obs_id", offset + 1).over(window) for offset in range(LOOKBACK)
        ]
        return {
            "window": to_json(array(*preceding_ids)),
            CASE_MEAN: rolling_case_mean(window),
        }

    locations = materialize(coded_locations(location_info, model))
    current = reports(observations, ["new_cases"])
    current = with_series_windows(
        current,
        build_window_columns,
        back=LOOKBACK,
        locations=locations.select("location"),
    )
    if scores.exists:
        existing_scores = scores.read().selectExpr(
            "obs_id", "window AS old_window", "score AS old_score"
        )
        current = current.join(existing_scores, "obs_id", "left").filter(
            "NOT window <=> old_window"
        )
    else:
        current = current.selectExpr(
            "*", "string(NULL) AS old_window", "double(NULL) AS old_score"
        )
    action = (
        when(isnull("old_window"), "inserted").otherwise("rescored").alias("action")
    )
    stale = materialize(
        current.select("obs_id", "window", CASE_MEAN, action, "old_score")
    )
    to_score = broadcast_if_small(stale.select("obs_id", "window", CASE_MEAN))
    scored = _score_reports(
        text_reports(observations).join(to_score, "obs_id"), locations, model
    )
    scores.upsert(
        scored.select("obs_id", *DAY_KEY, "window", CASE_MEAN, "score"), ["obs_id"]
    )
    return stale.select("obs_id", "action", "old_score")


def scores_as_known(
    observations: DataFrame,
    location_info: DataFrame,
    model: TreeEnsemble,
    start_date: date = TEST_START,
    end_date: date = SCORING_END,
) -> DataFrame:
    """Score each location's latest report as of each ``run_date``, using only reports dated and loaded by then.

    ``actual`` is the final new case count for the day after that report. Only the latest three reports
    that become available on a given day can affect a score, so the date range bounds the number of
    candidates per location. A report that remains the latest across run dates is scored once.
    """
    known_from = greatest("date", to_date("loaded_at"), lit(start_date))
    available = reports(observations, ["new_cases"], ids=LOAD_ORDER).withColumn(
        "known_from", known_from
    )
    available = available.filter(col("known_from") <= end_date)
    latest_first = [desc(name) for name in REPORT_ORDER]
    available = top_n_per_key(
        available, ["location", "known_from"], latest_first, LOOKBACK + 1
    )
    by_location = available.groupBy("location").agg(
        sort_array(
            collect_list(struct(*REPORT_ORDER, "new_cases", "known_from")), asc=False
        ).alias("reports"),
        sequence(F.min("known_from"), lit(end_date)).alias("run_dates"),
    )

    def get_window_as_of(run_date: Column) -> Column:
        reports_as_of = F.filter(
            "reports", lambda report: report["known_from"] <= run_date
        )
        return struct(
            run_date.alias("run_date"),
            F.slice(reports_as_of, 1, LOOKBACK + 1).alias("window"),
        )

    daily_windows = by_location.select(
        "location", inline(transform("run_dates", get_window_as_of))
    )
    cases = array_compact(reverse("window.new_cases"))
    mean = try_divide(
        aggregate(cases, lit(0.0), lambda total, value: total + value), size(cases)
    )
    latest_report_columns = [
        col("window")[0][name].alias(name) for name in REPORT_ORDER
    ]
    snapshots = daily_windows.groupBy(
        "location", *latest_report_columns, mean.alias(CASE_MEAN)
    )
    snapshots = materialize(
        snapshots.agg(collect_list("run_date").alias("run_dates")).drop("location")
    )
    to_score = _select_reports(observations, snapshots, start_date, end_date)
    scored = _score_reports(
        to_score, materialize(coded_locations(location_info, model)), model
    )
    actual_reports = reports(
        observations, ["new_cases"], before=end_date + timedelta(days=2), ids=LOAD_ORDER
    )
    next_day_reports = latest_per_key(
        actual_reports.withColumn("date", date_sub("date", 1)), DAY_KEY, LOAD_ORDER
    )
    actuals = next_day_reports.select(*DAY_KEY, col("new_cases").alias("actual"))
    return (
        scored.hint("shuffle_hash")
        .join(actuals, list(DAY_KEY), "left")
        .select(
            explode("run_dates").alias("run_date"),
            "location",
            "obs_id",
            "date",
            CASE_MEAN,
            "score",
            "actual",
        )
    )


def _select_reports(
    observations: DataFrame, selected: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Join stored rows through ``end_date`` to ``selected``, which identifies reports by obs_id and date.

    Few selected rows predate ``start_date``, regardless of history length, so a semi join filters them
    during the scan. Building the shuffle hash join on the narrow side avoids sorting the wide rows.
    """
    historical_ids = broadcast_if_small(
        materialize(selected.filter(col("date") < start_date).select("obs_id"))
    )
    history = text_reports(observations, before=start_date).join(
        historical_ids, "obs_id", "left_semi"
    )
    candidates = text_reports(
        observations, since=start_date, before=end_date + timedelta(days=1)
    ).unionByName(history)
    return candidates.join(selected.drop("date").hint("shuffle_hash"), "obs_id")


def _score_reports(
    df: DataFrame, locations: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Cast and score stored rows that already include the rolling case mean."""
    return score_reports(
        lookup_join(typed(repartition_if_small(df, "obs_id")), locations, "location"),
        model,
    )
