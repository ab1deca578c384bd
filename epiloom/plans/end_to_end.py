"""End-to-end jobs that turn landed files into stored scores, in resumable stages."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epiloom.ml.model import NextDayModel
from epiloom.ml.settings import PRODUCTION, BoostingSettings
from epiloom.ml.trees import TreeEnsemble
from epiloom.operators.features import (
    rolling_case_mean,
    lead_new_cases,
    read_period_with_lookback,
)
from epiloom.operators.panel import text_reports
from epiloom.operators.series import DAY_ORDER, with_series_windows
from epiloom.plans import scoring, training
from epiloom.plans.loading import load_feed
from epiloom.plans.store import Store
from epiloom.schema import CASE_MEAN, SCORING_END, TEST_START
from epiloom.sources.storage import VersionLog, materialize
from epiloom.sources.table import Table, months_between


def load_and_score(
    files: DataFrame,
    store: Store,
    ensemble: TreeEnsemble,
    scores_table: Table,
    run_name: str,
    start_date: date = TEST_START,
    end_date: date = SCORING_END,
) -> DataFrame:
    """Load the landed files, then score the latest entry per location and date in the inclusive date range.

    Completed stages are checkpointed under ``run_name``. Rerunning with the same name resumes
    from the first incomplete stage.
    """
    stages = {
        "load": lambda: load_feed(files, store),
        "score": lambda: _write_scores(
            store, ensemble, scores_table, start_date, end_date
        ),
    }
    _run_stages(store, run_name, stages)
    return _read_score_range(scores_table, start_date, end_date)


def load_train_and_score(
    files: DataFrame,
    store: Store,
    model_path: str,
    scores_table: Table,
    run_name: str,
    start_date: date = TEST_START,
    end_date: date = SCORING_END,
    settings: BoostingSettings = PRODUCTION,
) -> DataFrame:
    """Like ``load_and_score``, but train the model on the entries before ``start_date`` and save it.

    The stages share state only through their persisted outputs.
    """

    def train() -> None:
        daily_reports = materialize(
            text_reports(store.observations(), newest_only=True)
        )
        model, _ = training.fit_model(
            daily_reports, store.location_info(), start_date, None, settings
        )
        model.save(store.spark, model_path)

    def score() -> None:
        _write_scores(
            store,
            NextDayModel.load(store.spark, model_path).scorer,
            scores_table,
            start_date,
            end_date,
        )

    _run_stages(
        store,
        run_name,
        {"load": lambda: load_feed(files, store), "train": train, "score": score},
    )
    return _read_score_range(scores_table, start_date, end_date)


def _write_scores(
    store: Store,
    ensemble: TreeEnsemble,
    scores_table: Table,
    start_date: date,
    end_date: date,
) -> None:
    """Write the scores with their features, including ``target`` where a later entry provides one."""
    facts = store.observations()
    location_info = store.location_info()
    locations = ensemble.own_codes(location_info) or scoring.coded_reporting_locations(
        facts, location_info, start_date, end_date
    )
    features = with_series_windows(
        read_period_with_lookback(facts, start_date, None, newest_only=True),
        lambda window: {
            CASE_MEAN: rolling_case_mean(window),
            "target": lead_new_cases(window),
        },
        order=DAY_ORDER,
        locations=locations,
    )
    scored = scoring.score_reports(
        features.filter(col("date").between(start_date, end_date)), ensemble
    )
    scoring.store_scores(scored, scores_table, start_date, end_date)


def _run_stages(
    store: Store, run_name: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    progress = VersionLog(store.spark, f"{store.path}/progress")
    completed = (
        progress.current["stages"]
        if progress.current and progress.current["run"] == run_name
        else []
    )
    for stage, run_stage in stages.items():
        if stage not in completed:
            run_stage()
            completed = [*completed, stage]
            progress.publish({"run": run_name, "stages": completed})


def _read_score_range(
    scores_table: Table, start_date: date, end_date: date
) -> DataFrame:
    return scores_table.read(months_between(start_date, end_date)).filter(
        col("date").between(start_date, end_date)
    )
