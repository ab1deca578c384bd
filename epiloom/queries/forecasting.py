"""Queries that train, tune, evaluate and apply the next-day case model."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trunc, when

from epiloom.ml.contributions import compute_mean_contributions
from epiloom.ml.evaluation import fit_by_location
from epiloom.ml.model import NextDayModel
from epiloom.ml.settings import PRODUCTION, BoostingSettings
from epiloom.operators.drift import compute_monthly_drift
from epiloom.operators.features import (
    read_period_with_lookback,
    train_test_label,
    with_ratios,
    with_target,
)
from epiloom.operators.panel import DAY_KEY, ContinentFilter, build_panel
from epiloom.plans import end_to_end, forecasting, rescoring, scoring, training
from epiloom.queries.common import (
    FOCUS_LOCATION,
    new_store,
    new_table,
    read_labelled,
    load_saved_model,
    read_stored_tables,
)
from epiloom.queries.streams import stream_latest_scores
from epiloom.schema import (
    CASE_MEAN,
    FORECAST_START,
    NUMERIC_COLUMNS,
    SCORING_END,
    TEST_START,
)
from epiloom.sources.inputs import get_declared_column_names, read_input
from epiloom.sources.storage import new_folder
from epiloom.sources.table import Table

_SCORE_COLUMNS = (
    "location",
    "date",
    CASE_MEAN,
    "continent_num",
    "location_num",
    "score",
)
_R2_COLUMNS = ("scope", "location", "row_count AS test_rows", "r2")


def _new_scores_table(spark: SparkSession) -> Table:
    return new_table(spark, "scores", month_of="date", file_format="json")


def train_next_day_model(
    spark: SparkSession,
    data_dir: str,
    test_start: date = TEST_START,
    forecast_start: date = FORECAST_START,
    settings: BoostingSettings = PRODUCTION,
) -> DataFrame:
    """Train and save the next-day model, and return its predictions for the test period."""
    model_path = new_folder(spark, "model")
    return training.train_model(
        *read_stored_tables(spark, data_dir),
        model_path,
        test_start,
        forecast_start,
        settings,
    )


def tune_model_grid(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = PRODUCTION
) -> DataFrame:
    """Run a grid search over three learning rates and three tree depths with five-fold cross-validation."""
    return training.tune_model(*read_stored_tables(spark, data_dir), settings=settings)


def monthly_backtest(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = PRODUCTION
) -> DataFrame:
    """Retrain at the start of each test month and compare that month's error with a constant baseline."""
    return training.backtest_by_month(
        *read_stored_tables(spark, data_dir), settings=settings
    )


def trained_model_r2(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = PRODUCTION
) -> DataFrame:
    """Train a model and compute R-squared on the train and test splits, overall and by location."""
    model, examples = training.fit_model(
        *read_stored_tables(spark, data_dir), settings=settings
    )
    return fit_by_location(
        model.predict(examples).withColumn("split", train_test_label(TEST_START)),
        "prediction",
        ["split"],
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = PRODUCTION
) -> DataFrame:
    """Train and save the model, and return its features ranked by importance (error reduction)."""
    model, _ = training.fit_model(
        *read_stored_tables(spark, data_dir), settings=settings
    )
    return spark.read.parquet(
        f"{model.save(spark, new_folder(spark, 'model'))}/importance"
    )


def score_with_trained_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = PRODUCTION
) -> DataFrame:
    """Train a model and return its scores before and after a save/load round trip."""
    tables = read_stored_tables(spark, data_dir)
    model_path = new_folder(spark, "model")
    model, _ = training.fit_model(*tables, settings=settings)
    model.save(spark, model_path)
    scored = scoring.score_range_with_model(
        *tables, NextDayModel.load(spark, model_path), _new_scores_table(spark)
    )
    reencoded = model.encoding.with_codes(scored.drop("continent_num", "location_num"))
    comparison = model.predict(
        model.encoding.with_inputs(reencoded), "score_before_save"
    )
    return comparison.select(
        "obs_id", "location", "date", "location_seen", "score", "score_before_save"
    )


def score_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = TEST_START,
    last: date = SCORING_END,
) -> DataFrame:
    """Score a date range with the saved model and write keys, features and scores as JSON."""
    declared_columns = get_declared_column_names(
        read_input(spark, data_dir, "declared_columns")
    )
    model = load_saved_model(spark, data_dir)
    scores_table = _new_scores_table(spark)
    scored = scoring.score_range(
        *read_stored_tables(spark, data_dir),
        model,
        scores_table,
        first,
        last,
        declared_columns,
    )
    return scored.select("obs_id", *_SCORE_COLUMNS)


def score_single_day(
    spark: SparkSession, data_dir: str, run_date: date = SCORING_END
) -> DataFrame:
    """Score one date with the saved model, using earlier rows only for the three-row rolling mean."""
    model = load_saved_model(spark, data_dir)
    scores_table = new_table(spark, "scores", month_of="date")
    return scoring.score_day(
        *read_stored_tables(spark, data_dir), model, scores_table, run_date
    ).select("obs_id", *_SCORE_COLUMNS)


def feed_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files and score the resulting tables with the saved model."""
    feed_files = read_input(spark, data_dir, "feed_files")
    model = load_saved_model(spark, data_dir)
    scores_table = new_table(spark, "scores", month_of="date")
    return end_to_end.load_and_score(
        feed_files, new_store(spark), model, scores_table, "first run"
    ).select(*_SCORE_COLUMNS)


def baseline_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared for the three-row rolling mean baseline over the test period."""
    test_df = (
        read_labelled(spark, data_dir, with_mean=True)
        .filter(col("date") >= TEST_START)
        .dropna(subset=CASE_MEAN)
    )
    return fit_by_location(test_df, CASE_MEAN).selectExpr(*_R2_COLUMNS)


def stored_model_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's R-squared over the test period, overall and by location."""
    observations, location_info = read_stored_tables(spark, data_dir)
    reports = read_period_with_lookback(observations, TEST_START, FORECAST_START)
    model = load_saved_model(spark, data_dir)
    labelled = with_target(
        reports, scoring.coded_locations(location_info, model), with_mean=True
    )
    scored = scoring.score_reports(labelled.filter(col("date") >= TEST_START), model)
    return fit_by_location(scored, "score").selectExpr(*_R2_COLUMNS)


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a recursive seven-day forecast per location, feeding each score back into the saved model."""
    forecast = forecasting.forecast_ahead(
        *read_stored_tables(spark, data_dir), load_saved_model(spark, data_dir)
    )
    return new_table(spark, "forecast").replace(forecast).read().drop("obs_id")


def train_two_pass_model(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = PRODUCTION,
    test_start: date = TEST_START,
    forecast_start: date = FORECAST_START,
    target_passes: int = 2,
    location: str = FOCUS_LOCATION,
) -> DataFrame:
    """Train and save a model on the rows left after two labelling passes, and return predictions for both splits."""
    model, examples = training.fit_model(
        *read_stored_tables(spark, data_dir),
        test_start,
        forecast_start,
        settings,
        target_passes,
        code_test_rows=True,
    )
    training.save_and_test(
        model, examples, new_folder(spark, "model"), test_start, location
    )
    prediction = when(lit(model.training_rows > 0), col("prediction")).alias(
        "prediction"
    )
    feature_columns = [CASE_MEAN, "continent_num", "location_num"]
    return model.predict(examples).select(
        "obs_id",
        *DAY_KEY,
        train_test_label(test_start),
        *feature_columns,
        "target",
        prediction,
    )


def feed_to_trained_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = PRODUCTION
) -> DataFrame:
    """Ingest the feed files, train and save a model on the resulting tables, and score with the saved model."""
    feed_files = read_input(spark, data_dir, "feed_files")
    model_path = new_folder(spark, "model")
    scores_table = _new_scores_table(spark)
    scored = end_to_end.load_train_and_score(
        feed_files,
        new_store(spark),
        model_path,
        scores_table,
        "first run",
        settings=settings,
    )
    return scored.select(*DAY_KEY, "target", "location_seen", "score")


def serve_trained_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = PRODUCTION
) -> DataFrame:
    """Forecast seven days from each location's latest report and join streaming scores from the same saved model."""
    tables = read_stored_tables(spark, data_dir)
    model_path = new_folder(spark, "model")
    model, _ = training.fit_model(*tables, TEST_START, None, settings)
    model.save(spark, model_path)
    forecast = forecasting.forecast_ahead(
        *tables, NextDayModel.load(spark, model_path).scorer, before=None
    )
    stream_scores = stream_latest_scores(
        spark, data_dir, model_path=model_path
    ).selectExpr("location", "score AS stream_score")
    return (
        new_table(spark, "forecast")
        .replace(forecast)
        .read()
        .drop("forecast_date")
        .join(stream_scores, "location", "left")
    )


def refresh_stale_scores(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2022, 11, 1)
) -> DataFrame:
    """Score rows loaded before ``first_run``, refresh the table with all rows, and return old and new scores."""
    observations, location_info = read_stored_tables(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    scores_table = new_table(spark, "scores", month_of="date")
    initial_observations = observations.filter(
        col("loaded_at") < lit(first_run.isoformat()).cast("timestamp_ntz")
    )
    rescoring.refresh_scores(initial_observations, location_info, model, scores_table)
    refreshed = rescoring.refresh_scores(
        observations, location_info, model, scores_table
    )
    comparison = scores_table.read().join(refreshed, "obs_id", "left")
    output_exprs = [
        "coalesce(action, 'kept') AS action",
        "if(action IS NULL, score, old_score) AS old_score",
        "score",
    ]
    return comparison.selectExpr("obs_id", *DAY_KEY, *output_exprs)


def point_in_time_scores(
    spark: SparkSession,
    data_dir: str,
    first: date = TEST_START,
    last: date = SCORING_END,
) -> DataFrame:
    """Return point-in-time forecasts for each location and run date, along with the final actuals."""
    return rescoring.scores_as_known(
        *read_stored_tables(spark, data_dir),
        load_saved_model(spark, data_dir),
        first,
        last,
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    first: date = TEST_START,
    last: date = SCORING_END,
) -> DataFrame:
    """Measure each numeric feature's drift from its training distribution, by scoring month."""
    tables = read_stored_tables(spark, data_dir)
    in_scoring_period = col("date") >= first
    panel_df = build_panel(
        *tables, continents=ContinentFilter.NOT_NULL, before=last + timedelta(days=1)
    )
    filtered = panel_df.filter(in_scoring_period | expr(ContinentFilter.NAMED.value))
    return compute_monthly_drift(
        filtered.withColumn(
            "month_start", when(in_scoring_period, trunc("date", "month"))
        ),
        NUMERIC_COLUMNS,
    )


def explain_location_scores(
    spark: SparkSession,
    data_dir: str,
    first: date = TEST_START,
    last: date = SCORING_END,
) -> DataFrame:
    """Compute the saved model's mean feature contributions per location, relative to the overall mean score."""
    (observations, location_info), model = read_stored_tables(
        spark, data_dir
    ), load_saved_model(spark, data_dir)
    reports = scoring.reports_to_score(
        observations, scoring.coded_locations(location_info, model), first, last
    )
    return compute_mean_contributions(with_ratios(reports), model, ["location"])
