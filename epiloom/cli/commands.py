"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from epiloom.ml.model import NextDayModel
from epiloom.ml.settings import BoostingSettings
from epiloom.ml.trees import TreeEnsemble
from epiloom.operators.panel import current_locations
from epiloom.plans import (
    end_to_end,
    exploration,
    forecasting,
    loading,
    maintenance,
    rescoring,
    scoring,
    training,
)
from epiloom.plans.location_study import write_study
from epiloom.plans.store import Store
from epiloom.queries.catalog import QUERIES
from epiloom.sources.inputs import (
    SCHEMAS,
    read_inputs,
    read_landed_files,
    read_input_all_columns,
)
from epiloom.sources.table import Table


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate downloads without loading them, and record rejected files in the store."""
    results_df = loading.validate_files(
        _read_feed(spark, args), Store(spark, args.store).rejected_files
    )
    results_df.groupBy("verdict").count().orderBy("verdict").show()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load downloads into the store: a full load, or one day's facts with --date."""
    loading.load_feed(
        _read_feed(spark, args), Store(spark, args.store), args.date, args.append
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Process a queue of load requests, resuming where the previous run stopped."""
    requests, records = read_inputs(spark, args.data, "run_requests", "raw_locations")
    loading.replay_runs(requests, records, Store(spark, args.store)).orderBy(
        "run_id"
    ).show(truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the append-only facts to one current row per location and date."""
    facts_table = Table.by_month(spark, f"{args.out}/facts")
    unplaced_table = Table(spark, f"{args.out}/unplaced")
    maintenance.compact_facts(
        read_input_all_columns(spark, args.data, "observations"),
        facts_table,
        unplaced_table,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the parsed download into current facts and locations, initialized from the stored tables."""
    observations, location_info, records = read_inputs(
        spark, args.data, "observations", "location_info", "raw_locations"
    )
    facts_table = Table.by_month(spark, f"{args.out}/current_facts")
    locations_table = Table(spark, f"{args.out}/current_locations")
    if not facts_table.exists:
        facts_table.replace(maintenance.current_facts(observations))
    if not locations_table.exists:
        locations_table.replace(current_locations(location_info))
    for merged_df in (
        maintenance.merge_download(records, facts_table),
        maintenance.merge_locations(records, locations_table),
    ):
        merged_df.groupBy("action").count().orderBy("action").show()


def explore(spark: SparkSession, args: Namespace) -> None:
    """Write the exploration report."""
    exploration.write_report(
        *_read_stored_tables(spark, args), args.out, args.forecast_start
    )


def study(spark: SparkSession, args: Namespace) -> None:
    """Write the correlations, curves, histogram, linear fits and box plot statistics for one location."""
    observations, _ = _read_stored_tables(spark, args)
    write_study(observations, args.location, args.out, args.forecast_start)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the next-day model, save it and report its R-squared on the test period."""
    options = [*_get_training_arguments(args), args.target_passes, args.location]
    training.train_model(*_read_stored_tables(spark, args), args.model, *options)


def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate learning rates and depths, and report the best."""
    results_df = training.tune_model(
        *_read_stored_tables(spark, args),
        *_get_training_arguments(args),
        args.rates,
        args.depths,
    )
    Table(spark, args.out).replace(results_df)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Retrain at the start of each test month and measure the error in that month."""
    results_df = training.backtest_by_month(
        *_read_stored_tables(spark, args), *_get_training_arguments(args)
    )
    Table(spark, args.out).replace(results_df)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a date range, or one day with --date, and write the scores as JSON Lines."""
    tables = _read_stored_tables(spark, args)
    scores_table = Table.by_month(spark, args.out, file_format="json")
    start_date, end_date = (
        (args.date, args.date) if args.date else (args.first, args.last)
    )
    if args.model:
        scored_df = scoring.score_range_with_model(
            *tables,
            NextDayModel.load(spark, args.model),
            scores_table,
            start_date,
            end_date,
        )
    elif args.date:
        scored_df = scoring.score_day(
            *tables, _load_tree_ensemble(spark, args), scores_table, args.date
        )
    else:
        scored_df = scoring.score_range(
            *tables,
            _load_tree_ensemble(spark, args),
            scores_table,
            start_date,
            end_date,
        )
    scoring.last_scores(scored_df).show(truncate=False)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Score reports missing from the table in --out, and rescore those affected by late-arriving reports."""
    scores_table = Table.by_month(spark, args.out)
    refreshed_df = rescoring.refresh_scores(
        *_read_stored_tables(spark, args),
        _load_tree_ensemble(spark, args),
        scores_table,
    )
    refreshed_df.groupBy("action").count().orderBy("action").show()


def load_and_score(spark: SparkSession, args: Namespace) -> None:
    """Load and score downloads; reuse a --run name to resume from its unfinished stage."""
    store = Store(spark, args.store)
    scores_table = Table.by_month(spark, args.out, file_format="json")
    end_to_end.load_and_score(
        _read_feed(spark, args),
        store,
        _load_tree_ensemble(spark, args),
        scores_table,
        args.run,
        args.first,
        args.last,
    )


def load_train_score(spark: SparkSession, args: Namespace) -> None:
    """Load downloads, train on the days before --first and score; reuse a --run name to resume it."""
    store = Store(spark, args.store)
    scores_table = Table.by_month(spark, args.out, file_format="json")
    options = [args.run, args.first, args.last, _build_boosting_settings(args)]
    end_to_end.load_train_and_score(
        _read_feed(spark, args), store, args.model, scores_table, *options
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast several days ahead from each location's latest reports."""
    tables = _read_stored_tables(spark, args)
    ensemble = _load_tree_ensemble(spark, args)
    Table(spark, args.out).replace(
        forecasting.forecast_ahead(*tables, ensemble, args.forecast_start, args.days)
    )


def hindcast(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct each past day's point-in-time forecast from the reports loaded as of that day."""
    tables = _read_stored_tables(spark, args)
    ensemble = _load_tree_ensemble(spark, args)
    Table(spark, args.out).replace(
        rescoring.scores_as_known(*tables, ensemble, args.first, args.last)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a stream's tables in --out with newly landed files."""
    options = {"model_path": args.model} if args.name == "latest_scores" else {}
    QUERIES[f"stream_{args.name}"](spark, args.data, args.out, **options)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows, or write the full result with --out."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.out:
        Table(spark, args.out).replace(result_df)
    else:
        result_df.show(truncate=40)


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return read_landed_files(spark, args.files)
    return spark.read.schema(SCHEMAS["feed_files"]).parquet(args.feed_table)


def _read_stored_tables(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    if args.data:
        return read_inputs(spark, args.data, "observations", "location_info")
    store = Store(spark, args.store)
    return [store.observations(), store.location_info()]


def _load_tree_ensemble(spark: SparkSession, args: Namespace) -> TreeEnsemble:
    if args.model:
        return NextDayModel.load(spark, args.model).scorer
    return TreeEnsemble.load(spark.read.parquet(args.nodes))


def _build_boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{field.name: getattr(args, field.name) for field in fields(BoostingSettings)}
    )


def _get_training_arguments(args: Namespace) -> tuple:
    return args.test_start, args.forecast_start, _build_boosting_settings(args)
