"""The commands' options."""

from argparse import ArgumentParser
from collections.abc import Callable
from dataclasses import fields

import epiloom
from epiloom.cli import commands
from epiloom.functions.parsing import parse_run_date
from epiloom.ml.settings import BoostingSettings
from epiloom.plans.forecasting import FORECAST_DAYS
from epiloom.plans.training import DEPTHS, LEARNING_RATES
from epiloom.queries.catalog import QUERIES
from epiloom.schema import FORECAST_START, SCORING_END, TEST_START

_MODEL_DIR_HELP = "a folder that the train command has saved a model in"
_STREAM_NAMES = [
    name.removeprefix("stream_") for name in QUERIES if name.startswith("stream_")
]


def build_parser() -> ArgumentParser:
    """A parser that leaves the chosen command's function in ``run_command``."""
    root = ArgumentParser(prog="epiloom", description=epiloom.__doc__)
    subparsers = root.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *option_groups: Callable) -> ArgumentParser:
        parser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        parser.set_defaults(run_command=run)
        for add_options in option_groups:
            add_options(parser)
        return parser

    command(commands.validate, _feed, _store)

    load = command(commands.load, _feed, _store)
    load.add_argument(
        "--date", type=parse_run_date, help="the run date of a daily load"
    )
    load.add_argument(
        "--append",
        action="store_true",
        help="add rows instead of replacing their dates",
    )

    command(commands.replay, _data, _store)
    command(commands.compact, _data, _out)
    command(commands.merge, _data, _out)
    command(commands.explore, _source, _history_end, _out)

    study = command(commands.study, _source, _history_end, _out)
    study.add_argument(
        "--location", required=True, help="the exact name of the location"
    )

    train = command(commands.train, _source, _training)
    train.add_argument("--model", required=True, help="the folder to save the model in")
    train.add_argument(
        "--target-passes",
        type=int,
        default=1,
        help="how often rows are labelled and dropped",
    )
    train.add_argument(
        "--location", help="a location whose own R-squared is reported too"
    )

    tune = command(commands.tune, _source, _training, _out)
    tune.add_argument(
        "--rates",
        type=float,
        nargs="+",
        default=LEARNING_RATES,
        help="the learning rates to try",
    )
    tune.add_argument(
        "--depths", type=int, nargs="+", default=DEPTHS, help="the tree depths to try"
    )

    command(commands.backtest, _source, _training, _out)

    score = command(commands.score, _source, _model, _scoring_range, _out)
    score.add_argument(
        "--date", type=parse_run_date, help="the run date of a daily scoring run"
    )

    command(commands.refresh, _source, _model, _out)
    command(commands.load_and_score, _feed, _store, _model, _scoring_range, _run, _out)

    whole = command(
        commands.load_train_score, _feed, _store, _settings, _scoring_range, _run, _out
    )
    whole.add_argument("--model", required=True, help="the folder to save the model in")

    forecast = command(commands.forecast, _source, _model, _history_end, _out)
    forecast.add_argument(
        "--days", type=int, default=FORECAST_DAYS, help="how many days to forecast"
    )

    command(commands.hindcast, _data, _model, _scoring_range, _out)

    stream = command(commands.stream, _data, _out)
    stream.add_argument(
        "name", choices=_STREAM_NAMES, metavar="name", help=", ".join(_STREAM_NAMES)
    )
    stream.add_argument("--model", help=f"for latest_scores: {_MODEL_DIR_HELP}")

    query = command(commands.query, _data)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("--out", help="the folder to store the result in")
    return root


def _data(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of the input tables")


def _store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the folder of the fact and location tables"
    )


def _out(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", required=True, help="the folder to store the result in"
    )


def _feed(parser: ArgumentParser) -> None:
    feed = parser.add_mutually_exclusive_group(required=True)
    feed.add_argument("--files", help="a downloaded JSON file, or a folder of them")
    feed.add_argument(
        "--feed-table", help="a Parquet table of downloads, shaped like feed_files"
    )


def _source(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", help="a folder that the load command has filled")
    source.add_argument(
        "--data", help="a folder with observations.parquet and location_info.parquet"
    )


def _model(parser: ArgumentParser) -> None:
    model = parser.add_mutually_exclusive_group(required=True)
    model.add_argument("--model", help=_MODEL_DIR_HELP)
    model.add_argument(
        "--nodes", help="a Parquet table of tree nodes over unscaled features"
    )


def _run(parser: ArgumentParser) -> None:
    parser.add_argument("--run", required=True, help="a name for this run")


def _add_date_argument(
    parser: ArgumentParser, option: str, default: object, meaning: str
) -> None:
    parser.add_argument(
        option,
        type=parse_run_date,
        default=default,
        help=f"{meaning} (default: %(default)s)",
    )


def _history_end(parser: ArgumentParser) -> None:
    _add_date_argument(
        parser,
        "--forecast-start",
        FORECAST_START,
        "reports from this day on are not used",
    )


def _scoring_range(parser: ArgumentParser) -> None:
    _add_date_argument(parser, "--first", TEST_START, "the first day to score")
    _add_date_argument(parser, "--last", SCORING_END, "the last day to score")


def _training(parser: ArgumentParser) -> None:
    _add_date_argument(
        parser, "--test-start", TEST_START, "reports from this day on are held out"
    )
    _history_end(parser)
    _settings(parser)


def _settings(parser: ArgumentParser) -> None:
    for field in fields(BoostingSettings):
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )
