"""Command-line interface: ``python -m epiloom <command>``."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from epiloom.cli.arguments import build_parser
from epiloom.session import build_session
from epiloom.sources.storage import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, validating its arguments before starting Spark."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("epiloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.run_command(spark, args)
