"""Helpers that broadcast, materialize or repartition based on input size.

An input is small if its files total at most ``spark.epiloom.smallInputBytes``. The default is 10 MB,
matching Spark's default broadcast threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from epiloom.sources.storage import materialize

SMALL_INPUT_BYTES_KEY = "spark.epiloom.smallInputBytes"
_DEFAULT_SMALL_INPUT_BYTES = 10 * 2**20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total source size of ``df`` without running a job. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` fit the small-input threshold. Always false for streams."""
    threshold = int(
        df.sparkSession.conf.get(SMALL_INPUT_BYTES_KEY, str(_DEFAULT_SMALL_INPUT_BYTES))
    )
    return not df.isStreaming and estimate_input_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise leave it to a shuffle join."""
    return broadcast(df) if is_small(df) else df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores so expensive per-row work does not run in one task.

    A large input already has enough splits and is not shuffled.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
        if is_small(df)
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
