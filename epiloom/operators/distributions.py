"""Exact and approximate distribution statistics.

``long_df`` arguments use the long format produced by ``unpivot_columns``: group columns and a non-null ``value``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    cbrt,
    ceil,
    col,
    floor,
    greatest,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    log2,
    sqrt,
    std,
    try_divide,
    when,
)

from epiloom.functions.parsing import quoted
from epiloom.operators.columns import (
    sketch_columns,
    unpivot_columns,
    add_missing_summary_rows,
)
from epiloom.operators.ranking import with_running_total
from epiloom.operators.skew import lookup_join
from epiloom.sources.storage import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
Z_SCORE_95 = 1.96


def value_counts(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each distinct value per group. The result is materialized because every caller reads it twice."""
    return materialize(long_df.groupBy(*keys, "value").count())


def interpolate_quartiles(value_at: Callable[[Column], Column]) -> list[Column]:
    """Linearly interpolate the quartiles of ``value_count`` sorted values, given a lookup by 0-based position."""

    def interpolate_quantile(probability: float) -> Column:
        position = (col("value_count") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return [
        interpolate_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]


def compute_exact_quartiles(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``value_count``, minimum, maximum and quartiles from its value counts.

    Spark's ``percentile`` holds all values of a group in one task's memory. To avoid that, this uses
    a cumulative count to rank the values and keeps only those at the quartile positions.
    """
    cumulative_df = with_running_total(
        counts_df, keys, ["value"], col("count")
    ).withColumnRenamed("total", "value_count")
    quartiles = interpolate_quartiles(
        lambda position: F.min(when(col("through") > position, col("value")))
    )
    return cumulative_df.groupBy(*keys, "value_count").agg(
        *quartiles, *_min_max_aggregates()
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each of ``columns``."""
    counts_df = value_counts(unpivot_columns(df, [], columns), ["column_name"])
    value, count = col("value"), col("count")
    means_df = counts_df.groupBy("column_name").agg(
        (F.sum(value * count) / F.sum(count)).alias("mean")
    )
    variance = try_divide(F.sum(count * (value - col("mean")) ** 2), F.sum(count) - 1)
    # The means are safe to broadcast: there is only one row per column.
    moments = counts_df.join(broadcast(means_df), "column_name").groupBy(
        "column_name", "mean"
    )
    moments = moments.agg(sqrt(variance).alias("std"))
    summary_df = moments.join(
        compute_exact_quartiles(counts_df, ["column_name"]), "column_name"
    )
    return add_missing_summary_rows(summary_df, columns, "value_count").select(
        "column_name", "value_count", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def compute_approximate_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 10_000
) -> DataFrame:
    """Compute each column's exact count, minimum and maximum, and estimate its quartiles with a KLL sketch.

    At the default sketch size, the normalized rank error is below 0.03% with 99% confidence.
    """

    def build_agg_sql(name: str) -> str:
        column = quoted(name)
        sketch_sql = f"kll_sketch_agg_double({column}, {sketch_size})"
        return f"count({column}) AS size, min({column}) AS low, max({column}) AS high, {sketch_sql} AS sketch"

    summary_df = sketch_columns(df, columns, build_agg_sql).agg(
        F.sum("size").alias("value_count"),
        F.min("low").alias("minimum"),
        F.max("high").alias("maximum"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    quartiles = [
        when(
            col("value_count") > 0,
            kll_sketch_get_quantile_double("sketch", lit(probability)),
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]
    summary_df = summary_df.select(
        "column_name", "value_count", "minimum", *quartiles, "maximum"
    )
    return add_missing_summary_rows(summary_df, columns, "value_count")


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("minimum"), F.max("value").alias("maximum")]


def histogram(
    long_df: DataFrame, keys: Sequence[str], bins: int | None, sparse: bool = False
) -> DataFrame:
    """Compute a histogram with ``bins`` equal-width bins over each group's range, omitting empty bins.

    If ``bins`` is None, the bin count is derived from each group's size and spread. It is capped at
    the group's number of values unless ``sparse`` is set.
    """
    counts_df = value_counts(long_df, keys)
    if bins is None:
        auto_bins = (
            _auto_bin_count() if sparse else least(_auto_bin_count(), "value_count")
        )
        bin_spec_df = compute_exact_quartiles(counts_df, keys).withColumn(
            "bins", auto_bins
        )
    else:
        bin_spec_df = (
            counts_df.groupBy(*keys)
            .agg(*_min_max_aggregates())
            .withColumn("bins", lit(bins))
        )
    minimum = col("minimum")
    value_range = col("maximum") - col("minimum")
    num_bins = col("bins")
    raw_bin = floor((col("value") - minimum) * num_bins / value_range) + 1
    bin_number = (
        when(value_range == 0, 1)
        .otherwise(least(raw_bin, num_bins))
        .cast("bigint" if sparse else "int")
        .alias("bin")
    )
    binned = lookup_join(counts_df, bin_spec_df, keys).groupBy(
        *keys, "minimum", "maximum", "bins", bin_number
    )
    return binned.agg(F.sum("count").alias("row_count")).select(
        *keys,
        "bin",
        (minimum + (col("bin") - 1) * value_range / num_bins).alias("bin_low"),
        (minimum + col("bin") * value_range / num_bins).alias("bin_high"),
        "row_count",
    )


def _auto_bin_count() -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    value_count = col("value_count")
    value_range = col("maximum") - col("minimum")
    freedman_diaconis_bins = try_divide(
        value_range * cbrt(value_count), 2 * (col("q75") - col("q25"))
    )
    # Subtract an epsilon so that floating-point error does not round a whole number up.
    return ceil(greatest(log2(value_count) + 1, freedman_diaconis_bins) - 1e-9)


def compute_mean_intervals(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's mean and 95% confidence interval using the normal approximation, ignoring nulls."""
    summary_df = long_df.groupBy(*keys).agg(
        F.count("value").alias("value_count"),
        avg("value").alias("mean"),
        std("value").alias("std"),
    )
    margin = try_divide(Z_SCORE_95 * col("std"), sqrt("value_count"))
    return summary_df.withColumns(
        {"ci_low": col("mean") - margin, "ci_high": col("mean") + margin}
    )
