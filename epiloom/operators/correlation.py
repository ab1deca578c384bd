"""Correlations and simple linear regressions over pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from epiloom.functions.arithmetic import has_multiple_values
from epiloom.functions.constants import string_array_literal
from epiloom.operators.columns import unpivot_columns
from epiloom.session import ship_library

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "ss_a",
    "ss_b",
    "ss_ab",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
)


def fit_regression_lines(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], target: str = "target"
) -> DataFrame:
    """Regress ``target`` on each of ``columns`` per group, reporting the observation count as ``pairs``.

    ``slope`` and ``intercept`` are null if the column is constant. ``correlation`` is null if
    either the column or the target is constant.
    """
    long_df = unpivot_columns(
        df.filter(col(target).isNotNull()), [*keys, target], columns
    )
    covariance = covar_pop("value", target)
    variance = var_pop("value")
    slope = when(
        has_multiple_values(target), try_divide(covariance, variance)
    ).otherwise(0.0)
    correlation = try_divide(covariance, sqrt(variance) * stddev_pop(target))
    return long_df.groupBy(*keys, "column_name").agg(
        count("*").alias("pairs"),
        when(has_multiple_values("value"), slope).alias("slope"),
        when(has_multiple_values("value"), avg(target) - slope * avg("value")).alias(
            "intercept"
        ),
        when(
            has_multiple_values("value") & has_multiple_values(target), correlation
        ).alias("correlation"),
    )


def compute_target_correlations(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    low: float | None = None,
    high: float | None = None,
) -> DataFrame:
    """Return the non-null Pearson correlations of ``columns`` with ``target``, optionally filtered to a range."""
    correlations_df = fit_regression_lines(df, keys, columns).dropna(
        subset="correlation"
    )
    if low is not None:
        correlations_df = correlations_df.filter(col("correlation") >= low)
    if high is not None:
        correlations_df = correlations_df.filter(col("correlation") <= high)
    return correlations_df.select(*keys, "column_name", "pairs", "correlation")


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every pair of columns in a single pass.

    Each task reduces its rows to central moments for each column pair, so the shuffle carries
    one row per task and pair regardless of data volume.
    """
    ship_library(df.sparkSession)
    columns = sorted(columns)
    schema = "a int, b int, " + ", ".join(f"{name} double" for name in _MOMENTS)
    # Add an all-null row so that every pair appears in the output, even for empty input.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *[f"double(NULL) AS {name}" for name in columns]
    )
    moments_df = (
        df.select(*columns)
        .unionByName(null_row_df)
        .mapInArrow(partial(_compute_partition_moments, len(columns)), schema)
    )

    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    mean_shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(n * col(f"mean_{side}")).over(pair_window), F.sum(n).over(pair_window)
        )
        for side in "ab"
    }
    ss_a = F.sum(col("ss_a") + n * col("shift_a") ** 2)
    ss_b = F.sum(col("ss_b") + n * col("shift_b") ** 2)
    ss_ab = F.sum(col("ss_ab") + n * col("shift_a") * col("shift_b"))
    is_defined = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    matrix_df = (
        moments_df.withColumns(mean_shifts)
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("long").alias("pairs"),
            when(is_defined, try_divide(ss_ab, sqrt(ss_a) * sqrt(ss_b))).alias(
                "correlation"
            ),
        )
    )
    labels = string_array_literal(columns)
    return matrix_df.select(
        labels[col("a")].alias("column_a"),
        labels[col("b")].alias("column_b"),
        "pairs",
        "correlation",
    )


def _compute_partition_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_moments = None
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        batch_moments = np.hstack(
            [_compute_pairwise_moments(values, index) for index in range(width - 1)]
        )
        partition_moments = (
            batch_moments
            if partition_moments is None
            else _merged(partition_moments, batch_moments)
        )
    if partition_moments is not None:
        pair_indices = [index.astype(np.int32) for index in np.triu_indices(width, 1)]
        yield pa.record_batch(
            [*pair_indices, *partition_moments], names=["a", "b", *_MOMENTS]
        )


def _compute_pairwise_moments(values: np.ndarray, index: int) -> np.ndarray:
    """Return the moments of column ``index`` paired with each later column, as rows in ``_MOMENTS`` order."""
    is_valid = ~np.isnan(values[index])
    later_columns = values[index + 1 :, is_valid]
    both_valid = ~np.isnan(later_columns)
    pair_values = np.stack(
        [np.broadcast_to(values[index, is_valid], later_columns.shape), later_columns]
    )
    n = both_valid.sum(axis=1)
    means = pair_values.sum(axis=2, where=both_valid) / np.maximum(n, 1)
    centred = np.where(both_valid, pair_values - means[:, :, None], 0.0)
    return np.vstack(
        [
            n,
            means,
            np.einsum("spr,spr->sp", centred, centred),
            np.einsum("pr,pr->p", *centred),
            pair_values.min(axis=2, where=both_valid, initial=np.inf),
            pair_values.max(axis=2, where=both_valid, initial=-np.inf),
        ]
    )


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    mean_delta = right[1:3] - left[1:3]
    ss_between = (
        left[0]
        * right_weight
        * np.vstack([mean_delta**2, mean_delta[0] * mean_delta[1]])
    )
    return np.vstack(
        [
            n,
            left[1:3] + mean_delta * right_weight,
            left[3:6] + right[3:6] + ss_between,
            np.minimum(left[6:8], right[6:8]),
            np.maximum(left[8:10], right[8:10]),
        ]
    )
