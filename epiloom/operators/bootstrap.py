"""95% confidence intervals using the Poisson bootstrap (Hanley and MacGibbon, 2006).

Each row gets its own Poisson(1) weight in every resample, seeded by its ``obs_id``. A group can
therefore be split into buckets whose weighted sums are computed in separate tasks and then merged.
Bucket assignment and order depend only on the data, so the bounds are independent of partitioning.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, lit, pmod, sqrt, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.operators.columns import unpivot_columns
from epiloom.session import ship_library
from epiloom.sources.sizes import broadcast_if_small, repartition_if_small
from epiloom.sources.storage import materialize

CI_PERCENTILES = (2.5, 97.5)

# A group of n rows is split into sqrt(n / _PIECE_SCALE) buckets, keeping both the bucket size
# and the number of partial sums small.
_PIECE_SCALE = 2_000
_ROWS_PER_BATCH = 256
# Maps each 16-bit random number to a Poisson(1) weight.
_POISSON_LOOKUP_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(float)


def bootstrap_mean_intervals(
    long_df: DataFrame, keys: Sequence[str], resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Return ``value_count``, ``mean`` and the bootstrap bounds ``ci_low`` and ``ci_high`` for each group."""

    def compute_interval(
        sums: np.ndarray, resampled_sums: np.ndarray, low: float, high: float
    ) -> list[Sequence]:
        bounds = np.percentile(
            resampled_sums[:, 1] / resampled_sums[:, 0], CI_PERCENTILES
        ).clip(low, high)
        return [[stat] for stat in (int(sums[0]), sums[1] / sums[0], *bounds)]

    stats_ddl = "value_count bigint, mean double, ci_low double, ci_high double"
    return _resample(
        long_df,
        keys,
        [col("value")],
        lit(True),
        compute_interval,
        stats_ddl,
        resamples,
        seed,
    )


def bootstrap_regression_bands(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    points: int = 20,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute per-group confidence bands for the regression of ``target`` on each of ``columns``.

    Return ``fit``, ``band_low`` and ``band_high`` at evenly spaced points ``x`` across the column's
    range. A constant column has no regression line and produces no rows.
    """

    def compute_band(
        sums: np.ndarray, resampled_sums: np.ndarray, low: float, high: float
    ) -> list[Sequence]:
        grid = np.linspace(low, high, points)
        bounds = np.percentile(
            np.sort(_evaluate_regression_lines(resampled_sums, grid - low)),
            CI_PERCENTILES,
            axis=1,
        )
        return [
            [int(sums[0])] * points,
            range(1, points + 1),
            grid,
            _evaluate_regression_lines(sums[None], grid - low)[:, 0],
            *bounds,
        ]

    x = col("value") - col("low")
    y = col("target")
    long_df = unpivot_columns(df, [*keys, "obs_id", "target"], columns)
    has_variance = col("low") < col("high")
    stats_ddl = "pairs bigint, point int, x double, fit double, band_low double, band_high double"
    return _resample(
        long_df,
        [*keys, "column_name"],
        [x, y, x * x, x * y],
        has_variance,
        compute_band,
        stats_ddl,
        resamples,
        seed,
    )


def generate_poisson_weights(row_seeds: np.ndarray, resamples: int) -> np.ndarray:
    """Generate a weight per row and resample from a SplitMix64 stream initialized with the row's 64-bit seed."""
    increments = np.arange(
        1, math.ceil(resamples / 4) + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    bits = row_seeds.view(np.uint64)[:, None] + increments
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return _POISSON_LOOKUP_TABLE.take(bits.view(np.uint16)[:, :resamples])


def _resample(
    long_df: DataFrame,
    keys: Sequence[str],
    terms: Sequence[Column],
    group_filter: Column,
    compute_stats: Callable[[np.ndarray, np.ndarray, float, float], list[Sequence]],
    stats_ddl: str,
    resamples: int,
    seed: int,
) -> DataFrame:
    """Bootstrap each group and call ``compute_stats`` to produce the columns declared in ``stats_ddl``.

    The callback receives the row count and sums of ``terms``, the same for each non-empty resample,
    and the minimum and maximum value. Group keys must not be null.
    """
    ship_library(long_df.sparkSession)
    long_df = materialize(long_df)
    num_buckets = ceil(sqrt(F.count("*") / _PIECE_SCALE)).alias("pieces")
    groups_df = long_df.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), num_buckets
    )
    row_seed = xxhash64(lit(seed), "obs_id")
    bucketed_df = long_df.join(
        broadcast_if_small(materialize(groups_df.where(group_filter))), list(keys)
    ).select(
        *keys,
        "low",
        "high",
        pmod(row_seed, "pieces").alias("piece"),
        row_seed.alias("row_seed"),
        array(lit(1.0), *terms).alias("terms"),
    )
    bucket_columns = [*keys, "low", "high", "piece"]
    bucket_schema = StructType(
        [
            *bucketed_df.select(*bucket_columns).schema,
            *StructType.fromDDL("sums binary"),
        ]
    ).toNullable()
    output_schema = StructType(
        [*long_df.select(*keys).schema, *StructType.fromDDL(stats_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("row_seed")
        row_seeds = bucket["row_seed"].to_numpy()
        values = (
            bucket["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(bucket), -1)
        )
        batches = (
            slice(start, start + _ROWS_PER_BATCH)
            for start in range(0, len(bucket), _ROWS_PER_BATCH)
        )
        resampled_sums = sum(
            generate_poisson_weights(row_seeds[batch], resamples).T @ values[batch]
            for batch in batches
        )
        sums = np.vstack([values.sum(axis=0), resampled_sums])
        return bucket.select(bucket_columns)[:1].append_column(
            "sums", pa.array([sums.tobytes()])
        )

    def finalize_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sums = sum(
            np.frombuffer(partial_sums.as_py())
            for partial_sums in group.sort_by("piece")["sums"]
        ).reshape(resamples + 1, -1)
        columns = compute_stats(
            sums[0],
            sums[1:][sums[1:, 0] > 0],
            group["low"][0].as_py(),
            group["high"][0].as_py(),
        )
        return pa.table(
            [*(pa.repeat(value, len(columns[0])) for value in key), *columns],
            schema=arrow_schema,
        )

    partial_sums_df = (
        repartition_if_small(bucketed_df, *keys, "piece")
        .groupBy(*keys, "piece")
        .applyInArrow(sum_bucket, bucket_schema)
    )
    return partial_sums_df.groupBy(*keys).applyInArrow(finalize_group, output_schema)


def _evaluate_regression_lines(sums: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Evaluate one least-squares line per row of ``sums`` at each grid point.

    Each row holds (n, sum_x, sum_y, sum_xx, sum_xy). The slope is zero if x is constant.
    """
    mean_x, mean_y, mean_xx, mean_xy = (sums[:, 1:] / sums[:, :1]).T
    variance = mean_xx - mean_x * mean_x
    slope = np.divide(
        mean_xy - mean_x * mean_y,
        variance,
        out=np.zeros_like(mean_x),
        where=variance > 1e-12 * mean_xx,
    )
    return mean_y + slope * (grid[:, None] - mean_x)
