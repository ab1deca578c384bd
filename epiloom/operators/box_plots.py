"""Box plot statistics: quartiles, whiskers extending to the most extreme inliers, and outlier counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, greatest, least, lit, size, when

from epiloom.functions.parsing import quoted
from epiloom.operators.columns import unpivot_columns
from epiloom.operators.distributions import (
    QUARTILES,
    compute_exact_quartiles,
    interpolate_quartiles,
    value_counts,
)
from epiloom.operators.skew import lookup_join, split_by_key_size
from epiloom.sources.storage import materialize

FENCE_IQR_MULTIPLIER = 1.5
# Relative tolerance for floating-point rounding error when comparing a value to a fence.
FENCE_TOLERANCE = 1e-9


def compute_box_stats(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute exact box plot statistics per ``key`` for each of ``columns`` that has non-null values.

    Keys with a bounded row count are sorted in memory after a single shuffle for all columns.
    Larger keys are never collected into a single task.
    """
    small_keys_df, large_keys_df = split_by_key_size(df, key)
    stats_df = _box_stats_from_arrays(small_keys_df, key, columns)
    return (
        stats_df
        if large_keys_df is None
        else stats_df.unionByName(_box_stats_from_counts(large_keys_df, key, columns))
    )


def _box_stats_from_arrays(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    sorted_arrays = [
        expr(f"sort_array(collect_list({column})) AS {column}")
        for column in map(quoted, columns)
    ]
    arrays_df = unpivot_columns(
        df.groupBy(key).agg(*sorted_arrays), [key], columns, nulls=True
    )
    arrays_df = arrays_df.withColumn("value_count", size("value").cast("long")).filter(
        "value_count > 0"
    )
    quartiles_df = arrays_df.select(
        "*", *interpolate_quartiles(lambda position: get("value", position.cast("int")))
    )
    quartiles_df = quartiles_df.withColumn(
        "ordinary", F.filter("value", lambda value: ~_is_outlier(value))
    )
    inlier_count = size("ordinary")
    stat_columns = _whisker_and_outlier_columns(
        get("ordinary", 0), get("ordinary", inlier_count - 1), inlier_count
    )
    return quartiles_df.select(
        key, "column_name", "value_count", *QUARTILES, *stat_columns
    )


def _box_stats_from_counts(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    keys = [key, "column_name"]
    counts_df = value_counts(unpivot_columns(df, [key], columns), keys)
    joined_df = lookup_join(
        counts_df, materialize(compute_exact_quartiles(counts_df, keys)), keys
    )
    is_inlier = ~_is_outlier(col("value"))
    inlier_value = when(is_inlier, col("value"))
    inlier_count = when(is_inlier, col("count")).otherwise(0)
    return joined_df.groupBy(*keys, "value_count", *QUARTILES).agg(
        *_whisker_and_outlier_columns(
            F.min(inlier_value), F.max(inlier_value), F.sum(inlier_count)
        )
    )


def _is_outlier(value: Column) -> Column:
    q25, q75 = col("q25"), col("q75")
    fence_offset = FENCE_IQR_MULTIPLIER * (q75 - q25)
    excess = greatest(q25 - fence_offset - value, value - (q75 + fence_offset))
    return ~value.between(q25, q75) & (
        excess > FENCE_TOLERANCE * greatest(lit(1.0), F.abs(value))
    )


def _whisker_and_outlier_columns(
    inlier_min: Column, inlier_max: Column, inlier_count: Column
) -> list[Column]:
    """Build the whisker and outlier count columns from the minimum, maximum and count of the inliers."""
    return [
        least("q25", inlier_min).alias("whisker_low"),
        greatest("q75", inlier_max).alias("whisker_high"),
        (col("value_count") - inlier_count).alias("outliers"),
    ]
