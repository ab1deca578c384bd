"""Monthly data drift relative to a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from epiloom.functions.constants import string_array_literal
from epiloom.operators.columns import unpivot_columns
from epiloom.operators.distributions import value_counts
from epiloom.operators.ranking import with_running_total
from epiloom.sources.storage import materialize

_ALL_ROWS_COLUMN = "_every_row"


def compute_monthly_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each month's distribution of ``columns`` with the training rows, whose ``month_start`` is null.

    Return row and non-null value counts for both sets, the count of monthly values outside the training
    range (``out_of_range``), and the exact Kolmogorov-Smirnov ``distance``. The input is scanned once;
    the empirical CDFs come from cumulative counts over the distinct values.
    """
    long_df = unpivot_columns(
        df.withColumn(_ALL_ROWS_COLUMN, lit(0.0)),
        ["month_start"],
        [*columns, _ALL_ROWS_COLUMN],
    )
    counts_df = value_counts(long_df, ["column_name", "month_start"])
    totals_df = counts_df.groupBy("month_start", "column_name").agg(
        F.sum("count").alias("size")
    )
    sizes_df = totals_df.groupBy("month_start").agg(
        map_from_entries(collect_list(struct("column_name", "size")))
    )
    sizes_df = sizes_df.toDF("month_start", "sizes")
    column_name = explode(string_array_literal(columns)).alias("column_name")

    def get_sample_sizes(prefix: str, condition: str) -> DataFrame:
        size_exprs = [
            f"sizes['{_ALL_ROWS_COLUMN}'] AS {prefix}_rows",
            f"try_element_at(sizes, column_name) AS {prefix}_values",
        ]
        return (
            sizes_df.filter(condition)
            .select("*", column_name)
            .selectExpr("month_start", "column_name", *size_exprs)
        )

    train_sizes_df = get_sample_sizes("train", "month_start IS NULL").drop(
        "month_start"
    )
    report_df = (
        get_sample_sizes("month", "month_start IS NOT NULL")
        .join(train_sizes_df, "column_name", "left")
        .fillna(0)
    )
    return report_df.join(
        _compute_ks_distances(counts_df), ["column_name", "month_start"], "left"
    ).select(
        "month_start",
        "column_name",
        "train_rows",
        "month_rows",
        "train_values",
        "month_values",
        when(col("train_values") > 0, zeroifnull("out_of_range")).alias("out_of_range"),
        "distance",
    )


def _compute_ks_distances(counts_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance and out-of-range count per column and month.

    Only the training CDF changes between a month's consecutive values, so the largest difference
    occurs at or just below one of those values.
    """
    train_count = F.sum(when(isnull("month_start"), col("count")).otherwise(0)).alias(
        "count"
    )
    train_counts_df = materialize(
        counts_df.groupBy("column_name", "value").agg(train_count)
    )

    def compute_ecdf(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        cumulative_df = with_running_total(df, keys, ["value"], col("count")).filter(
            "total > 0"
        )
        ecdf_exprs = [
            f"(through - count) / total AS {prefix}_below",
            f"through / total AS {prefix}_through",
        ]
        return cumulative_df.selectExpr(
            *keys, "value", f"count AS {prefix}_count", *ecdf_exprs
        )

    monthly_ecdf_df = compute_ecdf(
        counts_df.dropna(subset="month_start"), ["column_name", "month_start"], "month"
    )
    joined_df = monthly_ecdf_df.join(
        compute_ecdf(train_counts_df, ["column_name"], "train"),
        ["column_name", "value"],
    )
    return joined_df.groupBy("column_name", "month_start").agg(
        expr(
            "sum(if(train_through = 0 OR train_below = 1, month_count, 0)) AS out_of_range"
        ),
        expr(
            "max(greatest(abs(month_below - train_below), abs(month_through - train_through))) AS distance"
        ),
    )
