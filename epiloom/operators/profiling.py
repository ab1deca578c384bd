"""Data profiling: completeness, cardinality, duplicate rows and cast failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    size,
    struct,
    trim,
    when,
    zeroifnull,
)

from epiloom.functions.parsing import parse_finite_number, quoted, parse_iso_date
from epiloom.operators.columns import (
    sketch_columns,
    summarize_columns,
    unpivot_columns,
    typed,
    cast_column_sql,
    add_missing_summary_rows,
)
from epiloom.operators.ranking import rank_within_group
from epiloom.schema import MEASURES

CAST_FAILURE_COLUMN = "_untypable"


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return each column's target type and its non-null counts before and after casting."""
    source_types = dict(raw_df.dtypes)
    target_types = dict(typed(raw_df).dtypes)

    def build_metrics_sql(name: str) -> str:
        return (
            f"'{target_types[name]}' AS data_type, count(*) AS row_count, count({quoted(name)}) AS raw_non_null, "
            f"count({cast_column_sql(name, source_types[name])}) AS non_null"
        )

    return summarize_columns(raw_df, raw_df.columns, build_metrics_sql)


def profile_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count (within about 1%)."""

    def build_metrics_sql(name: str) -> str:
        # Hash the values first because the sketch would ignore empty strings.
        sketch = f"hll_sketch_agg(CASE WHEN {quoted(name)} IS NOT NULL THEN xxhash64({quoted(name)}) END, 14)"
        return f"count({quoted(name)}) AS non_null, {sketch} AS sketch"

    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values")
    summary = sketch_columns(df, columns, build_metrics_sql).agg(
        F.sum("non_null").alias("non_null"), estimate
    )
    return add_missing_summary_rows(summary, columns, "non_null", "distinct_values")


def count_duplicates(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Count duplicate reports for ``locations``, both excluding and including ``date`` in the comparison.

    The wide rows are shuffled only once: each group's set of dates is bounded by the calendar, so
    it is safe to collect, and the locations are joined after aggregation.
    """
    group_columns = [name for name in reports.columns if name != "date"]
    groups = reports.groupBy(*group_columns).agg(
        count("*").alias("rows"), size(collect_set("date")).alias("days")
    )
    metrics = {
        "row_count": col("rows"),
        "duplicates": col("rows") - 1,
        "same_day_duplicates": col("rows") - col("days"),
    }
    by_location = groups.groupBy("location").agg(
        *[F.sum(metric).alias(name) for name, metric in metrics.items()]
    )
    matched = by_location.join(locations, "location", "left_semi")
    return matched.agg(*[zeroifnull(F.sum(name)).alias(name) for name in metrics])


def rank_categories(
    df: DataFrame, columns: Sequence[str], weight: str = "row_count"
) -> DataFrame:
    """Rank the values of each categorical column by total ``weight`` in descending order."""
    counts = (
        unpivot_columns(df, [weight], columns)
        .groupBy("column_name", "value")
        .agg(F.sum(weight).alias(weight))
    )
    ranked = rank_within_group(
        counts.withColumn("_lightness", -col(weight)),
        "column_name",
        ["_lightness", "value"],
    )
    return ranked.drop("_lightness")


def cast_with_failures(facts: DataFrame) -> DataFrame:
    """Cast facts, keeping the raw row in ``CAST_FAILURE_COLUMN`` if it has no valid date or a measure fails to cast."""
    typed_df = typed(facts.withColumn(CAST_FAILURE_COLUMN, struct("*")))
    cast_failed = " OR ".join(
        f"({name} IS NULL AND {CAST_FAILURE_COLUMN}.{name} IS NOT NULL)"
        for name in MEASURES
    )
    return typed_df.withColumn(
        CAST_FAILURE_COLUMN,
        when(expr(f"date IS NULL OR {cast_failed}"), col(CAST_FAILURE_COLUMN)),
    )


def find_cast_failures(facts: DataFrame) -> DataFrame:
    """Return one row per stored date or measure value that cannot be cast, with the failure ``reason``."""
    value = col("value")
    date_reason = when(value.isNull(), "missing_date").when(
        parse_iso_date("value").isNull(), "bad_date"
    )
    is_invalid_number = value.isNotNull() & parse_finite_number("value").isNull()
    number_reason = when(trim(value) == "", "blank").when(
        is_invalid_number, "bad_number"
    )
    reason = when(col("column_name") == "date", date_reason).otherwise(number_reason)
    unpivoted = unpivot_columns(
        facts, ["obs_id"], ["date", *MEASURES], nulls=True
    ).withColumn("reason", reason)
    return unpivoted.dropna(subset="reason").withColumnRenamed("value", "raw_value")
