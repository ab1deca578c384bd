"""Helpers for reshaping and casting multiple columns at once."""

import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, explode, expr, lit, spark_partition_id

from epiloom.functions.constants import string_array_literal
from epiloom.functions.parsing import (
    parse_date_sql,
    finite_or_null_sql,
    parse_number_sql,
    quoted,
)
from epiloom.schema import MISSING, NUMERIC_COLUMNS
from epiloom.sources.sizes import get_shuffle_partitions

# Limit on the number of columns derived from data values. Exceeding it indicates a broken feed.
MAX_DISCOVERED_COLUMNS_CONF = "spark.epiloom.maxDiscoveredColumns"
_DEFAULT_MAX_DISCOVERED_COLUMNS = 10_000


def cast_column_sql(name: str, data_type: str, strict: bool = False) -> str:
    """Return SQL that casts a stored column to its target type, or the quoted name if no cast is needed."""
    column = quoted(name)
    if name in NUMERIC_COLUMNS:
        cast_sql = (
            parse_number_sql(column)
            if data_type == "string"
            else finite_or_null_sql(column)
        )
    elif name == "date" and data_type == "string":
        cast_sql = parse_date_sql(column)
    else:
        return column
    if strict:
        error_sql = f"raise_error(concat('bad {name}: ', {column}))"
        return (
            f"coalesce({cast_sql}, CASE WHEN {column} IS NOT NULL THEN {error_sql} END)"
        )
    return cast_sql


def typed(df: DataFrame, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Cast ``date`` to a date and all measure and static columns to finite doubles, skipping those in ``keep``.

    Invalid values become null, or fail the job if ``strict`` is set.
    """
    select_exprs = [
        (
            quoted(name)
            if name in keep
            else f"{cast_column_sql(name, data_type, strict)} AS {quoted(name)}"
        )
        for name, data_type in df.dtypes
    ]
    return df.selectExpr(*select_exprs)


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in order, adding any missing ones as null string columns."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            (
                quoted(name)
                if name in existing_columns
                else f"string(NULL) AS {quoted(name)}"
            )
            for name in columns
        ]
    )


def fill_missing_category(name: str) -> Column:
    """Replace nulls in a categorical column with the ``MISSING`` category."""
    return coalesce(name, lit(MISSING)).alias(name)


def unpivot_columns(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], nulls: bool = False
) -> DataFrame:
    """Unpivot ``columns``, which must share a type, to long format: ``ids``, ``column_name``, ``value``."""
    values_sql = ", ".join(map(quoted, columns))
    long_df = df.selectExpr(*ids, f"posexplode(array({values_sql})) AS (_index, value)")
    if not nulls:
        long_df = long_df.filter(col("value").isNotNull())
    return long_df.select(
        *ids, string_array_literal(columns)[col("_index")].alias("column_name"), "value"
    )


def summarize_columns(
    df: DataFrame, columns: Sequence[str], build_agg_sql: Callable[[str], str]
) -> DataFrame:
    """Return one summary row for each of ``columns``, in a single pass without unpivoting the input.

    ``build_agg_sql`` takes a column name and returns its aliased SQL aggregate expressions.
    """
    return _summarize(df.groupBy(), columns, build_agg_sql)


def sketch_columns(
    df: DataFrame, columns: Sequence[str], build_agg_sql: Callable[[str], str]
) -> GroupedData:
    """Compute partial aggregates for each column, grouped by ``column_name`` for the caller to merge.

    Uses two-stage aggregation because the sketches from all tasks are too large for a single reducer.
    """
    bucket = spark_partition_id() % get_shuffle_partitions(df)
    return _summarize(df.groupBy(bucket), columns, build_agg_sql).groupBy("column_name")


def _summarize(
    grouped: GroupedData, columns: Sequence[str], build_agg_sql: Callable[[str], str]
) -> DataFrame:
    summary_df = grouped.agg(
        *[expr(f"struct({build_agg_sql(name)}) AS {quoted(name)}") for name in columns]
    )
    return unpivot_columns(summary_df, [], columns, nulls=True).select(
        "column_name", "value.*"
    )


def add_missing_summary_rows(
    summary_df: DataFrame, columns: Sequence[str], *count_columns: str
) -> DataFrame:
    """Ensure a summary keyed by ``column_name`` has a row for each of ``columns``, zero-filling ``count_columns``."""
    names_df = summary_df.sparkSession.range(0, 1, 1, 1).select(
        explode(string_array_literal(columns)).alias("column_name")
    )
    return names_df.join(summary_df, "column_name", "left").fillna(0, count_columns)


def discover_column_names(values_df: DataFrame) -> list[str]:
    """Collect the sorted distinct strings of a single-column DataFrame for use as column names."""
    limit = int(
        values_df.sparkSession.conf.get(
            MAX_DISCOVERED_COLUMNS_CONF, str(_DEFAULT_MAX_DISCOVERED_COLUMNS)
        )
    )
    names = [row[0] for row in values_df.distinct().limit(limit + 1).collect()]
    if len(names) > limit:
        raise ValueError(
            f"the data asks for more than {limit} columns; see {MAX_DISCOVERED_COLUMNS_CONF}"
        )
    return sorted(names)


def column_names(
    labels: Iterable[str], existing_names: Mapping[str, str | None]
) -> dict[str, str]:
    """Map each label to a unique column name, using the label itself where possible.

    Spark column names are case-insensitive, so colliding labels get a hash suffix. ``existing_names``
    maps each name already in use to its label, or to None.
    """
    name_by_label = {label: name for name, label in existing_names.items()}
    used_names = {"", *(name.lower() for name in existing_names)}
    names = {}
    for label in labels:
        candidate = (
            label
            if label.lower() not in used_names
            else f"{label}#{zlib.crc32(label.encode()):08x}"
        )
        names[label] = name_by_label.get(label, candidate)
        used_names.add(names[label].lower())
    return names
