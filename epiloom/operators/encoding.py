"""Categorical encoding using dictionaries that are fitted once and persisted."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from epiloom.functions.constants import string_literal_sql
from epiloom.functions.parsing import quoted
from epiloom.operators.columns import (
    column_names,
    discover_column_names,
    unpivot_columns,
)
from epiloom.operators.ranking import rank_within_group
from epiloom.operators.skew import lookup_join
from epiloom.sources.storage import scratch_folder
from epiloom.sources.table import Table

CODE_COLUMNS = {
    "continent": "continent_num",
    "location": "location_num",
    "tests_units": "units_num",
}
GEO_COLUMNS = ("continent", "location")


class Dictionaries:
    """Persisted ordinal encodings that map each category to its 0-based rank in code-point order.

    The location dictionary grows with the data, so dictionaries are kept as tables and applied with joins.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition=col("column_name"))

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] = GEO_COLUMNS,
        path: str | None = None,
    ) -> "Dictionaries":
        """Index the distinct non-null values of ``columns`` and write them to ``path`` or a scratch folder."""
        spark = df.sparkSession
        distinct_values = unpivot_columns(df, [], columns).distinct()
        ranked = rank_within_group(distinct_values, "column_name", ["value"], "code")
        dictionaries = cls(spark, path or scratch_folder(spark))
        dictionaries.table.replace(ranked.withColumn("code", col("code") - 1))
        return dictionaries

    def categories(self, column: str) -> list[str]:
        """Return the categories of a low-cardinality column, ordered by code."""
        return discover_column_names(self.table.read([column]).select("value"))

    def look_up(self, df: DataFrame, columns: Sequence[str] = GEO_COLUMNS) -> DataFrame:
        """Add a code column for each of ``columns``. Unseen values get a null code."""
        for column in columns:
            codes = self.table.read([column]).selectExpr(
                f"value AS {column}", f"code AS {CODE_COLUMNS[column]}"
            )
            df = lookup_join(df, codes, column, "left")
        return df

    def encode(self, df: DataFrame, columns: Sequence[str] = GEO_COLUMNS) -> DataFrame:
        """Like ``look_up``, but unseen values get a reserved code equal to the dictionary size."""
        unseen_codes = {
            CODE_COLUMNS[column]: self.sizes.get(column, 0) for column in columns
        }
        return self.look_up(df, columns).fillna(unseen_codes)

    def is_seen(self, column: str) -> Column:
        """Return a predicate for encoded rows whose ``column`` value is in the dictionary."""
        return col(CODE_COLUMNS[column]) < self.sizes.get(column, 0)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of values in each dictionary."""
        return dict(self.table.read().groupBy("column_name").count().collect())


def indicator_sql(column: str, category: str) -> str:
    """Return a SQL expression that is 1 where ``column`` equals ``category`` and 0 otherwise."""
    return f"int({quoted(column)} <=> {string_literal_sql(category)})"


def one_hot_encode(
    df: DataFrame, column: str, categories: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a ``column=category`` indicator per category; return the DataFrame and the quoted indicator names."""
    names = column_names(
        [f"{column}={category}" for category in categories], dict.fromkeys(df.columns)
    )
    indicators = {
        name: expr(indicator_sql(column, value))
        for name, value in zip(names.values(), categories)
    }
    return df.withColumns(indicators), [quoted(name) for name in indicators]
