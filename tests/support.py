"""Helpers for running SQL over the input tables and comparing results."""

import contextlib
import importlib
import io
import itertools
import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.operators.skew import HOT_KEY_ROWS_CONF
from epiloom.queries.catalog import QUERIES
from epiloom.sources.inputs import SCHEMAS
from epiloom.sources.sizes import SMALL_INPUT_BYTES_KEY
from epiloom.sources.storage import VersionLog
from epiloom.sources.table import Table

# Force the large-input code paths on small test data: disable broadcast joins and split hot keys.
LARGE_INPUT_SETTINGS = {
    HOT_KEY_ROWS_CONF: "0",
    SMALL_INPUT_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a named query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples, or from dicts that may omit columns."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_dataframe(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts; ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they revert to their defaults, not their previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextlib.contextmanager
def stopping_at(table: Table, write: int = 1) -> Iterator[None]:
    """Inject a failure into the nth write to ``table``, after its files are written but before the commit."""
    write_counter = itertools.count(1)
    original_publish = VersionLog.publish

    def publish_or_fail(version_log: VersionLog, record: dict) -> None:
        if version_log is table._versions and next(write_counter) == write:
            raise InterruptedError("stopped on purpose")
        original_publish(version_log, record)

    with mock.patch.object(VersionLog, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the data files in a directory."""
    return set(directory.rglob("part-*"))


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as tuples, in a sort order that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, ignoring order and within floating-point tolerance."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(map(_is_close, *pair)) or len(pair[0]) != len(pair[1])
    ]
    assert len(actual) == len(expected) and not mismatches, (
        len(actual),
        len(expected),
        len(mismatches),
        mismatches[:2],
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)

    def get_dtypes(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(expected), set(get_dtypes(actual)) ^ set(
        get_dtypes(expected)
    )
    assert_same_rows(actual, expected)
