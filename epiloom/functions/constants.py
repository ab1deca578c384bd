"""Build literal columns from Python values in a single JVM call, regardless of their size."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType


def constant(value: list | dict, data_type: str | DataType) -> Column:
    """Build an array or map literal. Constant folding ensures the JSON is parsed only once."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return constant(list(values), "array<string>")


def string_literal_sql(text: str) -> str:
    """Return a SQL literal for any string, hex-encoded to avoid escaping."""
    return f"string(X'{text.encode().hex()}')"


def double_literal_sql(value: float | None) -> str:
    """Return a SQL literal for a double without losing precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"
