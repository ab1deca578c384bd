"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epiloom.queries import (
    exploration,
    forecasting,
    loading,
    maintenance,
    preparation,
    streams,
    target_analysis,
)

_MODULES = (
    loading,
    maintenance,
    exploration,
    target_analysis,
    preparation,
    forecasting,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
