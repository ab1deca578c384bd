"""SparkSession creation and session-level utilities."""

import contextvars
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.sources.storage import app_temp_folder, write_bytes

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods over 8000 bytes, a limit that 51-column projections easily exceed.
    HUGE_METHOD_LIMIT_KEY: "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_PARALLEL_STEPS = 8

_ship_lock = threading.Lock()
_shipped_contexts: set[SparkContext] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library's wide tables; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("epiloom")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the whole-stage codegen method size at the JVM's JIT compilation limit.

    Intended for externally created sessions. An explicitly configured limit is left unchanged.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is not None:
        yield
        return
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, SESSION_SETTINGS[HUGE_METHOD_LIMIT_KEY])
    try:
        yield
    finally:
        spark.conf.unset(HUGE_METHOD_LIMIT_KEY)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it runs from an archive that spark-submit already distributed.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        temp_dir = app_temp_folder(spark, "epiloom")
        archive_path = f"{temp_dir}/{temp_dir.rpartition('/')[2]}.zip"
        write_bytes(spark, archive_path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(archive_path)
        _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()


def run_in_parallel(
    spark: SparkSession,
    steps: Iterable[Callable[[], Any]],
    max_workers: int = MAX_PARALLEL_STEPS,
) -> list:
    """Run independent sequences of Spark jobs concurrently to improve cluster utilization during short stages."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
