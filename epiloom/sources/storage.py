"""Shared file system utilities for scratch space and small versioned JSON records."""

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)
_checkpoint_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder of its own.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_setup_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured_dir or _local_folder(context.master))
    return configured_dir or context.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="epiloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def app_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary subfolder of the shared folder and delete it on application exit."""
    folder = new_folder(spark, label)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


def scratch_folder(spark: SparkSession) -> str:
    """Return a new folder for intermediate results, deleted when the enclosing scope or application exits."""
    folders = _scoped_scratch_folders.get()
    if folders is None:
        return app_temp_folder(spark, "scratch")
    folders.append(folder := new_folder(spark, "scratch"))
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created within this context."""
    folders: list[str] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, freezes non-deterministic columns, and gives
    downstream steps accurate size statistics and column pruning.
    """
    folder = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class VersionLog:
    """A commit log of numbered JSON records in ``<folder>/_versions``; the highest is current.

    Publishing a record is the last step of a write, so an interrupted job leaves the previous
    version current. Concurrent writers to the same folder are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_versions"
        version_files = [
            name for name in list_names(spark, self._folder) if name.endswith(".json")
        ]
        self._number = (
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )
        self.current: dict | None = (
            self._read(version_files[-1]) if version_files else None
        )

    def publish(self, record: dict) -> None:
        """Commit ``record`` as the current version."""
        file_system, temp_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}.draft"
        )
        _, final_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{self._number + 1:010d}.json"
        )
        write_bytes(self._spark, temp_path.toString(), json.dumps(record).encode())
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise RuntimeError(
                f"another job has written to {self._folder} in the meantime"
            )
        self._number += 1
        self.current = record

    def _read(self, name: str) -> dict:
        file_system, path = _resolve_hadoop_path(self._spark, f"{self._folder}/{name}")
        with closing(file_system.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))
