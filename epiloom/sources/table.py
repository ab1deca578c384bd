"""Output tables with atomic commits, so interrupted or retried jobs cannot corrupt them.

Spark's overwrite mode deletes before it writes and cannot replace what it is reading. Each write
therefore goes to a new folder, then commits a manifest listing the folders that make up the table.
Files are immutable, and only ``reclaim`` deletes them.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, regexp_replace
from pyspark.sql.types import StructType

from epiloom.functions.parsing import extract_year_month
from epiloom.sources.storage import VersionLog, list_names, materialize, remove_folder

_PARTITION_COLUMN = "_partition"
_DEFAULT_PARTITION = "all"

# Column holding a row's month partition. Filtering on it prunes files without opening them.
STORED_MONTH = "_stored_month"


def months_between(start_date: date, end_date: date) -> list[str]:
    """Return the monthly partition names that overlap an inclusive date range."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [f"{month // 12:04d}-{month % 12 + 1:02d}" for month in months]


class Table:
    """A Parquet or JSON Lines table stored at ``path``.

    ``partition`` is a low-cardinality expression, such as the calendar month, that gives each row a
    short, path-safe partition name. Writes with a ``batch_id`` are skipped if that batch is already
    committed, which makes micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self._partition = partition
        self._format = file_format
        self._versions = VersionLog(spark, path)
        self._written: set[str] = set()

    @classmethod
    def by_month(
        cls, spark: SparkSession, path: str, column: str = "date", **options
    ) -> "Table":
        """Return a table partitioned by the month of ``column``."""
        return cls(spark, path, extract_year_month(column), **options)

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._versions.current is not None

    @property
    def schema(self) -> StructType:
        """The merged schema of all stored rows; empty before the first write."""
        return (
            StructType.fromJson(self._state["schema"]) if self.exists else StructType()
        )

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return [name for name, folders in self._state["folders"].items() if folders]

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        folders_by_partition = self._state["folders"]
        names = folders_by_partition if partitions is None else partitions
        return [
            f"{self.path}/{folder}"
            for name in names
            for folder in folders_by_partition.get(name, ())
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes do not change the result."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._load(self.folders(partitions))

    def read_with_months(self) -> DataFrame:
        """Read a month-partitioned table and add the ``STORED_MONTH`` column."""
        month = regexp_extract(
            "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
        )
        return self.read().withColumn(STORED_MONTH, month)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        return self.read(self.partitions_of(df))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows of ``df``."""
        if self._partition is None:
            return [] if df.isEmpty() else [_DEFAULT_PARTITION]
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self._state["batch"]

    def replace(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Overwrite the entire table with ``df``."""
        return self._write(df, {}, StructType(), batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Append ``df``, merging schemas. Columns missing from existing or new rows read as null."""
        return self._write(df, self._state["folders"], self.schema, batch_id)

    def replace_partitions(self, df: DataFrame, partitions: Sequence[str]) -> "Table":
        """Overwrite ``partitions`` with the rows of ``df`` that belong to them."""
        if not partitions:
            return self
        filtered_df = (
            df
            if self._partition is None
            else df.filter(self._partition.isin(list(partitions)))
        )
        return self._rewrite(filtered_df, self.folders(partitions), None)

    def replace_where(
        self, df: DataFrame, condition: Column, months: Sequence[str]
    ) -> "Table":
        """Replace the rows matching ``condition`` with ``df``. All matches must fall within ``months``.

        Only folders with matching rows are rewritten, so adding a new day writes only that day's data.
        """
        outdated_folders = self._folders_holding(condition, months)
        if outdated_folders:
            retained_df = self._load(outdated_folders).filter(
                ~condition.eqNullSafe(True)
            )
            df = retained_df.unionByName(df, allowMissingColumns=True)
        return self._rewrite(df, outdated_folders, None)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> "Table":
        """Rewrite only the partitions affected by ``df``, using ``merge_fn(existing_df, df)``."""
        if not self.exists or self.has_batch(batch_id):
            return self.replace(df, batch_id)
        df = materialize(df)
        affected_folders = self.folders(self.partitions_of(df))
        return self._rewrite(
            merge_fn(self._load(affected_folders), df), affected_folders, batch_id
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> "Table":
        """Insert ``df``, replacing existing rows with the same keys. The keys must determine the partition."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            retained_df = existing_df.join(
                updates_df.select(*keys), list(keys), "left_anti"
            )
            return retained_df.unionByName(updates_df, allowMissingColumns=True)

        return self.merge(df, apply_updates, batch_id)

    def superseded(self) -> list[str]:
        """Return unreferenced folders left by earlier or interrupted writes. They are safe to delete
        once no readers of earlier versions remain."""
        active_folders = {
            folder.removeprefix(f"{self.path}/").partition("/")[0]
            for folder in self.folders()
        }
        names = [
            name
            for name in list_names(self.spark, self.path)
            if re.fullmatch("[0-9a-f]{32}", name)
        ]
        return [f"{self.path}/{name}" for name in names if name not in active_folders]

    def reclaim(self) -> None:
        """Delete superseded folders written by this instance. This may invalidate earlier ``read`` results."""
        for folder in self._written - set(self.folders()):
            remove_folder(self.spark, folder)
            self._written.remove(folder)

    @property
    def _state(self) -> dict:
        return self._versions.current or {"folders": {}, "batch": -1}

    def _load(self, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .format(self._format)
            .option("mode", "FAILFAST")
            .load(folders)
        )

    def _folders_holding(
        self, condition: Column, partitions: Sequence[str]
    ) -> list[str]:
        folders = self.folders(partitions)
        if not folders:
            return []
        parent_path = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        matching_paths = [
            row[0]
            for row in self._load(folders)
            .filter(condition)
            .select(parent_path)
            .distinct()
            .collect()
        ]
        return [
            folder
            for folder in folders
            if any(
                path.endswith(folder.removeprefix(self.path)) for path in matching_paths
            )
        ]

    def _rewrite(
        self, df: DataFrame, outdated_folders: Sequence[str], batch_id: int | None
    ) -> "Table":
        retained_folders = {
            name: [
                folder
                for folder in folders
                if f"{self.path}/{folder}" not in outdated_folders
            ]
            for name, folders in self._state["folders"].items()
        }
        return self._write(df, retained_folders, self.schema, batch_id)

    def _write(
        self,
        df: DataFrame,
        retained_folders: dict,
        existing_schema: StructType,
        batch_id: int | None,
    ) -> "Table":
        if self.has_batch(batch_id):
            return self
        schema = _merge_schemas(existing_schema, df.schema)
        folders = dict(retained_folders)
        for name, folder in self._write_files(df).items():
            folders[name] = [*folders.get(name, ()), folder]
            self._written.add(f"{self.path}/{folder}")
        last_batch_id = self._state["batch"] if batch_id is None else batch_id
        self._versions.publish(
            {"schema": schema.jsonValue(), "folders": folders, "batch": last_batch_id}
        )
        return self

    def _write_files(self, df: DataFrame) -> dict[str, str]:
        folder = uuid.uuid4().hex
        output_path = f"{self.path}/{folder}"
        if self._partition is None:
            df.write.format(self._format).save(output_path)
            return {_DEFAULT_PARTITION: folder}
        # Rebalance to avoid small files while still splitting oversized partitions.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.format(self._format).partitionBy(_PARTITION_COLUMN).save(
            output_path
        )
        names = [
            name
            for name in list_names(self.spark, output_path)
            if name.startswith(_PARTITION_COLUMN)
        ]
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}


def _merge_schemas(existing_schema: StructType, new_schema: StructType) -> StructType:
    types = {field.name: field.dataType.simpleString() for field in existing_schema}
    for field in new_schema:
        if (
            types.get(field.name, field.dataType.simpleString())
            != field.dataType.simpleString()
        ):
            raise ValueError(f"column {field.name!r} is stored as {types[field.name]}")
    return StructType(
        [*existing_schema, *(field for field in new_schema if field.name not in types)]
    ).toNullable()
