"""Readers for input tables, stored as ``<name>.parquet`` files or folders in one data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, xxhash64

from epiloom.schema import DECLARED_COLUMNS, STATIC_COLUMNS


def _fields(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_LOCATION_SCHEMA = (
    f"location string, continent string, {_fields(STATIC_COLUMNS, 'double')}"
)

SCHEMAS = {
    "observations": (
        f"obs_id bigint, loaded_at timestamp_ntz, {_fields(DECLARED_COLUMNS, 'string')}, remark string"
    ),
    "location_info": f"info_id bigint, {_LOCATION_SCHEMA}",
    "raw_locations": f"record_id bigint, {_LOCATION_SCHEMA}, data array<map<string,string>>",
    "feed_files": "file_id bigint, fetched_at timestamp_ntz, status_code int, body string",
    "fact_documents": "doc_id bigint, loaded_at timestamp_ntz, doc string",
    "declared_columns": "line_no bigint, line string",
    "run_requests": "run_id bigint, date_arg string",
    "model_nodes": (
        "node_id bigint, tree_id bigint, node_depth int, is_leaf boolean, feature string, "
        "threshold double, yes_id bigint, no_id bigint, missing_id bigint, leaf_value double"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def read_input_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with schema merging, including undeclared columns."""
    return spark.read.option("mergeSchema", True).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # Use a glob pattern because the file source rejects a literal path to a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def get_declared_column_names(declared_columns_df: DataFrame) -> list[str]:
    """Return the column names in line order, trimmed of spaces, tabs and carriage returns."""
    lines_df = declared_columns_df.select("line_no", btrim("line", lit(" \t\r")))
    return [name for _, name in sorted(lines_df.collect()) if name]


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded JSON files into the ``feed_files`` schema."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        lit(200).alias("status_code"),
        col("value").alias("body"),
    )
