"""Parse downloaded feed files: JSON objects mapping each location code to a location record.

A record contains the location's attributes and a ``data`` array with one entry per report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    map_values,
    posexplode,
    struct,
    transform_values,
    when,
)

from epiloom.functions.strict_json import (
    is_long,
    is_valid_json,
    json_type,
    parse_json_object_map,
)
from epiloom.schema import LOCATION_COLUMNS
from epiloom.sources.sizes import repartition_if_small

ACCEPTED = "accepted"

# Read all values as strings: the feed quotes numbers inconsistently and its entry keys change.
_LOCATION_FIELDS = ", ".join(f"{name}: string" for name in LOCATION_COLUMNS)
_RECORD_SCHEMA = f"struct<{_LOCATION_FIELDS}, data: array<map<string, string>>>"
_UNTYPED_RECORD_SCHEMA = "map<string, variant>"


def parse_feed(files_df: DataFrame) -> DataFrame:
    """Parse each file once into ``members`` and record its validation status in ``verdict``.

    Only rejected files keep their ``body``. No partial records are recovered from them.
    """
    is_status_ok = col("status_code") == 200
    parsed_df = repartition_if_small(files_df, "file_id").withColumn(
        "members", when(is_status_ok, parse_json_object_map("body", _RECORD_SCHEMA))
    )
    verdict = (
        when(col("members").isNotNull(), ACCEPTED)
        .when(~is_status_ok, "bad_status")
        .when(col("body").isNull() | (col("body") == ""), "no_body")
        .when(is_valid_json("body"), "not_object")
        .otherwise("malformed")
    )
    body = when(isnull("members"), col("body"))
    return parsed_df.withColumns(
        {"verdict": verdict, "is_long": is_long("body"), "body": body}
    )


def filter_entries_by_date(parsed_df: DataFrame, date_str: str) -> DataFrame:
    """Keep only the entries for the given date, before the parsed files are persisted."""

    def filter_record_entries(_, record):
        entries = F.filter(record["data"], lambda entry: entry["date"] == date_str)
        return record.withField("data", entries)

    return parsed_df.withColumn(
        "members", transform_values("members", filter_record_entries)
    )


def explode_feed_records(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, with location attributes as strings.

    ``record_id`` orders the records from oldest to newest: by fetch time, file and member name.
    Records from large files are repartitioned across tasks; the others are not shuffled.
    """

    def explode_records(files_df: DataFrame) -> DataFrame:
        # A plain explode would make Spark add a filter that parses every body a second time.
        members_df = files_df.select(
            "fetched_at", "file_id", explode_outer("members").alias("member", "record")
        )
        record_id = struct("fetched_at", "file_id", "member").alias("record_id")
        return members_df.filter(col("record").isNotNull()).select(
            record_id, "record.*"
        )

    return explode_records(parsed_df.filter("NOT is_long")).union(
        explode_records(parsed_df.filter("is_long")).repartition("record_id")
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files with their body and rejection reason."""
    rejected_df = parsed_df.filter(col("verdict") != ACCEPTED)
    return rejected_df.select("file_id", "fetched_at", "status_code", "body", "verdict")


def count_contents(parsed_df: DataFrame) -> DataFrame:
    """Replace ``members`` with counts of records, records with a null location, and entries."""
    records = F.filter(map_values("members"), lambda record: record.isNotNull())
    unnamed_records = F.filter(records, lambda record: record["location"].isNull())
    entry_count = aggregate(
        records,
        lit(0).cast("long"),
        lambda total, record: total + coalesce(array_size(record["data"]), lit(0)),
    )
    counts = {
        "records": array_size(records).cast("long"),
        "unnamed_records": array_size(unnamed_records).cast("long"),
        "entries": entry_count,
    }
    return parsed_df.withColumns(counts).drop("members")


def infer_field_types(files_df: DataFrame) -> DataFrame:
    """Count the JSON types of each record and entry field, and infer a common type."""
    members = map_values(parse_json_object_map("body", _UNTYPED_RECORD_SCHEMA))
    fetched_df = repartition_if_small(files_df, "file_id").filter(
        col("status_code") == 200
    )
    records_df = fetched_df.select(explode(members).alias("record"))
    entries = coalesce(
        col("record")["data"].try_cast("array<map<string, variant>>"), array()
    )
    objects_df = records_df.select(
        posexplode(concat(array("record"), entries)).alias("place", "fields")
    )
    values_df = objects_df.select(
        when(col("place") == 0, "record").otherwise("entry").alias("level"),
        explode("fields").alias("field", "value"),
    ).withColumn("type", json_type("value"))
    type_groups = {
        "numbers": ["number"],
        "strings": ["string"],
        "nulls": ["null"],
        "arrays": ["array"],
        "others": ["object", "boolean"],
    }
    counts_df = values_df.groupBy("level", "field").agg(
        *[
            count_if(col("type").isin(types)).alias(name)
            for name, types in type_groups.items()
        ]
    )
    non_null_count = col("numbers") + col("strings") + col("arrays") + col("others")
    inferred_type = (
        when(non_null_count == 0, "null")
        .when(non_null_count == col("numbers"), "double")
        .when(non_null_count == col("arrays"), "array")
        .otherwise("string")
    )
    return counts_df.withColumn("inferred_type", inferred_type)
