"""Flatten nested records (one per location) into fact rows (one per report)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    from_json,
    lit,
    map_concat,
    map_filter,
    map_keys,
    posexplode,
    posexplode_outer,
    to_json,
)
from pyspark.sql.types import StringType, StructField, StructType

from epiloom.functions.parsing import parse_entry_date
from epiloom.operators.columns import (
    column_names,
    discover_column_names,
    unpivot_columns,
    typed,
)
from epiloom.schema import DECLARED_COLUMNS, LOCATION_COLUMNS

# Lineage columns that identify a fact's source. Higher values mean a newer fact.
SOURCE_ORDER = ("record_id", "entry_no")
# The same columns in wide tables, prefixed so that entry keys can use the unprefixed names.
STORED_ORDER = ("_record_id", "_entry_no")

# Up to this many keys, individual map lookups are cheaper than parsing the whole map.
_MAX_DIRECT_LOOKUP_KEYS = 8


def explode_entries(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``data`` into one row per ``entry``, with a 1-based ``entry_no`` and the record's location.

    With ``keep_empty``, a record without entries produces one row with ``entry_no`` 0.
    """
    explode = posexplode_outer if keep_empty else posexplode
    entries = records.select(
        "record_id", "location", explode("data").alias("place", "entry")
    )
    entry_no = coalesce(col("place") + 1, lit(0)).alias("entry_no")
    return entries.select("record_id", entry_no, "location", "entry")


def entry_with_location() -> Column:
    """Return the ``entry`` map with its ``location`` key set to the record's location, even if null."""
    without_location = map_filter("entry", lambda key, _: key != "location")
    location_map = create_map(lit("location"), "location")
    return coalesce(map_concat(without_location, location_map), location_map)


def select_entry_keys(
    entries: DataFrame, passthrough_columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns``, followed by one string column for each remaining name in ``keys``."""
    df, values = _read_keys(
        entries, [key for key in keys if key not in passthrough_columns]
    )
    return df.select(
        *passthrough_columns, *[value.alias(key) for key, value in values.items()]
    )


def _read_keys(
    entries: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a DataFrame to select from and a mapping of each ``entry`` key to its value expression.

    Every lookup scans the whole map. Parsing the map as JSON extracts all keys in one pass, which
    is about four times as fast for forty keys. The date remains a direct lookup so that date
    filters can be pushed down below the parsing.
    """
    non_date_keys = [key for key in keys if key != "date"]
    if len(non_date_keys) <= _MAX_DIRECT_LOOKUP_KEYS:
        return entries, {key: col("entry")[key] for key in keys}
    # Only 'date' is free to name the corrupt-record column. Fields are numbered as keys may differ only in case.
    field_names = {key: f"key{index}" for index, key in enumerate(non_date_keys)}
    parsed = from_json(
        to_json("entry"),
        _build_string_schema(field_names),
        {"columnNameOfCorruptRecord": "date"},
    )
    df = entries.withColumn(
        "_values", parsed.cast(_build_string_schema(field_names.values()))
    )
    return df, {
        key: (
            col(f"_values.{field_names[key]}")
            if key in field_names
            else col("entry")[key]
        )
        for key in keys
    }


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def entries_to_facts(
    records: DataFrame, keys: Sequence[str] = DECLARED_COLUMNS
) -> DataFrame:
    """Flatten all entries into facts with a fixed list of string columns, avoiding a schema discovery pass."""
    return select_entry_keys(
        explode_entries(records), [*SOURCE_ORDER, "location"], keys
    )


def discover_keys(entries: DataFrame) -> list[str]:
    """Return the distinct keys across all entries."""
    return discover_column_names(entries.select(F.explode(map_keys("entry"))))


def pivot_entries(
    entries: DataFrame, keys: Sequence[str], existing_schema: StructType | None = None
) -> DataFrame:
    """Pivot entries into a wide fact table with lineage columns, location, date and one string column per key.

    Each column is named after its key unless that name collides with another, here or in the target
    table's ``existing_schema``. The original key is always kept in the column's metadata.
    """
    used_names = dict.fromkeys(STORED_ORDER) | {name: name for name in DECLARED_COLUMNS}
    used_names |= get_column_key_mapping(existing_schema or StructType())
    names = column_names(
        ["date", *(key for key in keys if key not in ("location", "date"))], used_names
    )
    df, values = _read_keys(entries, list(names))
    value_columns = [
        values[key].alias(name, metadata={"key": key}) for key, name in names.items()
    ]
    lineage_columns = [
        col(name).alias(stored_name)
        for name, stored_name in zip(SOURCE_ORDER, STORED_ORDER)
    ]
    return df.select(*lineage_columns, "location", *value_columns)


def flatten(records: DataFrame, existing_schema: StructType | None = None) -> DataFrame:
    """Flatten ``records`` into a wide fact table, inferring its columns from the entry keys."""
    entries = explode_entries(records)
    return pivot_entries(entries, discover_keys(entries), existing_schema)


def get_column_key_mapping(schema: StructType) -> dict[str, str]:
    """Map each column of a wide fact table to its original entry key."""
    fields = [field for field in schema if field.name not in STORED_ORDER]
    return {field.name: field.metadata.get("key", field.name) for field in fields}


def unpivot_facts(
    facts: DataFrame, ids: Sequence[str], skip: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the non-null values of a wide fact table, with the original entry key in ``column_name``."""
    column_keys = {
        name: key
        for name, key in get_column_key_mapping(facts.schema).items()
        if name not in {*ids, *skip}
    }
    renamed = {name: key for name, key in column_keys.items() if name != key}
    unpivoted = unpivot_columns(facts, ids, list(column_keys))
    return unpivoted.replace(renamed, subset="column_name") if renamed else unpivoted


def summarize_key_usage(entries: DataFrame) -> DataFrame:
    """Return the entry, non-null and location counts and the date range for each entry key."""
    dated_entries = entries.withColumn("date", parse_entry_date())
    key_values = dated_entries.select(
        "location", "date", F.explode("entry").alias("entry_key", "value")
    )
    by_location = key_values.groupBy("entry_key", "location").agg(
        count("*").alias("entries"),
        count("value").alias("non_null"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return by_location.groupBy("entry_key").agg(
        F.sum("entries").alias("entries"),
        F.sum("non_null").alias("non_null"),
        count("location").alias("locations"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def location_rows(records: DataFrame) -> DataFrame:
    """Return the typed location attributes of every record with a non-null location."""
    return typed(
        records.filter(col("location").isNotNull()).select(
            "record_id", *LOCATION_COLUMNS
        )
    )
