"""Parsing and schema drift detection for flat JSON facts from a schemaless store, which may include duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    collect_list,
    explode,
    lit,
    map_keys,
    sort_array,
)

from epiloom.functions.parsing import parse_entry_date
from epiloom.functions.strict_json import parse_json_as


def parse_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and parse each into the map column ``entry``.

    ``entry`` is null unless the text is a well-formed JSON object.
    """
    deduplicated = documents.dropDuplicates(["doc_id"])
    # Parse inside a generator to block predicate pushdown, which would parse the JSON again.
    return deduplicated.withColumn(
        "entry", explode(array(parse_json_as("doc", "map<string, string>")))
    )


def detect_key_drift(
    parsed_documents: DataFrame, declared_columns: Sequence[str]
) -> DataFrame:
    """Return, per date, the declared columns absent from every document and any undeclared keys."""
    dated_documents = parsed_documents.select(
        parse_entry_date().alias("date"), "entry"
    ).dropna(subset="date")
    grouped_keys = dated_documents.select(
        "date", explode(map_keys("entry")).alias("key")
    ).groupBy("date", "key")
    # Every dated document has the key 'date', so the maximum key count equals the document count.
    keys_by_date = (
        grouped_keys.count()
        .groupBy("date")
        .agg(
            F.max("count").alias("documents"),
            sort_array(collect_list("key")).alias("keys"),
        )
    )
    expected_keys = lit(list(declared_columns)).cast("array<string>")
    return keys_by_date.select(
        "date",
        "documents",
        array_join(array_except(expected_keys, "keys"), ",").alias("missing_columns"),
        array_join(array_except("keys", expected_keys), ",").alias("extra_keys"),
    )
