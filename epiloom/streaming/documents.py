"""Streaming jobs for schemaless fact documents, which may be redelivered at any time.

Duplicates share the same ``loaded_at``. For tables partitioned by its month, deduplication
therefore only scans the months present in the batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, map_keys, struct, when
from pyspark.sql.streaming import StreamingQuery

from epiloom.functions.parsing import parse_entry_date
from epiloom.operators.columns import typed
from epiloom.operators.flatten import select_entry_keys
from epiloom.schema import FACT_COLUMNS
from epiloom.sources.documents import parse_documents
from epiloom.sources.storage import materialize
from epiloom.sources.table import Table
from epiloom.streaming.batches import for_each_batch


def _filter_new_documents(table: Table, documents_df: DataFrame) -> DataFrame:
    if not table.exists:
        return documents_df
    return documents_df.join(
        table.read_near(documents_df).select("doc_id"), "doc_id", "left_anti"
    )


def type_documents(
    documents_df: DataFrame,
    facts_table: Table,
    quarantine_table: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each document once: as a typed fact if it has a location and a valid date, otherwise to quarantine."""
    is_valid = col("entry")["location"].isNotNull() & parse_entry_date().isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            parse_documents(batch_df).withColumn("doc", when(~is_valid, col("doc")))
        )
        valid_df = select_entry_keys(
            _filter_new_documents(facts_table, parsed_df.filter(is_valid)),
            ["doc_id", "loaded_at"],
            FACT_COLUMNS,
        )
        facts_table.append(typed(valid_df), batch_id)
        quarantine_table.append(
            _filter_new_documents(quarantine_table, parsed_df.filter(~is_valid)).drop(
                "entry"
            ),
            batch_id,
        )

    return for_each_batch(documents_df, process_batch, checkpoint, trigger_interval)


def track_keys(
    documents_df: DataFrame,
    declared_columns: Sequence[str],
    keys_table: Table,
    seen_table: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track each key's document count, its earliest document, and whether it is declared."""

    def aggregate_key_stats(df: DataFrame) -> DataFrame:
        aggregations = [
            F.sum("documents").alias("documents"),
            F.min("first").alias("first"),
        ]
        return (
            df.groupBy("doc_key")
            .agg(*aggregations)
            .withColumn("declared", col("doc_key").isin(list(declared_columns)))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            parse_documents(batch_df).select(
                "doc_id", "loaded_at", map_keys("entry").alias("keys")
            )
        )
        new_documents_df = _filter_new_documents(seen_table, parsed_df)
        first_seen = struct("loaded_at", "doc_id").alias("first")
        occurrences_df = new_documents_df.select(
            explode("keys").alias("doc_key"), lit(1).alias("documents"), first_seen
        )
        # Write key stats first: if the job fails between the writes, the retry still treats these documents as new.
        keys_table.merge(
            aggregate_key_stats(occurrences_df),
            lambda existing_df, updates_df: aggregate_key_stats(
                existing_df.unionByName(updates_df)
            ),
            batch_id,
        )
        seen_table.append(new_documents_df.drop("keys"), batch_id)

    return for_each_batch(documents_df, process_batch, checkpoint, trigger_interval)
