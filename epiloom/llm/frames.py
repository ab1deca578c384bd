"""Column expressions and DataFrame helpers shared by the document operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from epiloom.functions.parsing import quoted
from epiloom.sources.sizes import estimate_input_bytes
from epiloom.sources.storage import materialize, remove_folder, scratch_folder

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

_MIN_SPLIT_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a regular column expression into a lambda, where it would be
    re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, replacing any with the same name. The struct is evaluated once per row."""
    expanded_fields = inline(array(struct_col))
    passthrough_cols = rows.drop(*rows.select(expanded_fields).columns).columns
    return rows.select(*map(quoted, passthrough_cols), expanded_fields)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars``, if present, for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    length = F.length(text).cast(docs.schema["n_chars"].dataType)
    is_unchanged = text.eqNullSafe(col("text"))
    return docs.withColumns(
        {"text": text, "n_chars": when(is_unchanged, col("n_chars")).otherwise(length)}
    )


def join_on_doc_id(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a narrow lookup table with one row per ``doc_id``; its columns replace any with the same name.

    A shuffle hash join that builds on the lookup side avoids sorting the document texts.
    """
    lookup_cols = [name for name in lookup_df.columns if name != "doc_id"]
    base_df = docs.drop(*lookup_cols)
    return base_df.join(lookup_df.hint("shuffle_hash"), "doc_id", how).select(
        *map(quoted, base_df.columns), *lookup_cols
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to produce one split per core."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if estimate_input_bytes(docs) < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage and clean up its shuffle files on the executors."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but use a dedicated temporary directory that is deleted on context exit."""
    spark = rows.sparkSession
    temp_dir = scratch_folder(spark)
    try:
        with _shuffle_cleanup_enabled(spark):
            rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
    finally:
        remove_folder(spark, temp_dir)


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect a bounded result as an Arrow table and clean up its shuffle files on the executors."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # A DataFrame reads the config at creation, so create a new one to pick it up.
        return rows.select("*").toArrow()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
