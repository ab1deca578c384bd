"""Hot key detection and salted joins for skewed data.

A key is large when it has more than ``spark.epiloom.hotKeyRows`` rows, and hot when its row count also
exceeds the average per shuffle partition. There can be no more hot keys than shuffle partitions,
so the list of hot keys is always small. Hot key detection is skipped for small inputs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
)

from epiloom.functions.constants import constant
from epiloom.sources.sizes import is_small, get_shuffle_partitions
from epiloom.sources.storage import materialize

HOT_KEY_ROWS_CONF = "spark.epiloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Hot rows get multiple splits per partition because hashing sends some splits to the same partition.
SPLITS_PER_PARTITION = 2

SALT_COLUMN = "_salt"
_ROW_ID_COLUMNS = ("obs_id", "record_id", "entry_no")


def _exceeds_hot_key_threshold(df: DataFrame) -> Column:
    return col("count") > int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[str, int]:
    """Return the non-null values of ``key`` that are too frequent for one task, with their row counts."""
    if is_small(df):
        return {}
    num_partitions = get_shuffle_partitions(df)
    # The rollup adds the grand total, which is the largest count and so is never dropped by the limit.
    large_keys = df.rollup(key).count().filter(_exceeds_hot_key_threshold(df))
    counts = large_keys.orderBy(desc("count")).limit(num_partitions + 2).collect()
    avg_rows_per_partition = (
        max((count for _, count in counts), default=0) / num_partitions
    )
    return {
        value: count
        for value, count in counts
        if value is not None and count > avg_rows_per_partition
    }


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` must be inner or a left join type.

    A small lookup is broadcast. Otherwise rows with a hot or null value in the first join key
    are salted, and the lookup rows for hot keys are replicated for each salt value. Spark's
    built-in skew join handling does not apply to a lookup that comes directly from an
    aggregation, as most here do.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    # Derive the salt from row content so that partitioning is deterministic across task retries.
    df, salted_lookup = salt_join_inputs(
        df, lookup, join_keys[0], _row_identity_columns(df)
    )
    return df.join(salted_lookup, [*join_keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def salt_join_inputs(
    df: DataFrame, lookup: DataFrame, key: str, hash_columns: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` as an extra join key to both sides of a join on ``key``.

    Rows with a hot or null key are distributed across salt values by hashing ``hash_columns``, and the
    lookup rows for a hot key are replicated for each of its salt values.
    """
    hot_keys = find_hot_keys(df, key)
    num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(df)
    hot_row_count = sum(hot_keys.values())
    salts_per_key = constant(
        {
            value: math.ceil(num_splits * count / hot_row_count)
            for value, count in hot_keys.items()
        },
        "map<string, int>",
    )
    num_salts = coalesce(try_element_at(salts_per_key, key), lit(1))
    salt = pmod(
        F.hash(*hash_columns), when(isnull(key), num_splits).otherwise(num_salts)
    )
    return df.withColumn(SALT_COLUMN, salt), lookup.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )


def _row_identity_columns(df: DataFrame) -> list[Column]:
    """Return the ID columns, or all columns if there are none. Salting by ID preserves column pruning."""
    id_columns = [name for name in _ROW_ID_COLUMNS if name in df.columns]
    return [df[name] for name in id_columns or df.columns]


def split_by_key_size(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of keys that fit in memory and rows of large keys (None if there are none)."""
    large_keys = materialize(
        df.groupBy(key).count().filter(_exceeds_hot_key_threshold(df)).select(key)
    )
    if large_keys.isEmpty():
        return df, None
    return lookup_join(df, large_keys, key, "left_anti"), lookup_join(
        df, large_keys, key, "left_semi"
    )
