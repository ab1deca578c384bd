"""Deduplicate, rank and number rows without sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from epiloom.functions.constants import constant
from epiloom.functions.parsing import quoted
from epiloom.operators.blocks import BLOCK_COLUMN, Blocks
from epiloom.sources.sizes import materialize_if_large, get_shuffle_partitions
from epiloom.sources.storage import materialize

SortOrder = Sequence[str | Column]

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key, plus any ``aggregates``.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in df.columns if name not in {*keys, *aggregates}
    )
    latest = F.expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(order)}))"
    ).alias("_latest")
    grouped = df.groupBy(*keys).agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped.select(*keys, "_latest.*", *aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` for each key.

    Spark applies the limit in each task before the shuffle (WindowGroupLimit), so a hot key
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def rank_top_n(
    df: DataFrame, order: SortOrder, n: int, output_column: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based rank as the first column."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(output_column), "*"
    )


def number_rows(
    df: DataFrame, order: SortOrder, output_column: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number following a total order; return the DataFrame and its row count.

    The rows are range-partitioned and sorted in parallel, and each partition's row numbers are
    offset by the total size of the preceding partitions.
    """
    num_partitions = get_shuffle_partitions(df)
    sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    materialized = materialize(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(num_partitions)),
            initial=0,
        )
    )
    partition_offset = constant(offsets, "array<bigint>")[partition_id]
    row_offset = col(output_column).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return (
        materialized.withColumn(output_column, partition_offset + row_offset + 1),
        offsets[-1],
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Add the running sum (``through``) and overall sum (``total``) of ``amount`` within each group.

    The ascending ``order`` must be unique within a group, and keys must be non-null. Groups whose
    first key is hot are summed in blocks, each offset by the total of the preceding blocks.
    Computing the blocks scans the input several times, so it should be materialized.
    """

    def build_sums(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame_ends = {"through": Window.currentRow, "total": Window.unboundedFollowing}
        return {
            name: F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, frame_ends[name])
            )
            for name in frame_ends
        }

    blocks = Blocks.cut(df, [*keys, *order])
    if not blocks:
        return df.withColumns(build_sums(amount, keys, order))
    df = df.withColumn(BLOCK_COLUMN, blocks.of_row())
    block_totals = (
        df.filter(blocks.is_hot)
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(F.sum(amount).alias("_own"))
    )
    block_totals = block_totals.withColumns(
        build_sums(col("_own"), keys, [BLOCK_COLUMN])
    )
    offsets = block_totals.selectExpr(
        *keys, BLOCK_COLUMN, "through - _own AS _through", "total - _own AS _total"
    )
    summed = df.withColumns(build_sums(amount, [*keys, BLOCK_COLUMN], order)).join(
        offsets, [*keys, BLOCK_COLUMN], "left"
    )
    group_sums = {
        name: col(name) + zeroifnull(f"_{name}") for name in ("through", "total")
    }
    return (
        summed.withColumns(group_sums)
        .select(*df.columns, *group_sums)
        .drop(BLOCK_COLUMN)
    )


def rank_within_group(
    df: DataFrame, key: str, order: Sequence[str], output_column: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group in ascending ``order``, scaling to groups of any size."""
    running_counts = with_running_total(materialize_if_large(df), [key], order, lit(1))
    return running_counts.select(
        *df.columns, col("through").cast("int").alias(output_column)
    )


def assign_folds(df: DataFrame, order: SortOrder, num_folds: int = 5) -> DataFrame:
    """Add ``position`` and ``fold``, splitting the ordered rows into contiguous folds, larger folds first."""
    numbered, row_count = number_rows(df, order)
    fold_size, remainder = divmod(row_count, num_folds)
    boundaries = [
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    ]
    past_boundary_flags = [
        (col("position") > boundary).cast("int") for boundary in boundaries
    ]
    return numbered.withColumn("fold", sum(past_boundary_flags, lit(0)))
