"""Skew-aware windows over each location's reports that split hot locations across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    asc,
    desc,
    explode,
    isnull,
    lag,
    lit,
)

from epiloom.operators.blocks import BLOCK_COLUMN, Blocks
from epiloom.operators.ranking import top_n_per_key
from epiloom.sources.sizes import broadcast_if_small

REPORT_ORDER = ("date", "obs_id")
# Sort order for series with one row per day. The calendar bounds their length, so they are never hot.
DAY_ORDER = ("date",)

_OVERLAP_COLUMN = "_borrowed"


def with_series_windows(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
    order: Sequence[str] = REPORT_ORDER,
    locations: DataFrame | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add window columns computed from ``new_cases`` and ``order``, which must be unique within a location.

    The columns may read at most ``back`` preceding and ``ahead`` following rows. Hot locations are split
    into blocks that overlap by that many rows, so the result matches that of a plain window.
    Set ``may_be_hot`` to False to skip hot key detection.

    ``locations`` (one row per location) is inner-joined on the window's partition keys, so the
    reports are shuffled only once.
    """
    partition_keys = ["location"]
    blocks = (
        Blocks.cut(df, [*partition_keys, *order])
        if may_be_hot and tuple(order) != DAY_ORDER
        else None
    )
    if blocks:
        partition_keys.append(BLOCK_COLUMN)
        df = df.withColumn(BLOCK_COLUMN, blocks.of_row())
        hot_rows = df.filter(blocks.is_hot).select(*partition_keys, *order, "new_cases")
        for overlap, direction in ((back, desc), (ahead, asc)):
            if overlap:
                df = df.unionByName(
                    _replicate_boundary_rows(
                        hot_rows, overlap, [*map(direction, order)]
                    ),
                    allowMissingColumns=True,
                )
    windowed = df.withColumns(
        build_columns(Window.partitionBy(*partition_keys).orderBy(*order))
    )
    if locations is not None:
        lookup = (
            locations.withColumn(BLOCK_COLUMN, explode(blocks.of_key()))
            if blocks
            else locations
        )
        windowed = windowed.join(broadcast_if_small(lookup), partition_keys)
    return (
        windowed.filter(isnull(_OVERLAP_COLUMN)).drop(BLOCK_COLUMN, _OVERLAP_COLUMN)
        if blocks
        else windowed
    )


def _replicate_boundary_rows(
    hot_rows: DataFrame, overlap: int, order: Sequence[Column]
) -> DataFrame:
    """Copy the rows at one boundary of each block into the other blocks whose window frames include them."""
    boundary_rows = top_n_per_key(hot_rows, ["location", BLOCK_COLUMN], order, overlap)
    window = Window.partitionBy("location").orderBy(*order)
    target_blocks = array_compact(
        array(*[lag(BLOCK_COLUMN, i + 1).over(window) for i in range(overlap)])
    )
    overlap_rows = boundary_rows.withColumn(
        "_others", array_except(target_blocks, array(BLOCK_COLUMN))
    )
    return (
        overlap_rows.withColumn(BLOCK_COLUMN, explode("_others"))
        .drop("_others")
        .withColumn(_OVERLAP_COLUMN, lit(True))
    )


def get_last_reports(
    df: DataFrame, n: int, order: Sequence[str] = REPORT_ORDER
) -> DataFrame:
    """Return the last ``n`` rows for each location."""
    return top_n_per_key(df, ["location"], [desc(name) for name in order], n)
