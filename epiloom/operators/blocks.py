"""Range-partition the rows of hot keys into blocks so that window functions run in parallel."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from epiloom.functions.constants import constant
from epiloom.operators.skew import SPLITS_PER_PARTITION, find_hot_keys
from epiloom.sources.sizes import get_shuffle_partitions

BLOCK_COLUMN = "_block"
_SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class Blocks:
    """A range partitioning of hot-key rows into contiguous blocks of roughly equal size.

    Boundaries come from a sample, which affects block balance but never the results. They are
    literals in the query plan, so block assignment is deterministic across scans and task retries.
    """

    columns: Sequence[str]
    is_hot: Column
    cuts: Column
    cut_count: int

    @classmethod
    def cut(cls, df: DataFrame, columns: Sequence[str]) -> "Blocks | None":
        """Compute block boundaries in ascending order of ``columns``, the first of which is the key.

        Return None if there are no hot keys.
        """
        hot_key_counts = find_hot_keys(df, columns[0])
        if not hot_key_counts:
            return None
        is_hot = col(columns[0]).isin(list(hot_key_counts))
        rows_per_block = max(
            1,
            sum(hot_key_counts.values())
            // (SPLITS_PER_PARTITION * get_shuffle_partitions(df)),
        )
        stride = min(rows_per_block, _SAMPLES_PER_BLOCK)
        # Sample a few rows per block, so the sample size scales with the partition count, not the data volume.
        sample_df = (
            df.filter(is_hot).select(*columns).sample(stride / rows_per_block, seed=0)
        )
        sorted_df = sample_df.repartition(1).sortWithinPartitions(*columns)
        boundaries_df = sorted_df.filter(
            (monotonically_increasing_id() + 1) % stride == 0
        ).select(to_json(struct(*columns)))
        boundaries = [
            json.loads(boundary_json) for (boundary_json,) in boundaries_df.collect()
        ]
        return cls(
            columns,
            is_hot,
            sort_array(constant(boundaries, ArrayType(sample_df.schema))),
            len(boundaries),
        )

    def of_row(self) -> Column:
        """Return the row's block index, or 0 if its key is not hot."""
        return self._cuts_passed(lambda boundary: boundary < struct(*self.columns))

    def of_key(self) -> Column:
        """Return an array of all block indices that the row's key can span."""
        key = self.columns[0]
        first_block = self._cuts_passed(lambda boundary: boundary[key] < col(key))
        return sequence(
            first_block, self._cuts_passed(lambda boundary: boundary[key] <= col(key))
        )

    def _cuts_passed(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading boundaries that satisfy ``predicate`` by binary search; 0 if the key is not hot."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                predicate(get(self.cuts, index + step - 1)), index + step
            ).otherwise(index)

        steps = [2**power for power in reversed(range(self.cut_count.bit_length()))]
        return when(
            self.is_hot, aggregate(constant(steps, "array<int>"), lit(0), advance)
        ).otherwise(0)
