"""Per-feature contributions to model predictions, computed from each row's decision paths."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, posexplode

from epiloom.functions.constants import string_array_literal
from epiloom.ml.trees import TreeEnsemble, packed, unpack_features
from epiloom.session import ship_library
from epiloom.sources.storage import materialize


def compute_mean_contributions(
    df: DataFrame, model: TreeEnsemble, keys: Sequence[str]
) -> DataFrame:
    """Return ``scored_rows`` and the mean and mean absolute contribution per group and split feature.

    A node's expected value is the mean leaf value of the rows that reach it. Each split attributes the
    change in expected value to its feature, so a row's contributions sum to its score minus the mean
    score. Takes two passes: one to count the rows at each node and one to compute the contributions.
    """
    ship_library(df.sparkSession)
    inputs_df = materialize(
        df.select(*keys, packed(map(model.input_sql, model.features)).alias("inputs"))
    )
    expected_values = _levels(inputs_df.select("inputs"), model)

    @arrow_udf("array<double>")
    def compute_contributions(batch: pa.Array) -> pa.Array:
        by_feature = {feature: np.zeros(len(batch)) for feature in model.features}
        for node, child, row_indices in model.steps(
            unpack_features(batch, model.features), len(batch)
        ):
            by_feature[model.tests[node].feature][row_indices] += (
                expected_values[child] - expected_values[node]
            )
        offsets = pa.array(np.arange(len(batch) + 1) * len(by_feature), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, np.array(list(by_feature.values())).T.ravel()
        )

    long_df = inputs_df.select(
        *keys,
        posexplode(compute_contributions("inputs")).alias("place", "contribution")
    )
    means_df = long_df.groupBy(*keys, "place").agg(
        count("*").alias("scored_rows"),
        avg("contribution").alias("mean_contribution"),
        avg(F.abs("contribution")).alias("mean_abs_contribution"),
    )
    return means_df.withColumn(
        "place", string_array_literal(model.features)[col("place")]
    ).withColumnRenamed("place", "feature")


def _levels(inputs_df: DataFrame, model: TreeEnsemble) -> dict[int, float]:
    """Return the expected value of each node.

    Only per-branch row counts are collected, so driver memory use is bounded by the model size.
    """

    def count_branch_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            branches = model.steps(
                unpack_features(batch["inputs"], model.features), len(batch)
            )
            counts = np.array(
                [
                    (node, child, len(row_indices))
                    for node, child, row_indices in branches
                ],
                np.int64,
            )
            yield pa.record_batch(
                list(counts.reshape(-1, 3).T.copy()), ["node", "child", "rows"]
            )

    counts_df = inputs_df.mapInArrow(
        count_branch_rows, "node bigint, child bigint, rows bigint"
    )
    branch_counts: dict[int, dict[int, int]] = {}
    for node, child, row_count in (
        counts_df.groupBy("node", "child").sum("rows").collect()
    ):
        branch_counts.setdefault(node, {})[child] = row_count
    expected_values = {
        node: test.leaf_value for node, test in model.tests.items() if test.is_leaf
    }

    def get_expected_value(node: int) -> float:
        if node not in expected_values:
            child_counts = branch_counts[node]
            expected_values[node] = sum(
                row_count * get_expected_value(child)
                for child, row_count in sorted(child_counts.items())
            ) / sum(child_counts.values())
        return expected_values[node]

    return expected_values | {node: get_expected_value(node) for node in branch_counts}
