"""Regression tree ensembles stored as node tables, and batch scoring."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from epiloom.functions.parsing import quoted
from epiloom.operators.encoding import indicator_sql
from epiloom.session import ship_library

# The model is sent to every task, so its size is capped. This many nodes take about 100 MB.
MAX_NODES = 1_000_000

_UNITS_PREFIX = "tests_units="
# Per-batch cache budget for split results, at one byte per row. Evicted results are recomputed.
_OUTCOME_BYTES = 32 * 2**20


class Test(NamedTuple):
    """A tree node: either a leaf value or a split condition with child node ids."""

    is_leaf: bool
    leaf_value: float
    feature: str
    threshold: float
    yes_id: int
    no_id: int
    missing_id: int


class TreeEnsemble:
    """An ensemble of regression trees whose leaf values are summed to produce a score.

    Each split routes a row to ``missing_id`` if its feature is null, to ``yes_id`` if the feature is
    below ``threshold``, and to ``no_id`` otherwise. Root nodes have ``node_depth`` 0.
    """

    def __init__(self, nodes: pa.Table):
        self.nodes = nodes.sort_by("node_id")

    @classmethod
    def load(cls, nodes: DataFrame, max_nodes: int = MAX_NODES) -> "TreeEnsemble":
        """Load a model from a stored node table whose thresholds apply to unscaled features."""
        table = nodes.coalesce(1).limit(max_nodes + 1).toArrow()
        if table.num_rows > max_nodes:
            raise ValueError(f"a model may have at most {max_nodes} nodes")
        if "threshold" not in table.column_names or table["threshold"].null_count:
            raise ValueError(
                "the nodes have no thresholds for unscaled features; load a trained model as a whole"
            )
        return cls(table)

    def input_sql(self, feature: str) -> str:
        """Return the SQL expression for the feature value that ``predict`` expects."""
        return feature_sql(feature)

    def own_codes(self, location_info: DataFrame) -> DataFrame | None:
        """Return the scorable locations with the model's encodings, or None for a plain node table."""
        return None

    @cached_property
    def features(self) -> list[str]:
        """Sorted names of the features used in at least one split."""
        return sorted(set(self.nodes["feature"].unique().to_pylist()) - {""})

    def predict(
        self, feature_values: Mapping[str, np.ndarray], num_rows: int
    ) -> np.ndarray:
        """Score a batch of rows from per-feature arrays, with nulls represented as NaN.

        Split results are cached because the same conditions recur across trees. Traversal returns
        a compact leaf index for each row, and leaf values are looked up once per tree.
        """
        leaf_values: list[float] = []

        @lru_cache(_OUTCOME_BYTES // max(num_rows, 1))
        def evaluate_split(
            predicate: np.ufunc, feature: str, *threshold: float
        ) -> np.ndarray | bool:
            mask = predicate(feature_values[feature], *threshold)
            match_count = np.count_nonzero(mask)
            return (
                bool(match_count)
                if match_count in (0, num_rows)
                else mask.view(np.uint8)
            )

        def traverse(node: int) -> np.ndarray | np.integer:
            is_leaf, leaf_value, feature, threshold, yes_id, no_id, missing_id = (
                self.tests[node]
            )
            if is_leaf:
                leaf_values.append(leaf_value)
                return (np.uint8 if len(leaf_values) <= 2**8 else np.uint32)(
                    len(leaf_values) - 1
                )
            # Both comparisons are false for NaN, so the choice of operator routes the missing values.
            if missing_id == yes_id:
                return select_branch(
                    evaluate_split(np.greater_equal, feature, threshold), no_id, yes_id
                )
            non_null_leaves = select_branch(
                evaluate_split(np.less, feature, threshold), yes_id, no_id
            )
            return (
                non_null_leaves
                if missing_id == no_id
                else np.maximum(
                    non_null_leaves,
                    evaluate_split(np.isnan, feature) * traverse(missing_id),
                )
            )

        def select_branch(
            mask: np.ndarray | bool, if_true: int, if_false: int
        ) -> np.ndarray | np.integer:
            if isinstance(mask, bool):
                return traverse(if_true if mask else if_false)
            # The branch visited second has higher leaf indices, so the maximum selects it wherever the mask is set.
            return np.maximum(traverse(if_false), mask * traverse(if_true))

        scores = np.zeros(num_rows)
        for root in self._roots:
            leaf_values.clear()
            leaf_indices = traverse(root)
            scores += np.array(leaf_values).take(leaf_indices)
        evaluate_split.cache_clear()
        return scores

    def steps(
        self, feature_values: Mapping[str, np.ndarray], num_rows: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (node id, child id, row indices) for each branch taken by any row in the batch."""
        stack = [(root, np.arange(num_rows)) for root in self._roots]
        while stack:
            node, row_indices = stack.pop()
            test = self.tests[node]
            if not test.is_leaf:
                values = feature_values[test.feature][row_indices]
                non_null_children = np.where(
                    values < test.threshold, test.yes_id, test.no_id
                )
                children = np.where(
                    np.isnan(values), test.missing_id, non_null_children
                )
                for child in {test.yes_id, test.no_id, test.missing_id}:
                    if len(child_row_indices := row_indices[children == child]):
                        stack.append((child, child_row_indices))
                        yield node, child, child_row_indices

    @cached_property
    def tests(self) -> dict[int, Test]:
        """Tree nodes keyed by node id."""
        node_ids, *columns = (
            self.nodes[name].to_numpy().tolist() for name in ("node_id", *Test._fields)
        )
        return dict(zip(node_ids, map(Test, *columns)))

    @cached_property
    def _roots(self) -> list[int]:
        return (
            self.nodes["node_id"]
            .to_numpy()[self.nodes["node_depth"].to_numpy() == 0]
            .tolist()
        )


def units_feature_name(category: str) -> str:
    """Return the one-hot feature name for a ``tests_units`` category."""
    return _UNITS_PREFIX + category


def feature_sql(feature: str) -> str:
    """Return SQL for a feature as a double: a ``tests_units`` indicator or the column of the same name."""
    if feature.startswith(_UNITS_PREFIX):
        return f"double({indicator_sql('tests_units', feature.removeprefix(_UNITS_PREFIX))})"
    return f"double({quoted(feature)})"


def packed(feature_exprs: Iterable[str]) -> Column:
    """Pack feature SQL expressions into a single array column to pass to an Arrow UDF."""
    return expr(f"array({', '.join(feature_exprs)})").cast("array<double>")


def unpack_features(batch: pa.Array, features: Sequence[str]) -> dict[str, np.ndarray]:
    """Unpack the output of ``packed`` into arrays keyed by feature name, with nulls as NaN."""
    matrix = (
        batch.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), len(features))
    )
    return dict(zip(features, np.ascontiguousarray(matrix.T)))


def with_scores(
    df: DataFrame,
    models: Mapping[str, TreeEnsemble],
    feature_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a score column for each model in ``models``.

    ``feature_columns`` maps features to input columns. By default, each model reads its features
    from the columns of the same name.
    """
    ship_library(df.sparkSession)
    features = sorted(
        {feature for model in models.values() for feature in model.features}
    )

    def build_score_column(model: TreeEnsemble) -> Column:
        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                model.predict(unpack_features(batch, features), len(batch)),
                from_pandas=True,
            )

        return arrow_udf(score_batch, "double")(
            packed(
                map(
                    feature_columns.get if feature_columns else model.input_sql,
                    features,
                )
            )
        )

    return df.withColumns(
        {name: build_score_column(model) for name, model in models.items()}
    )
