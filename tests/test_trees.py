"""Tests for batch prediction with a tree ensemble stored as a node table."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from epiloom.ml import trees


def build_full_trees(num_trees: int, depth: int) -> list[dict]:
    """Build the nodes of random full binary trees that split on feature a or b at multiples of 0.1.

    Missing values are routed to either child or to the tree's last leaf.
    """
    rng = np.random.default_rng(depth)
    nodes_per_tree = 2 ** (depth + 1) - 1
    nodes = []
    for node_id in range(num_trees * nodes_per_tree):
        offset = node_id % nodes_per_tree
        yes_id = node_id + offset + 1
        no_id = node_id + offset + 2
        last_leaf_id = node_id - offset + nodes_per_tree - 1
        node = {
            "node_id": node_id,
            "node_depth": (offset + 1).bit_length() - 1,
            "is_leaf": offset >= nodes_per_tree // 2,
        }
        split = {"feature": "ab"[rng.integers(2)], "threshold": rng.integers(11) / 10}
        children = {
            "yes_id": yes_id,
            "no_id": no_id,
            "missing_id": rng.choice([yes_id, no_id, last_leaf_id]),
        }
        nodes.append(node | split | children | {"leaf_value": rng.normal()})
    return nodes


def batch(num_rows: int) -> dict[str, np.ndarray]:
    return dict(
        zip(
            "ab",
            np.random.default_rng(0).choice(
                [np.nan, *np.arange(10) / 10], (2, num_rows)
            ),
        )
    )


def traverse_tree(nodes: list[dict], node: dict, row: dict) -> float:
    while not node["is_leaf"]:
        value = row[node["feature"]]
        node = nodes[
            node[
                (
                    "missing_id"
                    if np.isnan(value)
                    else "yes_id" if value < node["threshold"] else "no_id"
                )
            ]
        ]
    return node["leaf_value"]


@pytest.mark.parametrize("room", [0, 2**20])
@pytest.mark.parametrize(
    ("depth", "rows"), [(0, 3), (3, 0), (3, 1), (3, 200), (10, 200)]
)
def test_batch_prediction_matches_row_by_row_traversal(monkeypatch, depth, rows, room):
    monkeypatch.setattr(trees, "_OUTCOME_BYTES", room)
    nodes = build_full_trees(4, depth)
    features = batch(rows)
    records = [{"a": a, "b": b} for a, b in zip(*features.values())]
    tree_predictions = [
        np.array([traverse_tree(nodes, node, row) for row in records])
        for node in nodes
        if node["node_depth"] == 0
    ]
    assert np.array_equal(
        trees.TreeEnsemble(pa.Table.from_pylist(nodes)).predict(features, rows),
        sum(tree_predictions),
    )


def test_split_shared_across_trees_reads_feature_once():
    features = mock.MagicMock()
    features.__getitem__.side_effect = batch(200).get
    trees.TreeEnsemble(pa.Table.from_pylist(build_full_trees(100, 3))).predict(
        features, 200
    )
    num_features, num_thresholds = 2, 11
    assert features.__getitem__.call_count <= num_features * (2 * num_thresholds + 1)
