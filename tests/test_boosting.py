"""Tests for MLlib training and tree export."""

import numpy as np
import pyarrow as pa
import pytest

from epiloom.ml import trees

NO_SAMPLING_PARAMS = {"row_sample": 1.0, "feature_sample": 1.0}


def generate_examples(num_rows: int, seed: int) -> dict[str, np.ndarray]:
    """Generate data whose target depends on a, b, the missingness of b and the indicator d; c is constant."""
    rng = np.random.default_rng(seed)
    (a, b), d = rng.uniform(0, 8, (2, num_rows)), rng.integers(2, size=num_rows).astype(
        float
    )
    b[rng.random(num_rows) < 0.2] = np.nan
    target = (
        5 * np.sin(a)
        + np.where(np.isnan(b), 9, a * b / 8)
        - 4 * d
        + rng.normal(0, 0.3, num_rows)
    )
    return {"a": a, "b": b, "c": np.ones(num_rows), "d": d, "target": target}


def predict(model: trees.TreeEnsemble, data: dict) -> np.ndarray:
    return model.predict(data, len(data["target"]))


def test_load_rejects_model_exceeding_max_nodes(spark):
    with pytest.raises(ValueError, match="at most 3 nodes"):
        trees.TreeEnsemble.load(spark.range(9).toDF("node_id"), max_nodes=3)
