"""Tests comparing exact summary statistics with NumPy on a mix of small and large groups."""

import numpy as np
import pytest

from epiloom.operators import distributions
from epiloom.operators.box_plots import compute_box_stats
from epiloom.operators.skew import HOT_KEY_ROWS_CONF, split_by_key_size
from epiloom.sources.sizes import SMALL_INPUT_BYTES_KEY
from tests.support import assert_same_rows, create_dataframe, session_settings

RNG = np.random.default_rng(0)
GROUPS = {
    "large": RNG.lognormal(size=900).round(2),
    "large with one value": np.full(400, 0.1),
    "small": RNG.normal(size=50),
    "far out": np.array([-90.0, 1, 1, 1, 1, 2, 50]),
    "pair": np.array([-0.0, 3]),
    "single": np.array([7.0]),
}


@pytest.fixture
def cells(spark):
    rows = [(name, value) for name, values in GROUPS.items() for value in values]
    with session_settings(
        spark, {HOT_KEY_ROWS_CONF: "100", SMALL_INPUT_BYTES_KEY: "-1"}
    ):
        yield create_dataframe(spark, rows, "name string, value double")


def compute_box_plot_stats(values: np.ndarray) -> tuple:
    q1, median, q3 = np.percentile(values, [25, 50, 75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    whiskers = min(q1, inliers.min()), max(q3, inliers.max())
    return len(values), q1, median, q3, *whiskers, len(values) - len(inliers)


def test_split_by_key_size_isolates_only_large_groups(cells):
    bounded_df, large_df = split_by_key_size(cells, "name")
    assert_same_rows(
        large_df.groupBy("name").count(),
        [("large", 900), ("large with one value", 400)],
    )
    assert_same_rows(bounded_df.union(large_df), cells)


def test_box_stats_match_numpy_for_small_and_large_groups(spark, cells):
    df = cells.union(
        create_dataframe(
            spark, [("no values", None), ("large", None)], "name string, value double"
        )
    )
    expected = [
        (name, "value", *compute_box_plot_stats(values))
        for name, values in GROUPS.items()
    ]
    assert_same_rows(compute_box_stats(df, "name", ["value"]), expected)


def test_describe_matches_numpy(cells):
    values = np.concatenate(list(GROUPS.values()))
    expected_stats = (
        len(values),
        values.mean(),
        values.std(ddof=1),
        *np.percentile(values, [0, 25, 50, 75, 100]),
    )
    summary_df = distributions.describe(
        cells.selectExpr("value", "double(NULL) AS nothing"), ["value", "nothing"]
    )
    assert_same_rows(
        summary_df, [("value", *expected_stats), ("nothing", 0, *[None] * 7)]
    )


@pytest.mark.parametrize("name", ["large", "small"])
def test_auto_binning_uses_finer_of_sturges_and_freedman_diaconis(cells, name):
    edges = max(
        (np.histogram_bin_edges(GROUPS[name], rule) for rule in ("sturges", "fd")),
        key=len,
    )
    counts = np.histogram(GROUPS[name], edges)[0].tolist()
    expected = [
        (name, index + 1, *edges[index : index + 2], count)
        for index, count in enumerate(counts)
        if count
    ]
    assert_same_rows(
        distributions.histogram(cells, ["name"], None).filter(f"name = '{name}'"),
        expected,
    )
