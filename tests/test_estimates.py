"""Tests comparing sketch and bootstrap estimates with exact and brute-force results."""

import numpy as np
import pytest

from epiloom.operators import bootstrap, correlation, distributions, profiling
from epiloom.queries.catalog import QUERIES
from epiloom.queries.common_sql import LABELLED, PANEL, expand_template
from epiloom.schema import DECLARED_COLUMNS, NUMERIC_COLUMNS
from tests.support import assert_same_rows, create_dataframe, run_sql, get_reference_sql

NUM_RESAMPLES = 4000


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def generate_bootstrap_indices(sample_size: int) -> np.ndarray:
    return np.random.default_rng(1).integers(
        sample_size, size=(NUM_RESAMPLES, sample_size)
    )


def assert_confidence_interval(values: np.ndarray, row) -> None:
    assert values.min() <= row.ci_low <= row.ci_high <= values.max()
    if len(values) >= 30:
        expected = np.percentile(
            values[generate_bootstrap_indices(len(values))].mean(axis=1), [2.5, 97.5]
        )
        std_err = values.std(ddof=1) / np.sqrt(len(values))
        assert np.allclose(
            [row.ci_low, row.ci_high], expected, rtol=1e-9, atol=std_err / 2
        )


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    panel = run_sql(data_dir, f"WITH {PANEL} FROM panel")
    rows = QUERIES["approx_column_quartiles"](spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(NUMERIC_COLUMNS)
    for row in rows:
        values = np.sort(panel[row.column_name].drop_null().to_numpy())
        assert row.value_count == len(values)
        if not len(values):
            assert set(row[2:]) == {None}
            continue
        assert (row.minimum, row.maximum) == (values[0], values[-1])
        for probability, quartile in zip(
            (0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)
        ):
            ranks = np.flatnonzero(values == quartile) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_saturated_sketches_merge_accurately_across_partitions(spark):
    num_rows = 2_000_000
    df = spark.range(num_rows, numPartitions=40).selectExpr(
        "double(id) AS number", "string(id % 300000) AS text"
    )
    row = distributions.compute_approximate_quartiles(df, ["number"]).first()
    assert (row.value_count, row.minimum, row.maximum) == (num_rows, 0, num_rows - 1)
    assert np.allclose(
        [row.q25, row.q50, row.q75],
        num_rows * np.array([0.25, 0.5, 0.75]),
        rtol=0,
        atol=0.001 * num_rows,
    )
    assert profiling.profile_cardinality(df, ["text"]).first()[1:] == (
        num_rows,
        pytest.approx(300_000, rel=0.05),
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql_template = "SELECT '@', count(@), count(DISTINCT @) FROM observations"
    exact_counts = run_sql(
        data_dir, expand_template(sql_template, DECLARED_COLUMNS, " UNION ALL ")
    )
    exact_counts = {
        name: counts for name, *counts in zip(*exact_counts.to_pydict().values())
    }
    rows = QUERIES["approx_distinct_profile"](spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for name, non_null_count, estimate in rows:
        assert non_null_count == exact_counts[name][0] and (estimate == 0) == (
            non_null_count == 0
        )
        assert abs(estimate - exact_counts[name][1]) <= max(
            2, 0.05 * exact_counts[name][1]
        )


def test_continent_intervals_match_reference_bootstrap(spark, data_dir):
    intervals_df = QUERIES["continent_bootstrap_intervals"](spark, data_dir)
    means_sql = get_reference_sql("continent_mean_rates")
    expected_sql = f"SELECT continent, measure, value_count, mean FROM ({means_sql}) WHERE value_count > 0"
    assert_same_rows(
        intervals_df.drop("ci_low", "ci_high"), run_sql(data_dir, expected_sql)
    )
    panel_pdf = (
        run_sql(data_dir, f"WITH {PANEL} FROM panel")
        .to_pandas()
        .fillna({"continent": "__missing__"})
    )
    for row in intervals_df.collect():
        values = (
            panel_pdf.loc[panel_pdf.continent == row.continent, row.measure]
            .dropna()
            .to_numpy()
        )
        assert_confidence_interval(values, row)


def test_daily_confidence_bands_match_reference_bootstrap(spark, data_dir):
    reports_pdf = run_sql(
        data_dir, f"WITH {LABELLED} FROM labelled WHERE location = 'Quorvane'"
    ).to_pandas()
    groups = (
        reports_pdf.melt("date", ["target", "total_cases"], "curve")
        .dropna()
        .groupby(["curve", "date"])
    )
    bands = QUERIES["single_location_bands"](spark, data_dir).collect()
    assert len(bands) == groups.ngroups
    for row in bands:
        values = groups.get_group((row.curve, row.date))["value"].to_numpy()
        assert (row.value_count, row.mean) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert_confidence_interval(values, row)


def test_large_group_interval_matches_normal_approximation_regardless_of_partitioning(
    spark,
):
    df = spark.range(200_000).selectExpr(
        "id AS obs_id", "'all' AS name", "double(id % 1000) AS value"
    )
    row, repartitioned_row = (
        bootstrap.bootstrap_mean_intervals(df.repartition(n), ["name"]).first()
        for n in (1, 7)
    )
    std_err = np.arange(1000).std() / np.sqrt(200_000)
    assert row == repartitioned_row
    assert np.allclose(
        [row.ci_low, row.ci_high],
        [499.5 - 1.96 * std_err, 499.5 + 1.96 * std_err],
        rtol=0,
        atol=std_err / 2,
    )


def test_regression_bands_contain_fitted_lines(spark, data_dir):
    join_keys = ["location", "predictor"]
    bands_pdf = (
        QUERIES["line_fit_bootstrap_bands"](spark, data_dir).toArrow().to_pandas()
    )
    fits_pdf = run_sql(
        data_dir,
        f"FROM ({get_reference_sql('target_line_fits')}) WHERE slope IS NOT NULL",
    ).to_pandas()
    joined_pdf = bands_pdf.merge(fits_pdf, on=[*join_keys, "pairs"])
    assert len(joined_pdf) == len(bands_pdf) == 20 * len(fits_pdf)
    assert np.allclose(
        joined_pdf.fit,
        joined_pdf.intercept + joined_pdf.slope * joined_pdf.x,
        atol=1e-6,
    )
    assert (joined_pdf.band_low <= joined_pdf.band_high).all()
    large_pdf = joined_pdf[joined_pdf.pairs >= 30]
    assert (
        (large_pdf.band_low <= large_pdf.fit + 1e-6)
        & (large_pdf.fit - 1e-6 <= large_pdf.band_high)
    ).all()


def test_regression_bands_match_reference_bootstrap(spark, sample_dir):
    points_sql = f"""WITH {LABELLED}
        SELECT positive_rate, target FROM labelled WHERE location = 'Quorvane' AND positive_rate >= 0"""
    x, y = (column.to_numpy() for column in run_sql(sample_dir, points_sql).columns)
    bands_df = QUERIES["line_fit_bootstrap_bands"](spark, sample_dir)
    band_pdf = (
        bands_df.where("location = 'Quorvane' AND predictor = 'positive_rate'")
        .toArrow()
        .to_pandas()
    )
    fits = [
        np.polyval(np.polyfit(x[indices], y[indices], 1), band_pdf.x)
        for indices in generate_bootstrap_indices(len(x))
    ]
    low, high = np.percentile(fits, [2.5, 97.5], axis=0)
    assert (np.abs(band_pdf.band_low - low) < 0.15 * (high - low)).all()
    assert (np.abs(band_pdf.band_high - high) < 0.15 * (high - low)).all()


def test_correlation_matrix_handles_large_offsets_constants_and_multiple_batches(spark):
    df = spark.range(45_000, numPartitions=3).selectExpr(
        "1e9 + id % 7 AS offset",
        "0.1D AS constant",
        "if(id % 5 = 0, NULL, sin(id) + id % 7 + id / 1e4) AS target",
    )
    expected = (
        df.toArrow()
        .to_pandas()
        .eval("offset = offset - 1e9")
        .corr()
        .loc["offset", "target"]
    )
    matrix_df = correlation.compute_correlation_matrix(df, df.columns)
    actual = {
        (a, b): (pair_count, corr) for a, b, pair_count, corr in matrix_df.collect()
    }
    assert actual["offset", "target"] == (36_000, pytest.approx(expected, rel=1e-6))
    assert actual["constant", "target"] == (36_000, None) and actual[
        "constant", "offset"
    ] == (45_000, None)


def test_target_correlations_are_filtered_by_lower_and_upper_bounds(spark):
    df = create_dataframe(
        spark,
        [(1, -1, 2), (2, -2, 4), (3, -3, 7), (None, None, 1)],
        "up double, down double, target double",
    )
    actual = correlation.compute_target_correlations(
        df, [], ["up", "down"], low=-1, high=0
    ).collect()
    assert [tuple(row) for row in actual] == [
        ("down", 3, pytest.approx(-0.993399, abs=1e-6))
    ]


def test_poisson_weights_are_independent_across_rows():
    weights = bootstrap.generate_poisson_weights(
        np.random.default_rng(1).integers(-(2**63), 2**63, 5000), 1000
    )
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.005
    )
    assert weights.sum(axis=0).var() == pytest.approx(5000, rel=0.15)
