"""Tests for training jobs: input selection, saved artifacts and prediction quality."""

import threading
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from epiloom.queries.catalog import QUERIES
from epiloom.queries.common_sql import PANEL, codes
from epiloom.sources.table import Table
from tests.support import assert_same_rows, run_sql

MODEL_INPUT_SQL = f"""WITH {PANEL}
    SELECT *, if(date < DATE '2022-04-01', 'train', 'test') AS split
    FROM labelled JOIN locations USING (location) WHERE continent <> ''"""


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def test_production_model_meets_quality_thresholds_on_test_split(spark, sample_dir):
    result_df = QUERIES["train_next_day_model"](spark, sample_dir)
    expected_sql = f"SELECT obs_id, location, date, target FROM ({MODEL_INPUT_SQL}) WHERE split = 'test'"
    assert_same_rows(result_df.drop("prediction"), run_sql(sample_dir, expected_sql))
    result_pdf = result_df.toArrow().to_pandas()
    assert np.isfinite(result_pdf.prediction).all()
    assert result_pdf.prediction.rank().corr(result_pdf.target.rank()) > 0.8
    assert (
        1
        - ((result_pdf.target - result_pdf.prediction) ** 2).mean()
        / result_pdf.target.var(ddof=0)
        > 0.3
    )
