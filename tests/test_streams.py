"""Check that streaming results match batch results regardless of batching, arrival order and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epiloom.queries.catalog import QUERIES
from epiloom.sources.inputs import SCHEMAS
from epiloom.sources.table import Table
from epiloom.streaming import facts
from tests.support import (
    arrow_table,
    assert_matches_sql,
    list_data_files,
    get_reference_sql,
)


@pytest.fixture
def nothing_landed(awkward_dir, tmp_path) -> Path:
    """Return a data directory in which each streaming source is an empty directory."""
    stream_sources = [
        f"{name}.parquet" for name in ("observations", "feed_files", "fact_documents")
    ]
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns(*stream_sources)
    )
    for name in stream_sources:
        (data_dir / name).mkdir()
    return data_dir


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_without_input_files_returns_empty_result(
    spark, nothing_landed, empty_dir, name
):
    assert_matches_sql(
        QUERIES[name](spark, str(nothing_landed)), empty_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    ("name", "most_rows"),
    [("latest_facts", 1), ("rolling_case_mean", 6), ("latest_scores", 2)],
)
def test_late_arriving_record_writes_bounded_number_of_rows(
    spark, nothing_landed, tmp_path, name, most_rows
):
    days = [
        f"2021-{month:02d}-{day:02d}" for month in range(1, 7) for day in range(1, 29)
    ]
    history = [
        {"location": location, "date": day}
        for location in ("Alba", "Zed", "alba")
        for day in days
    ]
    rows = [
        row | {"obs_id": n, "new_cases": str(n)}
        for n, row in enumerate([*history, history[70]])
    ]
    for batch_index, batch_rows in enumerate([rows[:-1], rows[-1:]]):
        files_before, input_file = (
            list_data_files(tmp_path / "out"),
            nothing_landed / f"observations.parquet/{batch_index}.parquet",
        )
        pq.write_table(arrow_table(batch_rows, SCHEMAS["observations"]), input_file)
        QUERIES[f"stream_{name}"](spark, str(nothing_landed), str(tmp_path / "out"))
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path / "out") - files_before
        )
        <= most_rows
    )
