"""Tests for shuffling sequences in compressed pages."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from epiloom.llm.sequence_pages import (
    PAGE_SCHEMA,
    get_bucket_count,
    iter_page_groups,
    shuffle_into_groups,
    serialize_pages,
    side_of,
    deserialize_pages,
)


def test_pages_round_trip_sequences_and_values():
    sequences = ["", " ", "a b", "ü\x00", "x" * 70_000]
    values = np.arange(10).reshape(5, 2) / 3
    pages = serialize_pages(pa.array(sequences), values, np.array([0, 0, 3, 3, 9]))
    actual_sequences, actual_values = deserialize_pages(pages, np.float64)
    assert pages["bucket"].to_pylist() == [0, 3, 9]
    assert actual_sequences.to_pylist() == sequences and (actual_values == values).all()
    assert (
        len(serialize_pages(pa.array([], pa.string()), values[:0], np.zeros(0, int)))
        == 0
    )


@pytest.mark.parametrize("group_sequences", [1000, 30])
def test_large_bucket_splits_into_bounded_groups_with_equal_sequences_colocated(
    spark, group_sequences
):
    ids = np.arange(10_000)
    sequences = pa.array([f"word {i}" for i in ids])
    side_batches = [
        serialize_pages(sequences, ids[:, None], 7, side=side) for side in (1, 0)
    ]
    pages_df = spark.createDataFrame(pa.Table.from_batches(side_batches), PAGE_SCHEMA)
    grouped = shuffle_into_groups(
        pages_df, len(ids) * get_bucket_count(pages_df), group_sequences
    ).toArrow()
    seen_ids = []
    for page_group in iter_page_groups(grouped.to_batches(7)):
        pages_by_side = [
            (side, pa.Table.from_batches(side_pages))
            for side, side_pages in groupby(page_group, side_of)
        ]
        assert [side for side, _ in pages_by_side] == [0, 1]
        (left_sequences, values), (right_sequences, _) = (
            deserialize_pages(side_pages, np.int64) for _, side_pages in pages_by_side
        )
        assert (
            left_sequences.to_pylist()
            == right_sequences.to_pylist()
            == [f"word {i}" for i in values.ravel()]
        )
        assert len(left_sequences) <= 2 * group_sequences
        seen_ids += values.ravel().tolist()
    assert sorted(seen_ids) == ids.tolist()
