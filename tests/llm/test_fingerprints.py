"""Tests for scaled MinHash (FracMinHash) sketches."""

import pytest

from epiloom.llm import fingerprints
from epiloom.llm.fingerprints import (
    containment,
    downsample,
    sketch_similarity,
    merge,
    sketch,
    with_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import create_dataframe, get_physical_plan


def shingles(text: str | None) -> set[tuple]:
    tokens = words(text)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def test_full_fraction_keeps_every_distinct_shingle(spark):
    texts = [*EDGE_CASE_TEXTS, "a b " * 20, generate_prose(1, 100_000)]
    rows_by_id = collect_by_doc_id(
        with_sketches(
            with_conflicting_columns(documents(spark, texts), "sketch"), fraction=1
        ).drop("text")
    )
    assert [len(rows_by_id[doc_id].sketch) for doc_id in range(len(texts))] == [
        len(shingles(text)) for text in texts
    ]


def test_sketch_keeps_hashes_below_threshold(spark):
    df = create_dataframe(spark, [(generate_prose(1, 8000),)], "a string")
    columns = [
        sketch(df.a, fraction=1),
        sketch(df.a),
        downsample(sketch(df.a, fraction=0.5), 1 / 8),
    ]
    full_sketch, default_sketch, downsampled = df.select(columns).first()
    assert (
        default_sketch
        == downsampled
        == [value for value in full_sketch if value < 2**60]
    )
    assert len(default_sketch) == pytest.approx(1000, rel=0.1)


def test_containment_with_very_different_text_lengths(spark):
    shared = generate_prose(1, 600)
    pair_df = create_dataframe(
        spark,
        [
            (
                f"{shared} {generate_prose(2, 400)}",
                f"{generate_prose(3, 60_000)} {shared}",
            )
        ],
        "a string, b string",
    )
    pair_df = pair_df.select(sketch(pair_df.a).alias("a"), sketch(pair_df.b).alias("b"))
    a, b = pair_df.a, pair_df.b
    estimates = pair_df.select(
        containment(a, b),
        containment(b, a),
        sketch_similarity(b, a),
        containment(b, merge(a, b)),
    ).first()
    assert list(estimates) == [
        pytest.approx(0.6, abs=0.1),
        pytest.approx(0.01, abs=0.005),
        estimates[0],
        1.0,
    ]


def test_empty_sketches_match_only_each_other(spark):
    pairs_df = create_dataframe(
        spark, [([], []), ([], [1]), ([1], [1])], "a array<bigint>, b array<bigint>"
    )
    result = pairs_df.select(
        sketch_similarity(pairs_df.a, pairs_df.b), containment(pairs_df.a, pairs_df.b)
    )
    assert result.collect() == [(1.0, None), (0.0, None), (1.0, 1.0)]


def test_empty_sketches_fall_back_to_all_shingles(spark):
    texts = [
        ("a b c", "d e f"),
        ("a b c", "a b c"),
        ("a b c d e f", "a b c d e g"),
        ("", " "),
        (None, ""),
        ("", "a"),
    ]
    pairs_df = create_dataframe(spark, texts, "a string, b string")
    sketch_a = sketch(pairs_df.a, fraction=1e-9)
    sketch_b = sketch(pairs_df.b, fraction=1e-9)
    columns = [
        fingerprints.text_similarity(pairs_df.a, pairs_df.b, sketch_a, sketch_b),
        fingerprints.compute_fingerprint(pairs_df.a, sketch_a),
    ]
    actual = [
        (similarity, len(hashes))
        for similarity, hashes in pairs_df.select(columns).collect()
    ]
    assert actual == [(0.0, 1), (1.0, 1), (0.5, 2), (0.0, 0), (1.0, 0), (0.0, 0)]


def test_document_containment_in_merged_corpus_sketch(spark):
    corpus_sketch = fingerprints.merge_corpus_sketches(
        with_sketches(
            documents(spark, [generate_prose(1, 2000), generate_prose(2, 2000)] * 2)
        )
    )
    texts = [
        generate_prose(1, 500),
        f"{generate_prose(2, 1000)} {generate_prose(3, 1000)}",
        generate_prose(4, 500),
        None,
    ]
    rows_by_id = collect_by_doc_id(
        fingerprints.compute_corpus_containment(
            with_sketches(documents(spark, texts)), corpus_sketch
        )
    )
    assert [rows_by_id[doc_id].containment for doc_id in range(4)] == [
        1.0,
        pytest.approx(0.5, abs=0.1),
        0.0,
        None,
    ]


def test_handles_duplicate_rows_and_empty_input_without_python_udfs(spark):
    sketched_df = with_sketches(
        documents(spark, [{"doc_id": None, "text": generate_prose(1, 200)}] * 2)
    )
    first, second = sketched_df.collect()
    assert first == second and first.sketch
    assert "Python" not in get_physical_plan(sketched_df)
    assert with_sketches(documents(spark, [])).collect() == []
