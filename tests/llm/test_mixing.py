"""Tests for source mixing with Pareto order sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from epiloom.llm import queries
from epiloom.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.corpus import documents, with_conflicting_columns, words
from tests.support import assert_same_rows, get_physical_plan


def targets_by_brute_force(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def group_by_source(rows: list) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


def skewed_rows() -> list[dict]:
    sources = ["big"] * 3000 + ["Small"] * 20 + ["é"] * 700 + [None] * 900
    return [
        {"doc_id": n, "text": "w " * (1 + n * 37 % 200), "source": source}
        for n, source in enumerate(sources)
    ]


def test_query_meets_every_target_within_half_a_document(
    spark, corpus_rows, corpus_dir
):
    result = queries.source_mix(spark, corpus_dir)
    sizes = Counter()
    for row in corpus_rows:
        sizes[row.get("source")] += len(words(row["text"]))
    targets = targets_by_brute_force(sizes)
    assert "Python" not in get_physical_plan(result) and result.count() == len(
        corpus_rows
    )
    for source, rows in group_by_source(result.collect()).items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)


def test_samples_documents_in_pareto_rank_order(spark, as_if_large):
    hash_bits = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 12)
    grouped = group_by_source(
        allocate_copies(documents(spark, skewed_rows()))
        .withColumn("bits", hash_bits)
        .collect()
    )
    targets = targets_by_brute_force(
        {source: rows[0].source_size for source, rows in grouped.items()}
    )
    assert {row.copies for row in grouped["Small"]} == {3}
    for source, rows in grouped.items():
        base_copies, remaining_words = divmod(targets[source], rows[0].source_size)
        weight_by_size = {row.size: round(100 * math.log1p(row.size)) for row in rows}
        rate = remaining_words / sum(
            row.size * weight_by_size[row.size] for row in rows
        )

        def inverse_rank(row) -> float:
            draw = (row.bits + 0.5) / 2**52
            probability = min(rate * weight_by_size[row.size], 1 - 1e-9)
            return probability / (1 - probability) / (draw / (1 - draw))

        for row in sorted(rows, key=inverse_rank, reverse=True):
            assert row.copies == base_copies + (row.size / 2 < remaining_words)
            remaining_words -= row.size


def test_row_copies_match_allocation_regardless_of_partitioning(spark):
    duplicate_rows = [
        {"doc_id": doc_id, "text": "same row", "source": "big"}
        for doc_id in (None, None, -1, -1)
    ]
    edge_case_rows = [
        {"doc_id": -2, "source": "blank"},
        {"doc_id": -3, "text": "w " * 200_000, "source": "é"},
    ]
    docs = with_conflicting_columns(
        documents(spark, skewed_rows() + duplicate_rows + edge_case_rows),
        "size",
        "row",
        "copies",
        "draw",
        "target",
    )
    config = MixConfig({"big": 1, "é": 1, None: 4}, total_share=0.9, seed=7)
    allocated_df = allocate_copies(docs, config)
    mixed_df = mix_sources(docs.repartition(3), config)
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df.groupBy("doc_id").count(),
        allocated_df.filter("copies > 0").groupBy("doc_id").sum("copies"),
    )
    assert (
        allocated_df.filter("source IN ('Small', 'blank') AND copies > 0").count() == 0
    )
    assert allocated_df.filter("doc_id IS NULL OR doc_id = -1").distinct().count() == 2


def test_handles_empty_input_and_null_text(spark):
    assert allocate_copies(documents(spark, [])).collect() == []
    assert allocate_copies(documents(spark, [None])).collect() == [
        (0, 0, 0, 0.0, 0, 0, None)
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
