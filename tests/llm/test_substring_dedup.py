"""Tests for substring deduplication with suffix automata."""

import random

import pytest

from epiloom.llm import queries, queries_sql
from epiloom.llm.substring_dedup import remove_repeated_passages
from epiloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def deduplicate_by_brute_force(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for tokens in map(words, texts):
        windows = [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(tokens) if pos not in duplicate_positions]
        )
        seen.update(windows)
    return deduplicated


def test_matching_statistics_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        passages = [
            (rng.randrange(5), "".join(rng.choices("ab", k=rng.randrange(12))))
            for _ in range(4)
        ]
        query, query_doc_id = "".join(
            rng.choices("abc", [5, 5, 1], k=20)
        ), rng.randrange(6)
        prior_text = " ".join(
            passage for doc_id, passage in passages if doc_id < query_doc_id
        )
        expected = [
            max(n for n in range(end + 1) if query[end - n : end] in prior_text)
            for end in range(1, 21)
        ]
        assert (
            list(SuffixAutomaton(passages).matching_statistics(query, query_doc_id))
            == expected
        )


@pytest.mark.parametrize("broadcast_words", [0, 10**9])
def test_broadcast_and_shuffled_shards_match_brute_force(
    spark, as_if_large, broadcast_words
):
    rng = random.Random(2)
    shared_passage = generate_prose(1, 40)
    long_text = generate_prose(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{generate_prose(3, 77)} {long_text[5000:90_000]}",
        "x " * 400,
        "x " * 300,
    ]
    texts += [
        f"{generate_prose(seed, rng.randrange(300))}\n{shared_passage} {generate_prose(-seed, 5)}"
        for seed in range(10, 200)
    ]
    texts += [" ".join(rng.choices("abc", k=150)) for _ in range(20)]
    docs = documents(
        spark, [{"doc_id": i - 50, "text": text} for i, text in enumerate(texts)][::-1]
    )
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(
            docs, 7, shard_words=2000, broadcast_words=broadcast_words
        )
    )
    for i, expected_words in enumerate(deduplicate_by_brute_force(texts, 7)):
        row = rows_by_id[i - 50]
        assert words(row.kept_text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words(row.text)),
            len(words(row.text)) - len(expected_words),
        )


def test_removed_spans_with_whitespace_duplicate_rows_and_null_ids(spark):
    duplicate_rows = [
        {"doc_id": 1, "text": "a b c d"},
        {"doc_id": 2, "text": " x\na  b c\ty\n"},
    ] * 2
    rows = [
        *duplicate_rows,
        {"doc_id": None, "text": "a b c d"},
        {"doc_id": 3, "text": None},
        {"doc_id": 4, "text": "A b c"},
    ]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "n_words",
        "removed_spans",
        "kept_text",
        "shard",
        "requests",
    )
    result = remove_repeated_passages(docs, 3).orderBy("doc_id")
    assert result.select("doc_id", "removed_spans", "kept_text", "shard").collect() == [
        (None, [], "a b c d", "mine"),
        *[(1, [], "a b c d", "mine")] * 2,
        *[(2, [[1, 4]], " x\ny\n", "mine")] * 2,
        (3, [], None, "mine"),
        (4, [], "A b c", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus_dir),
        corpus_dir,
        queries_sql.REPEATED_PASSAGES,
    )
