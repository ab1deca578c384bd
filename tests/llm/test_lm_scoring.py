"""Tests for language model scoring with a probabilistic suffix tree."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from epiloom.llm import lm_scoring, queries, queries_sql
from epiloom.llm.batches import map_chunks
from epiloom.llm.lm_scoring import fit_suffix_tree, score_documents
from epiloom.llm.sequences import TokenBatch, SequenceTrie, count_frequent_sequences
from epiloom.sources import storage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    with_conflicting_columns,
    words,
)
from tests.support import list_data_files


class ReferenceTree:
    """Reference implementation of the suffix tree model using dictionaries and recursion."""

    def __init__(self, texts: list[str], min_count: int = 5, prior: float = 20.0):
        self.followers = defaultdict(Counter)
        self.min_count = min_count
        self.prior = prior
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        self.probability = cache(self.probability)

    @staticmethod
    def events(text: str | None) -> list[tuple]:
        tokens = ["", *words(lowercase_ascii(text)), ""]
        return [
            (tuple(tokens[max(pos - 3, 0) : pos]), tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def probability(self, context: tuple, token: str) -> float:
        counts = self.followers[context]
        unigram_counts = self.followers[()]
        if not context:
            return (unigram_counts[token] + 0.1) / (
                unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
            )
        parent_probs = {
            word: self.probability(context[1:], word)
            for word in counts
            if counts[word] >= self.min_count
        }
        cells = [(counts[word], prob) for word, prob in parent_probs.items()]
        cells.append(
            (
                counts.total() - sum(counts[word] for word in parent_probs),
                1 - sum(parent_probs.values()),
            )
        )
        divergence = sum(
            count * math.log(count / counts.total() / prob)
            for count, prob in cells
            if count
        )
        if not parent_probs or divergence <= len(parent_probs) * math.log(
            unigram_counts.total()
        ):
            return self.probability(context[1:], token)
        smoothed_probs = {
            word: (counts[word] + self.prior * p) / (counts.total() + self.prior)
            for word, p in parent_probs.items()
        }
        backoff = (1 - sum(smoothed_probs.values())) / (1 - sum(parent_probs.values()))
        return smoothed_probs.get(token, backoff * self.probability(context[1:], token))


def generate_phrase_text(seed: int) -> str:
    rng = random.Random(seed)
    phrases = [
        "New York city",
        "old york road",
        "a b c d",
        "x b c e",
        "the",
        "of",
        "and",
    ]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.randrange(400)}"])
        for _ in range(rng.randrange(60))
    )


def test_scores_match_reference_tree_and_probabilities_sum_to_one(spark, as_if_large):
    train_texts = [generate_phrase_text(seed) for seed in range(200)]
    texts = [
        *(generate_phrase_text(seed) for seed in range(190, 220)),
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c e",
        "a b c d " * 30_000,
    ]
    model = fit_suffix_tree(
        with_conflicting_columns(documents(spark, train_texts), "word", "count")
    )
    rows_by_id = collect_by_doc_id(
        score_documents(
            with_conflicting_columns(documents(spark, texts), "score", "row"), model
        )
    )
    reference = ReferenceTree(train_texts)
    expected = [
        sum(
            math.log10(reference.probability(*event))
            for event in reference.events(text)
        )
        for text in texts
    ]
    assert [rows_by_id[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        expected
    )
    for context in [("york",), ("new", "york"), ("a", "b", "c"), ("",), ("the", "of")]:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.followers[()], "unseen"]
        ) == pytest.approx(1)
    likely_row = rows_by_id[len(texts) - 3]
    unlikely_row = rows_by_id[len(texts) - 2]
    assert likely_row.score > unlikely_row.score + 1 and likely_row.mean_context > 1


def test_rare_phrase_contexts_are_retained_in_large_corpus(spark):
    phrase = "quiet harbour lights"
    model = fit_suffix_tree(documents(spark, [*["x " * 100_000] * 60, *[phrase] * 5]))
    row = score_documents(documents(spark, [phrase]), model).first()
    assert model.train_tokens > 6_000_000
    assert row.mean_context == 1
    assert row.score == pytest.approx(
        math.log10(5 / (65 + 20) * (5 / (5 + 20)) ** 3), abs=1e-4
    )


def test_scores_are_independent_of_broadcast_limits(spark, as_if_large):
    train_docs = documents(spark, [generate_phrase_text(seed) for seed in range(200)])
    docs = documents(
        spark,
        [*(generate_phrase_text(seed) for seed in range(190, 220)), *EDGE_CASE_TEXTS],
    )
    expected = collect_by_doc_id(score_documents(docs, fit_suffix_tree(train_docs)))
    small_filter_model = fit_suffix_tree(train_docs, sieve_bytes=8)
    for broadcast_sequences, filter_bytes in [(0, 8), (30, 256)]:
        actual = collect_by_doc_id(
            score_documents(docs, small_filter_model, broadcast_sequences, filter_bytes)
        )
        assert {doc_id: tuple(row) for doc_id, row in actual.items()} == {
            doc_id: pytest.approx(tuple(row), rel=1e-9)
            for doc_id, row in expected.items()
        }


def test_chunk_emits_one_page_per_bucket_with_exact_counts():
    texts = [
        *(generate_phrase_text(seed) for seed in range(200)),
        *EDGE_CASE_TEXTS[1:] * 2,
    ]
    num_buckets = 7
    chunks = [TokenBatch(pa.array(part)) for part in (texts[::2], texts[1::2])]
    pages = pa.Table.from_batches(
        [
            chunk.pages(np.flatnonzero(chunk.left >= 2), 2, num_buckets)
            for chunk in chunks
        ]
    )
    assert len(pages) == len(chunks) * num_buckets
    actual = pa.concat_tables(
        count_frequent_sequences(pages.filter(pc.field("bucket") == bucket), 2)
        for bucket in range(num_buckets)
    )
    bigram_counts = Counter(
        f"{context[-1]} {token}"
        for text in texts
        for context, token in ReferenceTree.events(text)
    )
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        item for item in bigram_counts.items() if item[1] >= 2
    )


def test_pages_per_chunk_do_not_grow_with_corpus_size(spark):
    text = " ".join(f"w{i}" for i in range(5000))

    def count_emitted_pages(num_filler_docs: int) -> int:
        with mock.patch.object(
            lm_scoring, "map_chunks", wraps=map_chunks
        ) as map_chunks_spy:
            fit_suffix_tree(
                documents(spark, [*[text] * 5, *["x " * 100_000] * num_filler_docs]),
                max_context=1,
            )
        _, count_bigrams, *_ = map_chunks_spy.call_args.args
        return len(count_bigrams(pa.record_batch({"text": [text]})))

    assert count_emitted_pages(60) == count_emitted_pages(0)


def test_scoring_leaves_only_one_numeric_row_per_document_on_disk(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, [generate_phrase_text(seed) for seed in range(50)])
    model = fit_suffix_tree(docs, max_context=1)
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(tmp_path))
    assert score_documents(docs, model, broadcast_sequences=0).count() == 50
    remaining_tables = [pq.read_table(file) for file in list_data_files(tmp_path)]
    assert sum(map(len, remaining_tables)) == 50
    assert all(
        pa.types.is_primitive(dtype)
        for table in remaining_tables
        for dtype in table.schema.types
    )


def test_scores_are_independent_of_bucket_splitting(spark):
    docs = documents(
        spark, [*(generate_phrase_text(seed) for seed in range(200)), *EDGE_CASE_TEXTS]
    )
    expected = collect_by_doc_id(
        score_documents(docs, fit_suffix_tree(docs, max_context=1))
    )
    split_model = fit_suffix_tree(docs, max_context=1, group_sequences=1)
    actual = collect_by_doc_id(
        score_documents(docs, split_model, broadcast_sequences=0, group_sequences=1)
    )
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == {
        doc_id: pytest.approx(tuple(row), rel=1e-9) for doc_id, row in expected.items()
    }


def test_trie_matches_full_sequences_but_not_prefixes():
    rows = SequenceTrie(pa.array(["a b c", "b", " a", "c "]), 3).rows(
        TokenBatch(pa.array(["A b x a b c"]))
    )
    matches = [
        {pos: row for pos, row in enumerate(level) if row >= 0} for level in rows
    ]
    assert matches == [{2: 1, 5: 1}, {0: 2, 6: 3}, {4: 0}]


def test_independent_words_retain_no_context(spark):
    rng = random.Random(1)
    texts = " ".join(rng.choices([*"abcdefghij", "\n"], k=30_000)).split("\n")
    tree = fit_suffix_tree(documents(spark, texts), max_context=2).tree
    assert len(tree.levels) == 3 and all(
        level.retained.isEmpty() for level in tree.levels
    )


def test_handles_empty_input_and_duplicate_rows(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    duplicate_docs = documents(spark, [{"doc_id": None, "text": "a b"}] * 2)
    assert (
        score_documents(duplicate_docs, model).collect()
        == [(None, 3, 0, 0.0, 0.0, 0.0)] * 2
    )


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir
):
    result = queries.language_model_scores(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, queries_sql.UNIGRAM_SCORES)
    assert (
        result.filter("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
    )
