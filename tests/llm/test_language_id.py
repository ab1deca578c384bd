"""Tests for language identification with unigram models marginalised over segmentations."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from epiloom.llm import queries
from epiloom.llm.language_id import (
    LanguageModels,
    fit_language_models,
    identify_languages,
)
from epiloom.llm.lattice import PieceTrie
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TRIE = PieceTrie(["a", "b", "c", "ab", "ba", "aa", " a", " abab", "bab", "Ab", "a1"])
WEIGHTS = np.log(np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)), 2).T)


def segmentations(text: str) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


def test_forward_algorithm_sums_over_all_segmentations():
    normalised_by_word = {
        "ababab": " ababab",
        "AaBc": " aabc",
        "ab,ba.": " ab ba",
        "azb": " a?b",
        "12": "",
        "c": " c",
    }
    scores = LanguageModels(TRIE, ["x", "y"], WEIGHTS).word_scores(
        pa.array(list(normalised_by_word))
    )
    likelihoods = [
        sum(np.exp(WEIGHTS[path].sum(axis=0)) for path in segmentations(text))
        for text in normalised_by_word.values()
    ]
    assert scores.T == pytest.approx(np.log(likelihoods))


def test_posteriors_match_expected_piece_counts():
    lattice = TRIE.lattice(pa.array(["ababcaab"]))
    actual = np.zeros(len(TRIE.pieces))
    expected = np.zeros(len(TRIE.pieces))
    for edges, posterior in zip(
        lattice.edges,
        lattice.posteriors([WEIGHTS[e.pieces, :1] for e in lattice.edges]),
    ):
        np.add.at(actual, edges.pieces, posterior[:, 0])
    paths = [
        (path, math.exp(WEIGHTS[path, 0].sum())) for path in segmentations(" ababcaab")
    ]
    for path, probability in paths:
        np.add.at(
            expected, path, probability / sum(probability for _, probability in paths)
        )
    assert actual == pytest.approx(expected)


def test_long_word_does_not_underflow():
    assert np.isfinite(
        LanguageModels(TRIE, ["x", "y"], WEIGHTS).word_scores(pa.array(["a" * 20_000]))
    ).all()


def test_handles_edge_case_rows_and_tied_scores(spark):
    train_rows = [
        {"text": generate_prose(seed, 200, lang), "lang": lang}
        for seed in range(10)
        for lang in ("en", "de")
    ]
    train_rows += [
        {"text": generate_prose(1, 99), "lang": None},
        {"text": None, "lang": "fr"},
        {"text": "123", "lang": "es"},
    ]
    models = fit_language_models(
        with_conflicting_columns(documents(spark, train_rows), "word", "count")
    )
    assert models.languages == ["de", "en"]
    assert np.exp(models.log_probabilities).sum(axis=0) == pytest.approx(1)
    texts = [
        None,
        "",
        "12 ... \U0001f600",
        generate_prose(50, 6, "de"),
        generate_prose(51, 9).upper(),
        generate_prose(52, 100_000),
        "日本語",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    rows_by_id = collect_by_doc_id(identify_languages(docs.union(docs), models))
    assert [
        (rows_by_id[doc_id].lang_pred, rows_by_id[doc_id].score) for doc_id in range(3)
    ] == [("und", 0.0)] * 3
    assert [rows_by_id[doc_id].lang_pred for doc_id in range(3, 6)] == [
        "de",
        "en",
        "en",
    ]
    assert rows_by_id[6].lang_pred in models.languages and all(
        0.5 <= rows_by_id[doc_id].score <= 1 for doc_id in range(3, 7)
    )
    tied_models = LanguageModels(TRIE, ["x", "y"], WEIGHTS[:, [0, 0]])
    assert identify_languages(documents(spark, ["ab"]), tied_models).select(
        "lang_pred", "score"
    ).collect() == [("x", 0.5)]


def test_predicts_undetermined_without_training_labels(spark):
    models = fit_language_models(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["the"]), models).first().lang_pred == "und"
    )
    assert identify_languages(documents(spark, []), models).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, corpus_rows, corpus_dir):
    predictions = collect_by_doc_id(queries.predicted_languages(spark, corpus_dir))
    held_out = [
        row
        for row in corpus_rows
        if row.get("lang") and predictions[row["doc_id"]].held_out
    ]
    assert len(predictions) == len(corpus_rows) and 250 < len(held_out) < 420
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) > 0.95 * len(held_out)
