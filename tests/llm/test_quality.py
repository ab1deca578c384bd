"""Tests for quality filtering based on distribution divergence. The low-quality documents are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from epiloom.llm import queries, queries_sql
from epiloom.llm.quality import (
    assess_quality,
    filter_quality,
    jensen_shannon_distance,
    fit_language_profiles,
)
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import create_dataframe, get_physical_plan


def distance(p_dist: list[float], q_dist: list[float]) -> float:
    def entropy(probs: list[float]) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    return math.sqrt(
        entropy([(p + q) / 2 for p, q in zip(p_dist, q_dist)])
        - (entropy(p_dist) + entropy(q_dist)) / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        {"text": generate_prose(seed, 400, lang), "lang": lang}
        for seed in range(30)
        for lang in COMMON_WORDS
    ]
    rows += [
        {"text": "### $$$ " * 2000, "lang": "en"},
        {"text": "too few words", "lang": "xx"},
        {"lang": "en"},
    ]
    return fit_language_profiles(
        with_conflicting_columns(documents(spark, rows), "word", "count", "shares"),
        common_words=8,
    )


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.2, 0.8, 0.0], [0.6, 0.3, 0.1]),
    ]
    pairs_df = create_dataframe(spark, pairs, "p array<double>, q array<double>")
    result = pairs_df.select(jensen_shannon_distance(pairs_df.p, pairs_df.q))
    assert [row[0] for row in result.collect()] == pytest.approx(
        [distance(*pair) for pair in pairs]
    )


def test_profiles_contain_common_words_and_ignore_low_quality_text(references):
    assert {profile.lang: profile.words for profile in references} == {
        lang: sorted(common_words) for lang, common_words in COMMON_WORDS.items()
    }
    assert all(
        sum(profile.shares) == pytest.approx(1) and profile.classes[5] == 0
        for profile in references
    )


def test_keeps_prose_regardless_of_language_label_and_rejects_low_quality_text(
    spark, references
):
    text = generate_prose(100, 300)
    clean_samples = [
        (text, "en"),
        (text, "de"),
        (text, None),
        (generate_prose(1, 50, "de"), "de"),
        (generate_prose(2, 100_000), "en"),
    ]
    keywords = " ".join(word for word in words(text) if word not in COMMON_WORDS["en"])
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        keywords,
        generate_prose(3, 49),
        f"{generate_prose(4, 30)} " * 4,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        {"doc_id": n, "text": t, "lang": lang}
        for n, (t, lang) in enumerate(
            clean_samples + [(t, "en") for t in low_quality_texts]
        )
    ]
    rows_by_id = collect_by_doc_id(assess_quality(documents(spark, rows), references))
    assert [rows_by_id[doc_id].kept for doc_id in range(len(rows))] == [True] * len(
        clean_samples
    ) + [False] * len(low_quality_texts)
    assert [rows_by_id[doc_id].reference_lang for doc_id in range(4)] == [
        "en",
        "en",
        "en",
        "de",
    ]
    frequencies = [Counter(words(text))[word] / 300 for word in references[1].words]
    assert rows_by_id[0].word_distance == pytest.approx(
        distance([*frequencies, 1 - sum(frequencies)], references[1].shares)
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, references):
    docs = with_conflicting_columns(
        documents(spark, [*[{"text": generate_prose(1, 200)}] * 2, *EDGE_CASE_TEXTS]),
        "kept",
        "row",
        "n_words",
    )
    assert (
        filter_quality(docs, references).collect()
        == docs.filter("doc_id IS NULL").collect()
    )


def test_empty_corpus_yields_no_profiles_and_only_base_rules_apply(spark):
    assert fit_language_profiles(documents(spark, [])) == []
    assert assess_quality(documents(spark, []), []).collect() == []
    assert list(
        collect_by_doc_id(
            filter_quality(
                documents(spark, [generate_prose(1, 99).upper(), "short"]), []
            )
        )
    ) == [0]


def test_query_matches_sql_and_quality_labels(spark, corpus_dir, sample_dir):
    result = queries.quality_verdicts(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, queries_sql.QUALITY_COUNTS)
    assert "Python" not in get_physical_plan(result)
    labelled_df = result.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
