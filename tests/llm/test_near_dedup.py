"""Tests for near-duplicate detection with bottom-k sketches."""

import random
from itertools import combinations, pairwise

import pytest

from epiloom.llm import queries
from epiloom.llm.components import connected_components
from epiloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_dataframe


def groups_by_brute_force(
    texts: dict[int, str | None], shingle_size: int, min_percent: int
) -> list[tuple]:
    tokens_by_id = {
        doc_id: words(lowercase_ascii(text)) for doc_id, text in texts.items()
    }
    shingles_by_id = {
        doc_id: {
            hash(tuple(tokens[start : start + shingle_size]))
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for doc_id, tokens in tokens_by_id.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles_by_id.items(), 2):
        passes_length_filter = 100 * min(len(a), len(b)) >= min_percent * max(
            len(a), len(b)
        )
        if a and passes_length_filter and 100 * len(a & b) >= min_percent * len(a | b):
            merged_group = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged_group, merged_group)
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = words(text)
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def test_query_matches_brute_force(spark, corpus_rows, corpus_dir):
    expected = groups_by_brute_force(
        {row["doc_id"]: row["text"] for row in corpus_rows}, 3, 85
    )
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_large_clusters_chains_and_boilerplate_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    boilerplate = generate_prose(1, 100)
    cluster = [
        apply_random_edits(generate_prose(2, 150), rng.randint(1, 6), rng)
        for _ in range(300)
    ]
    templated = [
        f"{boilerplate} {generate_prose(seed, rng.randint(4, 40))}"
        for seed in range(10, 110)
    ]
    chain = [generate_prose(3, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    unique_words = [f"w{i}" for i in range(22)]
    at_threshold = [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
    ]
    texts = [
        *cluster,
        *templated,
        *(f"{text} more" for text in templated[:20]),
        *chain,
        *at_threshold,
        *cluster[:1] * 50,
    ]
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(3, 85)
    )
    assert_same_rows(result, groups_by_brute_force(dict(enumerate(texts)), 3, 85))


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = generate_prose(1, 60_000)
    texts = [(-5, long_text), (-5, long_text), (2, f"{long_text} more")]
    texts += [(3, None), (4, ""), (None, long_text), (None, "")]
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    )
    docs = with_conflicting_columns(docs, "kept", "row", "size", "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (-5, 3, 4, None, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges_df = create_dataframe(
        spark,
        [*pairwise(path), *((200, leaf) for leaf in range(100, 150)), (7, 7)],
        "a bigint, b bigint",
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 150), 200)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_rejects_sketch_too_small_for_false_negative_rate():
    assert SimilarityConfig(min_percent=100).min_overlap == 64
    with pytest.raises(ValueError):
        SimilarityConfig(sketch_size=4)
