"""Tests that SentencePiece encoding and decoding match the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.llm import queries
from epiloom.llm.piece_codec import PieceCodec, decode_documents, encode_documents
from epiloom.llm.vocabulary import load_model, get_text_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, create_dataframe


@pytest.fixture(scope="module")
def library():
    return load_model()


@pytest.fixture(scope="module")
def codec(library):
    return PieceCodec(library)


def assert_matches_library(codec: PieceCodec, library, texts: list[str]) -> None:
    encoded = codec.encode(pa.array(texts, pa.string()), add_end=False)
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        library.decode(library.encode(text)) for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁\n\rtheing=-é日<s>"), min_size=1))
def test_encoding_arbitrary_text_matches_library(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_character_runs_long_words_and_joined_pieces_match_library(codec, library):
    rng = random.Random(1)
    pieces = list(get_text_pieces(library))
    runs = [
        f"x{char * length}y"
        for char in " a=-"
        for length in (*range(1, 40), 255, 256, 257, 50_000)
    ]
    joined = ["".join(rng.choices(pieces, k=400)) for _ in range(50)]
    assert_matches_library(
        codec,
        library,
        [*runs, *joined, *(text.replace(" ", "") for text in joined), "the" * 9000],
    )


def test_decoding_random_ids_matches_library(codec, library):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        259,
        272,
        28705,
        28706,
        *(3 + byte for byte in b" A\xc3\xa9\xe2\x96\x81\xed\xa0\xf0\x9f\xff"),
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(5000)
    ]
    assert codec.decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(id_sequences)


def test_dataframe_round_trip(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *[{"doc_id": None, "text": "twice"}] * 2]
    )
    rows = decode_documents(
        encode_documents(with_conflicting_columns(docs, "token_ids", "decoded"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        row.decoded == (row.text or "").replace("▁", " ") and row.token_ids[-1] == 2
        for row in rows
    )
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []
    invalid_df = create_dataframe(
        spark, [(None,), ([None, 99_999, -1],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_documents(invalid_df).collect()] == [
        "",
        " ⁇ " * 3,
    ]


def test_query_matches_library(spark, library, corpus_rows, corpus_dir):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"] or "", add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )
        return row["doc_id"], len(ids), *digests

    assert_same_rows(
        queries.token_round_trip(spark, corpus_dir),
        map(build_expected_row, corpus_rows),
    )
