"""Shared fixtures for document tables."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_prose
from tests.support import arrow_table


@pytest.fixture(scope="session")
def corpus_rows(sample_dir) -> list[dict]:
    """Return the sample documents, followed by unlabeled edge-case and very long documents."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        "a b a b a\nsame line\n\nsame line\n \nsame line\r",
    ]
    return rows + [
        {"doc_id": 10**12 + index, "text": text}
        for index, text in enumerate(extra_texts)
    ]


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus_rows, tmp_path_factory) -> str:
    """Write ``corpus_rows`` to a temporary data directory and return its path."""
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        arrow_table(corpus_rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)
