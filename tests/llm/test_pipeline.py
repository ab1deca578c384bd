"""End-to-end tests for the corpus pipeline. The secret and the low-quality documents are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from epiloom.llm.frames import stored
from epiloom.llm.vocabulary import load_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import arrow_table


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        {
            "doc_id": n,
            "text": generate_prose(n, 200),
            "lang": "en",
            "source": "abc"[n % 3],
        }
        for n in range(60)
    ]
    clean_rows += [
        {"doc_id": 60, "text": generate_prose(60, 20_000)},
        {"doc_id": None, "text": generate_prose(61, 200), "source": "a"},
    ]
    row_with_secret = {
        "doc_id": 70,
        "text": f"{generate_prose(70, 200)} password=Zq8xT4mPw2",
        "lang": "en",
        "source": "a",
    }
    duplicate_rows = [
        clean_rows[0],
        clean_rows[1] | {"doc_id": 80},
        clean_rows[2] | {"doc_id": 81, "text": f"{clean_rows[2]['text']} and more"},
    ]
    noisy_text = generate_prose(90, 200).replace(" ", "%%% ")
    low_quality_rows = [
        {"doc_id": 90 + n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, noisy_text])
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*clean_rows, row_with_secret, *duplicate_rows, *low_quality_rows]
        ),
        "kept",
        "size",
        "row",
        "token_ids",
    )
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert filtered == Counter(
        row["doc_id"] for row in [*clean_rows, row_with_secret, *duplicate_rows]
    )
    assert (
        deduplicated
        == redacted
        == Counter(row["doc_id"] for row in [*clean_rows, row_with_secret])
    )
    assert mixed == encoded and mixed[70] == 3 and set(mixed) < set(redacted)
    expected_texts = {row["doc_id"]: row["text"] for row in clean_rows} | {
        70: f"{generate_prose(70, 200)} password=[REDACTED]"
    }
    tokenizer = load_model()
    assert all(
        tokenizer.decode(row.token_ids) == expected_texts[row.doc_id]
        for row in stage_outputs[-1]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    assert len(result) == 0 and result.schema.field("n_tokens").type == pa.int64()
