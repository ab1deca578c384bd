"""Synthetic documents and assertion helpers for the document operator tests."""

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\x0bwords ",
    "no break em\x1cfile\x85next \x00 nul",
    "ÉCOLE École \U0001f600 \U00013000 日本語のテキスト ▁marked▁",
    "1234 5678 ... !!!",
]

COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for"],
    "de": ["der", "die", "und", "zu", "den", "mit", "von", "ist"],
}
_SYLLABLES = {
    "en": ["th", "ing", "wh", "ea", "ly", "ow", "ed", "sh", "ight", "ou"],
    "de": ["sch", "ung", "keit", "ü", "ä", "ge", "pf", "ein", "lich", "tz"],
}


def words(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences in which about a third of the words are stop words."""
    rng, tokens = random.Random(seed), []
    for index in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else synthetic_word
        tokens.append(
            word.capitalize() if index % 12 == 0 else word + "." * (index % 12 == 11)
        )
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame from row dicts or from texts, which get zero-based IDs."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": index, "text": row}
        for index, row in enumerate(rows)
    ]
    return create_dataframe(
        spark,
        [{"n_chars": len(row.get("text") or "")} | row for row in rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(documents_df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus one whose name requires quoting."""
    return documents_df.withColumns({name: lit("mine") for name in (*names, "a.b c")})


def collect_by_doc_id(result_df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in result_df.collect()}


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query result on the columns the query selects."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result_df.select(*expected.column_names), expected)
