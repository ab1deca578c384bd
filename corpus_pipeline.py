"""Convert raw documents to training token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results
are materialized as Parquet in shared storage, so losing an executor recomputes at most part of one
stage. Every stage except the last preserves its input columns, regardless of their names.

The first stage drops null, blank and very short texts, and the second drops duplicates. A null
language or source forms its own group, and rows with a null id are never treated as duplicates.
Long texts are not truncated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from epiloom.llm.frames import stored
from epiloom.llm.mixing import mix_sources
from epiloom.llm.near_dedup import drop_near_duplicates
from epiloom.llm.piece_codec import encode_documents
from epiloom.llm.quality import filter_quality, fit_language_profiles
from epiloom.llm.queries import read_documents
from epiloom.llm.secret_scan import redact_secrets


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or match none of the corpus language profiles."""
    return filter_quality(docs, fit_language_profiles(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys and credentials without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 5, 2 and 1, assigned in turn, upsampling at most three times."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, terminated by the end-of-sequence id."""
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encode_documents(docs).select(
        "doc_id", "lang", "source", n_tokens, "token_ids"
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("minhash_near_dedup", keep_one_per_group),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in a data folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
