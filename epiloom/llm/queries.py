"""The document operators as named queries over ``documents.parquet`` in a data folder.

Each applies one operator to the whole table and reports one row per document. Long outputs are
given as SHA-256 digests, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from epiloom.llm.frames import extract_words
from epiloom.llm.language_id import fit_language_models, identify_languages
from epiloom.llm.lm_scoring import fit_suffix_tree, score_documents
from epiloom.llm.mixing import allocate_copies
from epiloom.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from epiloom.llm.piece_codec import encode_documents
from epiloom.llm.quality import assess_quality, fit_language_profiles
from epiloom.llm.substring_dedup import remove_repeated_passages


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams found in an earlier document; return word counts and a digest of the remaining words."""
    kept_words = array_join(extract_words(coalesce("kept_text", lit(""))), " ")
    deduplicated_docs = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=13
    )
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation, with sources weighted 5, 2 and 1 in turn and repeated at most three times."""
    return allocate_copies(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a suffix tree model trained on 90% of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = _fold_id(10) == 0
    model = fit_suffix_tree(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances and ``kept`` flag, using language profiles fitted on the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return assess_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language using models trained on two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = _fold_id(3) == 1
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_models(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(read_documents(spark, data_dir), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
