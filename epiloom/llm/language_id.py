"""Language identification using unigram models over a fixed public vocabulary of subword pieces.

Each language has its own probability for every piece. A text's probability is marginalized over all
segmentations, so no language is scored on a segmentation chosen for another. Training runs
expectation-maximization over the distinct words of all labelled documents; prediction needs no shuffle.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from epiloom.llm.batches import (
    CHUNK_BYTES,
    EncodedWords,
    map_chunks,
    map_texts,
    counts_to_parent_indices,
    slice_by_size,
    encode_words,
)
from epiloom.llm.frames import repartition_if_small, stored, with_struct_fields
from epiloom.llm.lattice import PieceTrie
from epiloom.llm.vocabulary import load_model, get_text_pieces

UNDETERMINED = "und"

# Size budget per lattice (letters times languages), small enough to fit in the CPU cache.
_LATTICE_CELLS = 2**17


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models. ``log_probabilities`` has one row per piece in ``trie`` and one column per language."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return log probabilities with shape (languages, words). Words without letters score 0."""
        scores = np.zeros((len(self.languages), len(words)))
        for rows in slice_by_size(
            pc.binary_length(words).to_numpy(), _LATTICE_CELLS // len(self.languages)
        ):
            if lattice := self.trie.lattice(words[rows]):
                span_scores = lattice.span_scores(
                    [
                        self.log_probabilities.take(edges.pieces, 0)
                        for edges in lattice.edges
                    ]
                )
                for language_id, column in enumerate(span_scores.T):
                    scores[language_id, rows] = np.bincount(
                        lattice.span_words, column, rows.stop - rows.start
                    )
        return scores


def fit_language_models(
    docs: DataFrame,
    model_path: str | None = None,
    iterations: int = 3,
    smoothing: float = 0.001,
    max_languages: int = 500,
) -> LanguageModels:
    """Fit the models on ``text`` and ``lang``, using all labelled documents that contain a letter.

    Only the pieces of the SentencePiece model at ``model_path`` are used, not its scores.
    ``smoothing`` is the probability mass spread uniformly over all pieces. The model takes about
    150 KB per language. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    labelled = repartition_if_small(docs.select("lang", "text")).filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    partial_counts = map_chunks(
        labelled, _count_words, "lang string, word string, count bigint"
    )
    word_counts = stored(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang
        for row in word_counts.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    trie = PieceTrie(get_text_pieces(load_model(model_path)))
    uniform_prob = 1 / len(trie.pieces)
    models = LanguageModels(
        trie,
        languages,
        np.full((len(trie.pieces), len(languages)), np.log(uniform_prob)),
    )
    for _ in range(iterations if languages else 0):
        counts = _compute_expected_counts(repartition_if_small(word_counts), models)
        piece_probs = counts / np.maximum(counts.sum(axis=0), 1)
        models = replace(
            models,
            log_probabilities=np.log(
                (1 - smoothing) * piece_probs + smoothing * uniform_prob
            ),
        )
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, predicted from the text alone, and ``score``, its posterior under a uniform prior.

    Each row is scored independently on its full text. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. Ties are broken by ascending language
    name. Existing ``lang_pred`` and ``score`` columns are overwritten; all others are preserved.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    chunk_bytes = CHUNK_BYTES * 16 // max(len(models.languages), 16)
    result_schema = "lang_pred string, score double"
    prediction = map_texts(
        docs.sparkSession,
        lambda texts: _predict(texts, broadcast_models.value),
        result_schema,
        chunk_bytes,
    )
    return with_struct_fields(repartition_if_small(docs), prediction)


def _normalize_words(texts: pa.Array) -> EncodedWords:
    """Encode words, merging those that differ only in ASCII case or surrounding punctuation (same lattice)."""
    words = encode_words(texts)
    normalized = pc.ascii_trim(
        pc.ascii_lower(words.distinct), string.punctuation
    ).dictionary_encode()
    return EncodedWords(
        normalized.indices.to_numpy()[words.codes], normalized.dictionary, words.counts
    )


def _count_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = _normalize_words(chunk["text"])
    labels = chunk["lang"].dictionary_encode()
    label_codes = np.repeat(labels.indices.to_numpy().astype(np.int64), words.counts)
    packed_keys, counts = np.unique(label_codes << 32 | words.codes, return_counts=True)
    columns = [
        labels.dictionary.take(packed_keys >> 32),
        words.distinct.take(packed_keys & (2**32 - 1)),
        counts,
    ]
    return pa.record_batch(columns, ["lang", "word", "count"])


def _compute_expected_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Compute the expected count of each piece per language over all word segmentations (the E-step)."""
    broadcast_models = word_counts.sparkSession.sparkContext.broadcast(models)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(broadcast_models.value.log_probabilities.size)
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["word"]).to_numpy(), _LATTICE_CELLS
            ):
                _add_expected_counts(counts, batch[rows], broadcast_models.value)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    totals = (
        word_counts.mapInArrow(count_partition, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    broadcast_models.destroy()
    log_probs = models.log_probabilities
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), log_probs.size
    ).reshape(log_probs.shape)


def _add_expected_counts(
    counts: np.ndarray, batch: pa.RecordBatch, models: LanguageModels
) -> None:
    if not (lattice := models.trie.lattice(batch["word"])):
        return
    node_to_word = np.repeat(lattice.span_words, lattice.span_nodes)
    language_ids = pc.index_in(batch["lang"], pa.array(models.languages)).to_numpy()[
        node_to_word
    ]
    occurrences = batch["count"].to_numpy()[node_to_word]
    cells = [
        edges.pieces * len(models.languages) + language_ids[edges.starts]
        for edges in lattice.edges
    ]
    posteriors = lattice.posteriors(
        [models.log_probabilities.take(cell)[:, None] for cell in cells]
    )
    for edges, cell, posterior in zip(lattice.edges, cells, posteriors):
        np.add.at(counts, cell, posterior[:, 0] * occurrences[edges.starts])


def _predict(texts: pa.Array, models: LanguageModels) -> pa.Array:
    predicted_ids = np.full(len(texts), len(models.languages))
    scores = np.zeros(len(texts))
    if models.languages:
        words = _normalize_words(texts)
        text_indices = counts_to_parent_indices(words.counts)
        word_scores = models.word_scores(words.distinct)
        log_likelihoods = np.array(
            [
                np.bincount(text_indices, row[words.codes], len(texts))
                for row in word_scores
            ]
        )
        has_letter = log_likelihoods[0] < 0
        predicted_ids[has_letter] = log_likelihoods.argmax(axis=0)[has_letter]
        scores[has_letter] = (
            1
            / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(axis=0)[
                has_letter
            ]
        )
    labels = pa.array([*models.languages, UNDETERMINED]).take(predicted_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )
