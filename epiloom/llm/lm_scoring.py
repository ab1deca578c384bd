"""Train a probabilistic suffix tree on a corpus and score documents with it.

Texts are tokenized into ASCII-lowercased words followed by one end token. All counts cover the full
training set. Each pass grows the contexts by one token, using every sequence that occurs at least
``min_count`` times regardless of corpus size. The tree therefore grows with the corpus and is kept in
DataFrames. Broadcast data is bounded in size and only reduces shuffling; it does not affect results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from epiloom.llm.batches import map_chunks
from epiloom.llm.frames import repartition_if_small, stored, stored_briefly
from epiloom.llm.sequence_pages import (
    SEQUENCES_PER_GROUP,
    PAGE_SCHEMA,
    get_bucket_count,
    hashes_to_bins,
    iter_page_groups,
    shuffle_into_groups,
    serialize_pages,
    side_of,
    deserialize_pages,
)
from epiloom.llm.sequences import (
    Sieve,
    TokenBatch,
    SequenceTrie,
    count_frequent_sequences,
    hash_sequences,
)
from epiloom.llm.suffix_tree import PSEUDO_COUNT, WEIGHT_COLUMNS, SuffixTree
from epiloom.session import ship_library

BROADCAST_SEQUENCES = 500_000
SIEVE_BYTES = 32 * 2**20

# Sequences materialized as strings take many times the memory of their source text.
_CHUNK_BYTES = 2 * 2**20
# Bytes of weights to buffer before serializing; a single Arrow batch would leave the pages nearly empty.
_WEIGHT_CHUNK_BYTES = 8 * 2**20
# Documents are scored in shards, so only one shard's rare sequences are on disk at a time.
_SHARES = 3
_MODEL_SIDE, _TEXT_SIDE = 0, 1
_SUMS = ", ".join(["row bigint", *(f"{name} double" for name in WEIGHT_COLUMNS)])
# Each row holds either a document's partial sums or a page; the other type's columns are null.
_PARTLY_SCORED = f"doc_id bigint, n_tokens bigint, {_SUMS}, {PAGE_SCHEMA}"


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree with its materialized ``weights``, training token count and root denominator."""

    tree: SuffixTree
    weights: DataFrame
    train_tokens: int
    denominator: float


def fit_suffix_tree(
    docs: DataFrame,
    max_context: int = 3,
    *,
    min_count: int = 5,
    prior: float = 20.0,
    sieve_bytes: int = SIEVE_BYTES,
    group_sequences: int = SEQUENCES_PER_GROUP,
) -> SuffixTreeModel:
    """Fit a suffix tree with contexts of up to ``max_context`` tokens. A null text contributes only an end token.

    The divergence threshold is ln(N) for each probability in a context, where N is the token count.
    ``prior`` is the smoothing weight given to a context's suffix, measured in observations.
    ``group_sequences`` is the approximate maximum number of sequences a task aggregates at a time.
    """
    if prior <= 0:
        raise ValueError("prior must be above 0")
    texts = repartition_if_small(docs.select("text"))
    vocabulary = _vocabulary(texts, group_sequences)
    token_count, vocab_size = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    denominator = token_count + PSEUDO_COUNT * (vocab_size + 1)
    tree = SuffixTree.root(vocabulary, min_count, denominator)
    for length in range(2, max_context + 2):
        subsequence_filter = Sieve.of(tree.levels[-1].sequences, sieve_bytes)
        if not subsequence_filter.cells.any():
            break
        frequent = _find_frequent_sequences(
            texts, length, subsequence_filter, min_count, token_count, group_sequences
        )
        tree = tree.deepened(frequent, math.log(token_count), prior)
    return SuffixTreeModel(tree, stored(tree.weights()), token_count, denominator)


def score_documents(
    docs: DataFrame,
    model: SuffixTreeModel,
    broadcast_sequences: int = BROADCAST_SEQUENCES,
    sieve_bytes: int = SIEVE_BYTES,
    group_sequences: int = SEQUENCES_PER_GROUP,
) -> DataFrame:
    """Score each input row, returning doc_id, n_tokens, n_known, base_score, score and mean_context.

    ``score`` is the log10 probability of the full text, with each token predicted from its longest
    retained context. ``mean_context`` is the mean length of those contexts, ``base_score`` uses only
    the root, and ``n_known`` counts the tokens seen in training. Null texts are treated as empty, null
    or duplicate ``doc_id`` values are passed through, and other columns are ignored. A model trained
    on an empty corpus gives a score of 0.

    Texts are not shuffled: up to ``broadcast_sequences`` of the most frequent sequences are broadcast
    and scored map-side. The rest are joined with the model weights, of which a task holds at most about
    ``group_sequences``. ``docs`` is scanned several times and must be deterministic.
    """
    top_sequences = _collect_most_frequent(model.weights, broadcast_sequences)
    trie = SequenceTrie(
        top_sequences["sequence"].combine_chunks(), len(model.tree.levels)
    )
    weights = {
        name: top_sequences[name].to_numpy().astype(float) for name in WEIGHT_COLUMNS
    }
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (trie, weights, Sieve.of(model.weights, sieve_bytes))
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    num_buckets = get_bucket_count(docs)
    weight_count = model.weights.count()

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return _score_chunk_locally(chunk, *broadcast_lookups.value, num_buckets)

    def score_shard(shard: int, model_pages: DataFrame) -> DataFrame:
        shard_docs = repartition_if_small(
            texts.where(pmod(xxhash64("doc_id", "text"), lit(_SHARES)) == shard)
        )
        shard_docs = shard_docs.withColumn("row", monotonically_increasing_id())
        with stored_briefly(
            map_chunks(shard_docs, score_chunk, _PARTLY_SCORED, _CHUNK_BYTES)
        ) as local_results:
            pages = (
                local_results.where(isnull("row"))
                .select(model_pages.columns)
                .unionByName(model_pages)
            )
            rare_sums = shuffle_into_groups(
                pages, weight_count, group_sequences
            ).mapInArrow(_sum_rare_weights, _SUMS)
            partial_sums = local_results.where(isnotnull("row")).unionByName(
                rare_sums, allowMissingColumns=True
            )
            sum_exprs = [
                F.sum(name).alias(name) for name in ("n_tokens", *WEIGHT_COLUMNS)
            ]
            return stored(
                partial_sums.groupBy("row")
                .agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
                .drop("row")
            )

    with stored_briefly(_build_weight_pages(model.weights, num_buckets)) as model_pages:
        scored_shards = [score_shard(shard, model_pages) for shard in range(_SHARES)]
    base_score = col("base") + col("n_tokens") * math.log10(
        PSEUDO_COUNT / model.denominator
    )
    return reduce(lambda left, right: left.unionByName(right), scored_shards).select(
        "doc_id",
        "n_tokens",
        col("known").cast("bigint").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
        (col("deeper") / col("n_tokens")).alias("mean_context"),
    )


def _aggregate_sequence_counts(
    pages: DataFrame, min_count: int, max_sequences: int, group_sequences: int
) -> DataFrame:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in iter_page_groups(batches):
            yield from count_frequent_sequences(
                pa.Table.from_batches(group), min_count
            ).to_batches()

    return shuffle_into_groups(pages, max_sequences, group_sequences).mapInArrow(
        aggregate_partition, "sequence string, count bigint"
    )


def _vocabulary(texts: DataFrame, group_sequences: int) -> DataFrame:
    """Return a materialized DataFrame with the ``word`` and ``count`` of each distinct token."""
    num_buckets = get_bucket_count(texts)
    with stored_briefly(
        map_chunks(
            texts,
            lambda chunk: TokenBatch(chunk["text"]).token_pages(num_buckets),
            PAGE_SCHEMA,
        )
    ) as pages:
        (line_count,) = pages.agg(zeroifnull(F.sum("lines"))).first()
        return stored(
            _aggregate_sequence_counts(
                pages, 1, line_count, group_sequences
            ).withColumnRenamed("sequence", "word")
        )


def _find_frequent_sequences(
    texts: DataFrame,
    length: int,
    subsequence_filter: Sieve,
    min_count: int,
    token_count: int,
    group_sequences: int,
) -> DataFrame:
    """Count sequences that occur at least ``min_count`` times, pruning those with an infrequent prefix or suffix."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(subsequence_filter)
    num_buckets = get_bucket_count(texts)

    def count_candidates(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenBatch(chunk["text"])
        maybe_frequent = broadcast_filter.value.passes(tokens.hashes(length - 1))
        starts = np.flatnonzero(
            maybe_frequent & np.roll(maybe_frequent, -1) & (tokens.left >= length)
        )
        return tokens.pages(starts, length, num_buckets)

    return _aggregate_sequence_counts(
        map_chunks(texts, count_candidates, PAGE_SCHEMA, _CHUNK_BYTES),
        min_count,
        token_count,
        group_sequences,
    )


def _build_weight_pages(weights: DataFrame, num_buckets: int) -> DataFrame:
    """Serialize sequences and their ``WEIGHT_COLUMNS`` into pages, hash-bucketed to match the text side of the join."""
    ship_library(weights.sparkSession)

    def serialize_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        sequences = chunk["sequence"].combine_chunks()
        values = np.column_stack(
            [chunk[name].to_numpy().astype(np.float64) for name in WEIGHT_COLUMNS]
        )
        bucket_ids = hashes_to_bins(hash_sequences(sequences), num_buckets)
        order = np.argsort(bucket_ids, kind="stable")
        return serialize_pages(
            sequences.take(order), values[order], bucket_ids[order], side=_MODEL_SIDE
        )

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(buffered.nbytes for buffered in buffer) >= _WEIGHT_CHUNK_BYTES:
                yield serialize_batches(buffer)
                buffer = []
        if buffer:
            yield serialize_batches(buffer)

    return weights.select("sequence", *WEIGHT_COLUMNS).mapInArrow(
        serialize_partition, PAGE_SCHEMA
    )


def _sum_rare_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of rare-sequence weights per ``row``. Only a group's model side is held in memory."""
    for group in iter_page_groups(batches):
        model = []
        for batch in group:
            if side_of(batch) == _MODEL_SIDE:
                model.append(deserialize_pages(batch, np.float64))
                continue
            sequences, row_ids = deserialize_pages(batch, np.int64)
            for model_sequences, weights in model:
                match_indices = (
                    pc.index_in(sequences, model_sequences).fill_null(-1).to_numpy()
                )
                row_codes, unique_row_ids = pd.factorize(
                    row_ids.ravel()[match_indices >= 0]
                )
                matched_weights = weights[match_indices[match_indices >= 0]]
                if len(matched_weights):
                    sums = {
                        name: np.bincount(row_codes, column)
                        for name, column in zip(WEIGHT_COLUMNS, matched_weights.T)
                    }
                    yield pa.record_batch({"row": unique_row_ids} | sums)


def _collect_most_frequent(weights: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent sequences, taking whole log-scale count bins to avoid a sort."""
    count_bin = floor(log(1.1, col("count")))
    histogram = sorted(weights.groupBy(count_bin).count().collect(), reverse=True)
    top_bins = [
        row[0]
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= limit
    ]
    return (
        weights.where(count_bin.isin(top_bins)).drop("count").toArrow().combine_chunks()
    )


def _score_chunk_locally(
    chunk: pa.RecordBatch,
    trie: SequenceTrie,
    weights: dict[str, np.ndarray],
    model_filter: Sieve,
    num_buckets: int,
) -> pa.RecordBatch:
    """Return per-text sums of ``weights`` for sequences in ``trie``, plus pages of rare sequences to join later."""
    tokens = TokenBatch(chunk["text"])
    sums = {name: np.zeros(len(chunk)) for name in WEIGHT_COLUMNS}
    rare_sequences = []
    rare_text_indices = []
    rare_buckets = []
    for length, rows in enumerate(trie.rows(tokens), 1):
        # The END unigram carries the weights of both the start context and the end token, so count it only once.
        in_bounds = tokens.left >= max(length, 2)
        hits = np.flatnonzero(in_bounds & (rows >= 0))
        misses = np.flatnonzero(in_bounds & (rows < 0))
        text_indices = tokens.owners[hits]
        rows = rows[hits]
        for name in WEIGHT_COLUMNS:
            sums[name] += np.bincount(text_indices, weights[name][rows], len(chunk))
        hashes = tokens.hashes(length)
        starts = misses[model_filter.passes(hashes[misses])]
        rare_sequences.append(tokens.spelled(starts, length))
        rare_text_indices.append(tokens.owners[starts])
        rare_buckets.append(hashes_to_bins(hashes[starts], num_buckets))
    text_indices = np.concatenate(rare_text_indices)
    bucket_ids = np.concatenate(rare_buckets)
    order = np.argsort(bucket_ids.astype(np.int64) * len(chunk) + text_indices)
    rows = chunk["row"].to_numpy()[text_indices[order], None]
    pages = serialize_pages(
        pa.concat_arrays(rare_sequences).take(order),
        rows,
        bucket_ids[order],
        side=_TEXT_SIDE,
    )
    doc_columns = {
        "doc_id": chunk["doc_id"],
        "n_tokens": tokens.n_words.astype(np.int64) + 1,
        "row": chunk["row"],
    }
    combined = pa.concat_tables(
        [pa.table(doc_columns | sums), pa.table(pages)], promote_options="default"
    )
    return combined.combine_chunks().to_batches()[0]
