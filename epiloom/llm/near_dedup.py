"""Near-duplicate detection with bottom-k MinHash sketches, verified against the full shingle sets.

1. Hash each document's shingles with a single hash function; the k smallest hashes form its sketch.
   Documents with identical shingle sets are collapsed to one representative.
2. Generate candidate pairs from an inverted index of sketch values: first pair each document with
   its posting list's pivot, then pair only documents that are not yet in the same component.
3. Filter the candidates by their overlap within the union sketch, and add an edge for each pair
   whose exact Jaccard similarity meets the threshold.

Long posting lists that still span several components after the pivot pass are not expanded into all
pairs. Their documents are reindexed by full shingle set, where exact prefix and positional
filtering prunes nearly every pair.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from epiloom.llm.batches import (
    build_list_array,
    map_chunks,
    encode_words,
    hash_word_windows,
)
from epiloom.llm.components import connected_components
from epiloom.llm.frames import join_on_doc_id, repartition_if_small, stored
from epiloom.llm.inverted_lists import (
    generate_cross_component_pairs,
    build_inverted_index,
    get_unresolved_postings,
    generate_pivot_pairs,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Words are compared after ASCII lowercasing. ``miss_rate`` bounds the false negative probability
    of the sketch filter for a pair exactly at the threshold. ``longest_list`` only selects between
    two exact pairing strategies.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9
    longest_list: int = 16

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.min_overlap < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and sketch_size large enough for miss_rate"
            )

    @property
    def min_overlap(self) -> int:
        """Minimum number of shared values in a full union sketch: the binomial quantile at ``miss_rate``."""
        n, p = self.sketch_size, self.min_percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def is_reached(self, intersection_size: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size.cast("bigint") >= self.min_percent * (
            size_sum - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum id) and kept for each input row.

    Texts are never truncated. A text shorter than one shingle is treated as a single shingle; a null
    or blank text has no shingles and matches nothing. Duplicate rows get the same result. Rows with
    a null id match nothing and are kept. Other columns are ignored.
    """
    texts = repartition_if_small(docs.select(col("doc_id").cast("bigint"), "text"))
    schema = "doc_id bigint, size bigint, digest binary, sketch array<bigint>"
    sketches = stored(
        map_chunks(texts, lambda chunk: _build_sketch_batch(chunk, config), schema)
    )
    is_comparable = isnotnull("doc_id") & (col("size") > 0)
    digest_groups = sketches.filter(is_comparable).groupBy("digest", "size")
    agg_exprs = [
        F.min("doc_id").alias("doc_id"),
        first("sketch").alias("sketch"),
        count("*").alias("copies"),
    ]
    representatives = stored(digest_groups.agg(*agg_exprs))
    grouped = representatives.join(
        _find_duplicate_components(texts, representatives, config), "doc_id", "left"
    )
    grouped = grouped.filter("copies > 1 OR component_id IS NOT NULL")
    component_by_digest = stored(
        grouped.select("digest", coalesce("component_id", "doc_id").alias("smallest"))
    )
    component_id = coalesce(when(is_comparable, col("smallest")), "doc_id")
    return sketches.join(component_by_digest, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group and all null-id rows, preserving the input columns."""
    by_doc_id = (
        find_near_duplicate_groups(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    keep_flags = by_doc_id.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    keep_flags = stored(
        keep_flags.filter("NOT kept OR rows > 1").select("doc_id", "kept")
    )
    flagged_docs = join_on_doc_id(
        docs.select("doc_id", struct("*").alias("row")), keep_flags
    )
    unique_docs = flagged_docs.filter("kept IS NULL")
    if keep_flags.filter("kept").count():
        return unique_docs.unionByName(
            flagged_docs.filter("kept").dropDuplicates(["doc_id"])
        ).select("row.*")
    return unique_docs.select("row.*")


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    sketch_length = least("size", lit(config.sketch_size))
    sketch_index = build_inverted_index(
        sketches,
        "sketch",
        ceil(sketch_length * config.min_overlap / config.sketch_size),
    )
    pivot_pairs = stored(generate_pivot_pairs(sketch_index).distinct())
    candidate_ids = pivot_pairs.select(
        explode(array("first", "second")).alias("doc_id")
    ).distinct()
    schema = "doc_id bigint, size bigint, shingles array<bigint>"
    shingle_sets = stored(
        map_chunks(
            join_on_doc_id(texts, candidate_ids, "inner"),
            lambda chunk: _build_shingle_batch(chunk, config),
            schema,
        )
    )

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.distinct())
        if not pairs.count():
            return components
        edges = stored(_verify_candidate_pairs(pairs, sketches, shingle_sets, config))
        return (
            connected_components(components.union(edges))
            if edges.count()
            else components
        )

    components = connected_components(
        _verify_candidate_pairs(pivot_pairs, sketches, shingle_sets, config)
    )
    unresolved_postings = get_unresolved_postings(sketch_index, components)
    is_long_list = col("members") > config.longest_list
    short_list_pairs = generate_cross_component_pairs(
        unresolved_postings.filter(~is_long_list)
    )
    long_list_ids = stored(
        unresolved_postings.filter(is_long_list).select("doc_id").distinct()
    )
    if not long_list_ids.count():
        return merge_components(components, short_list_pairs)
    min_shared_shingles = ceil(col("size") * config.min_percent / 100)
    shingle_index = build_inverted_index(
        shingle_sets.join(long_list_ids, "doc_id", "left_semi"),
        "shingles",
        min_shared_shingles,
    )
    components = merge_components(
        components, short_list_pairs.union(generate_pivot_pairs(shingle_index))
    )
    # Positional filter: at a pair's rarest shared shingle, each side's remaining count bounds the overlap.
    posting_filter = config.is_reached(col("remaining"), col("size") + col("smallest"))
    pair_filter = config.is_reached(
        least("a.remaining", "b.remaining"), col("a.size") + col("b.size")
    )
    return merge_components(
        components,
        generate_cross_component_pairs(
            get_unresolved_postings(shingle_index, components).filter(posting_filter),
            pair_filter,
        ),
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    sketches: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    def join_both_sides(
        df: DataFrame, lookup_df: DataFrame, value_col: str
    ) -> DataFrame:
        for join_key, alias in (("first", "a"), ("second", "b")):
            df = df.join(
                lookup_df.select(
                    col("doc_id").alias(join_key), col(value_col).alias(alias)
                ),
                join_key,
            )
        return df

    # The k smallest values across two sketches form the sketch of the union, which is a uniform sample of it.
    union_sketch = F.slice(sort_array(array_union("a", "b")), 1, config.sketch_size)
    overlap = size(array_intersect(array_intersect("a", "b"), union_sketch))
    passes_sketch_filter = overlap * config.sketch_size >= config.min_overlap * size(
        union_sketch
    )
    candidates = (
        join_both_sides(pairs, sketches, "sketch")
        .filter(passes_sketch_filter)
        .select("first", "second")
    )
    meets_threshold = config.is_reached(
        size(array_intersect("a", "b")), size("a").cast("bigint") + size("b")
    )
    return (
        join_both_sides(candidates, shingle_sets, "shingles")
        .filter(meets_threshold)
        .select("first", "second")
    )


def _compute_shingle_sets(
    texts: pa.Array, config: SimilarityConfig
) -> list[np.ndarray]:
    hashes, counts = hash_word_windows(
        encode_words(pc.ascii_lower(texts)), config.shingle_words, pad_short=True
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        np.concatenate(arrays), np.array([len(values) for values in arrays])
    )


def _build_sketch_batch(
    chunk: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    shingle_sets = _compute_shingle_sets(chunk["text"], config)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "size": [len(hashes) for hashes in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ],
            "sketch": _to_list_array(
                [hashes[: config.sketch_size] for hashes in shingle_sets]
            ),
        }
    )


def _build_shingle_batch(
    chunk: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    chunk = chunk.take(np.unique(chunk["doc_id"].to_numpy(), return_index=True)[1])
    shingle_sets = _compute_shingle_sets(chunk["text"], config)
    sizes = [len(hashes) for hashes in shingle_sets]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "size": sizes,
            "shingles": _to_list_array(shingle_sets),
        }
    )
