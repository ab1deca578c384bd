"""FracMinHash sketches, which retain every shingle hash below a fixed fraction of the hash range.

Unlike fixed-size sketches, these sample the same shingles from every text. A corpus sketch is
therefore the union of its document sketches, and the containment of a short text in a much
longer one can be estimated from their sketches. Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from epiloom.llm.frames import (
    WORD_PATTERN,
    let,
    repartition_if_small,
    stored,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

SHINGLE_WORDS = 5
DEFAULT_SKETCH_FRACTION = 1 / 8

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column,
    shingle_size: int = SHINGLE_WORDS,
    fraction: float = DEFAULT_SKETCH_FRACTION,
) -> Column:
    """Return the sampled hashes of a text's word shingles, deduplicated and sorted ascending.

    A text with fewer than ``shingle_size`` words has one shingle; a null or blank text has none.
    """

    def sample_shingle_hashes(word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(
                    *[
                        get(word_hashes, start + offset)
                        for offset in range(shingle_size)
                    ]
                ),
                1,
            )

        starts = sequence(lit(0), greatest(size(word_hashes) - shingle_size, lit(0)))
        hashes = sort_array(
            array_distinct(downsample(transform(starts, hash_shingle), fraction))
        )
        return when(size(word_hashes) > 0, hashes).otherwise(
            array().cast("array<bigint>")
        )

    return let(
        transform(extract_words(text), lambda word: xxhash64(word)),
        sample_shingle_hashes,
    )


def compute_fingerprint(
    text: Column, text_sketch: Column, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Return a text's sketch, falling back to all shingle hashes; the result is empty only if it has no words.

    The fallback applies to empty sketches, which imply few distinct shingles. ``downsample`` recovers the sketch.
    """
    return when(size(text_sketch) > 0, text_sketch).otherwise(
        sketch(text, shingle_size, fraction=1)
    )


def downsample(hashes: Column, fraction: float) -> Column:
    """Downsample a sketch to a smaller fraction of the hash range."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    threshold = min(int(fraction * _MAX_HASH), _MAX_HASH)
    return F.filter(hashes, lambda value: value <= threshold)


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query_sketch: Column, reference_sketch: Column) -> Column:
    """Estimate the fraction of query shingles found in the reference; null if the query sketch is empty."""
    return try_divide(
        size(array_intersect(query_sketch, reference_sketch)), size(query_sketch)
    )


def sketch_similarity(left: Column, right: Column) -> Column:
    """Return the containment of the smaller sketch in the larger; 1 if both are empty and 0 if only one is.

    An empty sketch carries no information about its text, so use ``text_similarity`` to compare texts.
    """
    overlap = try_divide(
        size(array_intersect(left, right)), least(size(left), size(right))
    )
    return coalesce(overlap, (left == right).cast("double"))


def text_similarity(
    left: Column,
    right: Column,
    left_sketch: Column,
    right_sketch: Column,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Estimate text similarity with ``sketch_similarity``, or compute it on all shingles if a sketch is empty.

    Texts without words are compared by equality. Nulls are treated as empty strings.
    """
    left, right = (coalesce(text, lit("")) for text in (left, right))
    full_sketches = array(
        *[sketch(text, shingle_size, fraction=1) for text in (left, right)]
    )
    return (
        when(
            (size(left_sketch) > 0) & (size(right_sketch) > 0),
            sketch_similarity(left_sketch, right_sketch),
        )
        .when(
            left.rlike(WORD_PATTERN) & right.rlike(WORD_PATTERN),
            let(full_sketches, lambda pair: sketch_similarity(pair[0], pair[1])),
        )
        .otherwise((left == right).cast("double"))
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return lower(array_join(transform(hashes, lambda value: F.hex(value)), ","))


def with_sketches(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    fraction: float = DEFAULT_SKETCH_FRACTION,
) -> DataFrame:
    """Add or replace the ``sketch`` column.

    Each text is sketched independently and in full, so identical texts get identical sketches. Null and
    blank texts get an empty sketch, as may very short ones. Empty input produces empty output.
    """
    return with_struct_fields(
        repartition_if_small(docs),
        struct(sketch(text_or_empty(), shingle_size, fraction).alias("sketch")),
    )


def merge_corpus_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge document sketches into a corpus sketch, with one row per ``hash`` since it grows with the corpus."""
    return sketches_df.select(explode("sketch").alias("hash")).distinct()


def compute_corpus_containment(
    sketches_df: DataFrame, corpus_sketch_df: DataFrame
) -> DataFrame:
    """Compute ``containment`` per ``doc_id`` in a sketch from ``merge_corpus_sketches``; null for empty sketches."""
    # Materialize the corpus side as a plain scan so Spark can split skewed join keys (hashes shared by many documents).
    corpus_hashes_df = stored(corpus_sketch_df.select("hash", lit(True).alias("held")))
    doc_hashes_df = sketches_df.select(
        "doc_id", explode_outer("sketch").alias("hash")
    ).join(corpus_hashes_df, "hash", "left")
    return doc_hashes_df.groupBy("doc_id").agg(
        try_divide(count("held"), count("hash")).alias("containment")
    )
