"""Helpers for processing Arrow text batches as flat numpy arrays inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from epiloom.llm.frames import text_or_empty
from epiloom.session import ship_library

# Bounds task memory: each task processes about this much text at a time, or one larger document.
CHUNK_BYTES = 6 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices with a total size of about ``target_size`` each."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < end
    )


def map_texts(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to ``text``, returning one value per row. Nulls are passed as empty strings."""
    ship_library(spark)

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), chunk_bytes
            ):
                yield function(texts[row_slice].cast(pa.string()))

    return apply_in_chunks(make_valid_utf8(text_or_empty()))


def map_chunks(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to each chunk of documents. Null texts are passed as empty strings."""
    return map_chunks_sized_by(
        "text", docs.withColumn("text", text_or_empty()), function, schema, chunk_bytes
    )


def map_chunks_sized_by(
    column: str,
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but size chunks by the byte length of ``column``, which must be non-null."""
    ship_library(docs.sparkSession)

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch[column]).to_numpy(), chunk_bytes
            ):
                yield function(batch[row_slice])

    return docs.mapInArrow(apply_in_chunks, schema)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the parent segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes of a string array and the offsets of its strings within them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``counts`` holds each text's word count."""

    codes: np.ndarray
    distinct: pa.Array
    counts: np.ndarray


def split_words_flat(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's word count."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(0).to_numpy()


def encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts with ``split_words_flat`` and dictionary-encode the words."""
    words, counts = split_words_flat(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, counts)


def hash_word_windows(
    words: EncodedWords, window_size: int, pad_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each sliding window of ``window_size`` words, and each text's window count.

    With ``pad_short``, a shorter text produces one padded window, unless it has no words.
    """
    vocab_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    offsets = counts_to_offsets(np.maximum(words.counts, window_size))
    padded = np.zeros(offsets[-1] + window_size, np.uint64)
    padded[ranges(offsets[:-1], words.counts)] = word_hashes[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(window_size):
        hashes += padded[position : position + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    window_counts = np.maximum(
        words.counts - window_size + 1, pad_short & (words.counts > 0)
    )
    hashes = hashes[ranges(offsets[:-1], window_counts)]
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64), window_counts
