"""Shuffle many short strings, each with a fixed-width value, as compressed pages.

A page is a single row holding the sequences that one input chunk sends to one bucket. The bucket count is
independent of the input, so page size stays stable and the page count grows linearly with the input. Buckets too
large for memory are split into parts by the receiving task, using Spark's sort and no additional shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from epiloom.llm.batches import get_string_buffers, counts_to_offsets, slice_by_size
from epiloom.sources.sizes import get_shuffle_partitions

PAGE_SCHEMA = (
    "bucket int, part int, side int, lines int, width int, size int, content binary"
)
SEQUENCES_PER_GROUP = 2_000_000

_SORT_KEYS = ("bucket", "part", "side")
_FAN_OUT = 256
_BUCKETS_PER_PARTITION = 4
_RUN_BYTES = 32 * 2**20
_LENGTH_BYTES = 4
_CODEC = pa.Codec("zstd", 1)


def get_bucket_count(df: DataFrame) -> int:
    """Return a bucket count large enough to fill the session's shuffle partitions evenly."""
    return max(_FAN_OUT, _BUCKETS_PER_PARTITION * get_shuffle_partitions(df))


def hashes_to_bins(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Map each hash to one of ``num_bins`` bins, preserving hash order."""
    return (((hashes >> np.uint64(32)) * np.uint64(num_bins)) >> np.uint64(32)).astype(
        np.int32
    )


def serialize_pages(
    sequences: pa.Array,
    values: np.ndarray,
    bucket: np.ndarray | int,
    part: np.ndarray | int = 0,
    side: int = 0,
) -> pa.RecordBatch:
    """Serialize sequences, presorted by bucket and part, to ``PAGE_SCHEMA``. ``values`` has one row per sequence."""
    data, offsets = get_string_buffers(sequences.cast(pa.string()))
    lengths = np.diff(offsets).astype("<i4")[:, None]
    # Transpose the lengths and values into byte planes for better compression.
    byte_planes = np.vstack(
        [
            np.ascontiguousarray(array).view(np.uint8).T.copy()
            for array in (lengths, values)
        ]
    )
    keys = [np.broadcast_to(key, len(sequences)) for key in (bucket, part, side)]
    boundaries = _find_key_boundaries(keys)
    raw_pages = [
        byte_planes[:, start:end].tobytes()
        + data[offsets[start] : offsets[end]].tobytes()
        for start, end in pairwise(boundaries.tolist())
    ]
    columns = {name: key[boundaries[:-1]] for name, key in zip(_SORT_KEYS, keys)}
    columns |= {
        "lines": np.diff(boundaries),
        "width": [len(byte_planes)] * len(raw_pages),
        "size": list(map(len, raw_pages)),
    }
    content = pa.array(
        [_CODEC.compress(page, asbytes=True) for page in raw_pages], pa.binary()
    )
    int_columns = {
        name: pa.array(column, pa.int32()) for name, column in columns.items()
    }
    return pa.record_batch(int_columns | {"content": content})


def deserialize_pages(
    pages: pa.Table | pa.RecordBatch, value_type: type
) -> tuple[pa.Array, np.ndarray]:
    """Deserialize one or more pages from the same join side into sequences and their value rows."""
    byte_planes, string_buffers = [], []
    columns = (
        pages[name].to_numpy(zero_copy_only=False).tolist()
        for name in ("lines", "width", "size", "content")
    )
    for num_sequences, width, size, content in zip(*columns):
        page = np.frombuffer(_CODEC.decompress(content, size, asbytes=True), np.uint8)
        byte_planes.append(page[: width * num_sequences].reshape(width, num_sequences))
        string_buffers.append(page[width * num_sequences :])
    lengths, values = (
        np.ascontiguousarray(planes.T)
        for planes in np.split(np.hstack(byte_planes), [_LENGTH_BYTES])
    )
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths.view("<i4").ravel())),
        pa.py_buffer(np.concatenate(string_buffers)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), buffers), values.view(
        value_type
    )


def shuffle_into_groups(
    pages: DataFrame,
    num_buffered_sequences: int,
    sequences_per_group: int = SEQUENCES_PER_GROUP,
) -> DataFrame:
    """Shuffle and sort pages for ``iter_page_groups``, placing equal sequences in the same group.

    Receiving tasks hold ``num_buffered_sequences`` in memory in total, at most about ``sequences_per_group`` per group.
    """
    parts = 1
    required_parts = math.ceil(
        num_buffered_sequences / get_bucket_count(pages) / sequences_per_group
    )
    pages = pages.repartition("bucket").sortWithinPartitions(*_SORT_KEYS)
    while parts < required_parts:
        parts = min(parts * _FAN_OUT, required_parts)
        pages = pages.mapInArrow(
            partial(_split_into_parts, parts), PAGE_SCHEMA
        ).sortWithinPartitions(*_SORT_KEYS)
    return pages


def iter_page_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield each group in a partition as size-bounded runs of pages, each from one join side, ordered by side."""
    return (
        runs
        for _, runs in groupby(
            _iter_page_runs(batches), lambda run: (run["bucket"][0], run["part"][0])
        )
    )


def side_of(run: pa.RecordBatch) -> int:
    """Return the join side that a run of pages belongs to."""
    return run["side"][0].as_py()


def _find_key_boundaries(keys: list[np.ndarray]) -> np.ndarray:
    is_boundary = np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
    return np.append(np.flatnonzero(is_boundary), len(is_boundary))


def _iter_page_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            _find_key_boundaries(
                [batch[name].to_numpy() for name in _SORT_KEYS]
            ).tolist()
        ):
            same_key_pages = batch[start:end]
            yield from (
                same_key_pages[row_slice]
                for row_slice in slice_by_size(
                    same_key_pages["size"].to_numpy(), _RUN_BYTES
                )
            )


def _split_into_parts(
    parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run in _iter_page_runs(batches):
        sequences, values = deserialize_pages(run, np.uint8)
        sequence_bytes = sequences.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        part_ids = hashes_to_bins(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, sequence_bytes),
                np.uint64,
                len(sequence_bytes),
            ),
            parts,
        )
        order = np.argsort(part_ids, kind="stable")
        yield serialize_pages(
            sequences.take(order),
            values[order],
            run["bucket"][0].as_py(),
            part_ids[order],
            side_of(run),
        )
