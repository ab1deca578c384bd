"""Token sequences (n-grams), and a Bloom filter to avoid materializing and shuffling most that are not in a table.

A sequence is keyed by its text, the tokens joined by spaces. Hashes are used only for filtering and partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from epiloom.llm.batches import (
    get_string_buffers,
    map_chunks_sized_by,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    encode_words,
)
from epiloom.llm.frames import collect_as_arrow
from epiloom.llm.sequence_pages import (
    hashes_to_bins,
    serialize_pages,
    deserialize_pages,
)

# End-of-text sentinel, safe because words are never empty. It is also the context of a text's first word.
END = ""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEQUENCES_PER_CELL = 3
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenBatch:
    """Texts flattened into one token array. Each text becomes END, its ASCII-lowercased words, and END.

    For each position, ``owners`` holds the index of its text and ``left`` the number of tokens remaining
    in that text, including the current one.
    """

    def __init__(self, texts: pa.Array):
        words = encode_words(pc.ascii_lower(texts))
        offsets = counts_to_offsets(words.counts + 2)
        self.n_words = words.counts
        self.owners = counts_to_parent_indices(words.counts + 2)
        self.left = offsets[1:][self.owners] - np.arange(offsets[-1])
        self._distinct = pa.concat_arrays(
            [pa.array([END], words.distinct.type), words.distinct]
        )
        self._codes = np.zeros(offsets[-1], np.int32)
        self._codes[ranges(offsets[:-1] + 1, words.counts)] = words.codes + 1
        self._distinct_hashes = _hash_tokens(self._distinct)
        self._hashes = [np.uint64(0)]

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of the sequence starting at each position; undefined where too few tokens remain."""
        for position in range(len(self._hashes) - 1, length):
            terms = (self._distinct_hashes * _multiplier_powers(length)[position]).take(
                np.roll(self._codes, -position)
            )
            self._hashes.append(np.add(terms, self._hashes[-1], out=terms))
        return self._hashes[length]

    def spelled(self, starts: np.ndarray, length: int) -> pa.Array:
        """Materialize the sequences at the given start positions as strings."""
        codes = [
            self._codes[position:].take(starts)
            + (len(self._distinct) if position else 0)
            for position in range(length)
        ]
        data, offsets = get_string_buffers(
            self._pieces.take(np.column_stack(codes).ravel())
        )
        buffers = [None, pa.py_buffer(offsets[::length].copy()), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.string(), len(starts), buffers)

    @cached_property
    def _pieces(self) -> pa.Array:
        """The distinct tokens, followed by space-prefixed copies for use after a sequence's first position."""
        tokens = self._distinct.cast(pa.string())
        return pa.concat_arrays([tokens, pc.binary_replace_slice(tokens, 0, 0, " ")])

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the vocabulary id at each position; out-of-vocabulary tokens get ``len(vocabulary)``."""
        codes = (
            pc.index_in(vocabulary.cast(self._distinct.type), self._distinct)
            .fill_null(-1)
            .to_numpy()
        )
        token_ids = np.full(len(self._distinct), len(vocabulary), np.int32)
        token_ids[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        return token_ids.take(self._codes)

    def token_pages(self, num_buckets: int) -> pa.RecordBatch:
        """Count the words and closing END tokens, and serialize the counts to ``PAGE_SCHEMA``."""
        counts = np.bincount(self._codes).astype(np.int32)
        order = np.argsort(self._distinct_hashes)
        counts[0] = len(self.n_words)
        return serialize_pages(
            self._distinct.take(order),
            counts[order, None],
            hashes_to_bins(self._distinct_hashes[order], num_buckets),
        )

    def pages(
        self, starts: np.ndarray, length: int, num_buckets: int
    ) -> pa.RecordBatch:
        """Count the sequences at ``starts`` and serialize to ``PAGE_SCHEMA``. Equal sequences always share a bucket."""
        hashes = self.hashes(length)[starts]
        # Sorting by hash groups both buckets and equal sequences; a collision only produces partial counts.
        sort_keys = np.sort(hashes & ~_BYTE_PREFIX_MASKS[4] | starts.astype(np.uint64))
        starts = (sort_keys & _BYTE_PREFIX_MASKS[4]).astype(np.int64)
        token_changed = [
            np.diff(self._codes[position:].take(starts), prepend=np.int32(-1)) != 0
            for position in range(length)
        ]
        run_starts = np.flatnonzero(np.any(token_changed, axis=0))
        counts = np.diff(run_starts, append=len(sort_keys)).astype(np.int32)
        return serialize_pages(
            self.spelled(starts[run_starts], length),
            counts[:, None],
            hashes_to_bins(sort_keys[run_starts], num_buckets),
        )


def count_frequent_sequences(pages: pa.Table, min_count: int) -> pa.Table:
    """Sum ``count`` per ``sequence`` across ``PAGE_SCHEMA`` rows, keeping totals of at least ``min_count``."""
    sequences, partial_counts = deserialize_pages(pages, np.int32)
    encoded = sequences.dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy(), partial_counts.ravel()).astype(
        np.int64
    )
    frequent_indices = np.flatnonzero(counts >= min_count)
    return pa.table(
        {
            "sequence": encoded.dictionary.take(frequent_indices).cast(pa.string()),
            "count": counts[frequent_indices],
        }
    )


class SequenceTrie:
    """A token trie that finds exact matches of distinct sequences in texts without materializing strings."""

    def __init__(self, sequences: pa.Array, max_length: int):
        token_lists = pc.split_pattern(sequences, " ")
        tokens = token_lists.flatten().dictionary_encode()
        lengths = token_lists.value_lengths().to_numpy()
        token_ids = tokens.indices.to_numpy()
        offsets = counts_to_offsets(lengths)[:-1]
        self._vocabulary = tokens.dictionary
        self._levels = []
        nodes = np.zeros(len(sequences), np.int64)
        for depth in range(max_length):
            active_rows = np.flatnonzero(lengths > depth)
            terminal_rows = np.flatnonzero(lengths == depth + 1)
            nodes[active_rows], edges = pd.factorize(
                self._edges(nodes[active_rows], token_ids[offsets[active_rows] + depth])
            )
            row_by_node = np.full(len(edges), -1, np.int32)
            row_by_node[nodes[terminal_rows]] = terminal_rows
            self._levels.append((pd.Index(edges), row_by_node))

    def rows(self, tokens: TokenBatch) -> Iterator[np.ndarray]:
        """For each length from 1, yield the matching row index at each position, or -1; undefined past a text's end."""
        token_ids = tokens.numbers_in(self._vocabulary)
        starts = np.arange(len(token_ids))
        nodes = np.zeros(len(token_ids), np.int64)
        for depth, (edges, row_by_node) in enumerate(self._levels):
            nodes = edges.get_indexer(
                self._edges(nodes, token_ids.take(starts + depth, mode="clip"))
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            matched_rows = np.full(len(token_ids), -1)
            matched_rows[starts] = row_by_node[nodes]
            yield matched_rows

    def _edges(self, nodes: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        return nodes * (len(self._vocabulary) + 1) + token_ids


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over sequences. It has no false negatives, and its false positive rate rises as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int) -> "Sieve":
        """Build a Bloom filter from a DataFrame's ``sequence`` column."""
        num_cells = max(min(df.count() // _SEQUENCES_PER_CELL, max_bytes // 8), 1)

        def compute_masks(chunk: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                list(
                    _compute_bloom_masks(hash_sequences(chunk["sequence"]), num_cells)
                ),
                ["cell", "bits"],
            )

        masks = map_chunks_sized_by(
            "sequence", df.select("sequence"), compute_masks, "cell int, bits bigint"
        )
        merged_masks = collect_as_arrow(
            masks.groupBy("cell").agg(bit_or("bits").alias("bits"))
        )
        cells = np.zeros(num_cells, np.int64)
        cells[merged_masks["cell"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(cells)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash from ``TokenBatch.hashes`` might be in the filter."""
        cell_indices, masks = _compute_bloom_masks(hashes, len(self.cells))
        return (self.cells.take(cell_indices) & masks) == masks


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash each token. Nearly all fit in 16 bytes and take a vectorized path that reads them as two uint64 values."""
    data, offsets = get_string_buffers(tokens.cast(pa.string()))
    uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=(1,))
    byte_lengths = np.diff(offsets)
    hashes = (byte_lengths.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
    for byte_offset in (0, 8):
        hashes ^= (
            uint64_view[offsets[:-1] + byte_offset]
            & _BYTE_PREFIX_MASKS[np.clip(byte_lengths - byte_offset, 0, 8)]
        )
        for _ in range(2):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
    long_tokens = (
        tokens.filter(byte_lengths > 16)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes[byte_lengths > 16] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_tokens), np.uint64, len(long_tokens)
    )
    return hashes


def _multiplier_powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _HASH_MULTIPLIER))


def hash_sequences(sequences: pa.Array) -> np.ndarray:
    """Hash sequence strings, producing the same values as ``TokenBatch.hashes``."""
    token_lists = pc.split_pattern(sequences, " ")
    lengths = token_lists.value_lengths().to_numpy()
    terms = (
        _hash_tokens(token_lists.flatten())
        * _multiplier_powers(lengths.max())[ranges(0, lengths)]
    )
    return np.add.reduceat(terms, counts_to_offsets(lengths)[:-1])


def _compute_bloom_masks(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to one of ``num_cells`` cells and a mask with up to three bits set."""
    first_bit, second_bit, third_bit = (
        np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        for shift in (14, 20, 26)
    )
    return hashes_to_bins(hashes, num_cells), (first_bit | second_bit | third_bit).view(
        np.int64
    )
