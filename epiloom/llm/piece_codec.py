"""Vectorized SentencePiece BPE encoding and decoding. Requires no shuffle.

Pieces never cross word boundaries, so a task encodes each distinct word in its chunk only once.
Words are stored in one flat symbol array. Each round finds every word's best-ranked pair with a
segmented minimum (leftmost on ties), merges those pairs in all words at once, and compacts the
array, removing fully merged words.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from epiloom.llm.batches import (
    get_string_buffers,
    decode_code_points,
    build_list_array,
    map_texts,
    counts_to_offsets,
    slice_by_size,
)
from epiloom.llm.frames import repartition_if_small, with_struct_fields
from epiloom.llm.vocabulary import WORD_START, load_model, get_text_pieces
from epiloom.session import ship_library

_NO_PIECE = -1
# Each merge in a word costs one round, so the rare longer words use a heap, which gives the same result.
_MAX_VECTORIZED_LENGTH = 256
_CHUNK_BYTES = 3 * 2**20
_CHUNK_IDS = 2**20
_UNKNOWN_TEXT = " ⁇ "
# SentencePiece decodes every byte that is not part of a valid character to U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
# This text encodes differently if the model is not BPE, applies normalization or lacks byte fallback.
_PROBE_TEXT = "  The ﬁrst  internationalisation of Ａ\t\U00013000 "


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add or replace the ``token_ids`` column, and also ``decoded`` if ``round_trip`` is set.

    The ids match the sentencepiece library's, with the EOS id appended if ``add_end`` is set. Rows
    are encoded independently and without truncation; null text is treated as empty. Empty input
    produces empty output.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(load_model(model_path)))

    def encode(texts: pa.Array) -> pa.Array:
        fields = {"token_ids": codec.value.encode(texts, add_end)}
        if round_trip:
            fields["decoded"] = codec.value.decode(fields["token_ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_type = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return with_struct_fields(
        repartition_if_small(docs),
        map_texts(docs.sparkSession, encode, result_type, _CHUNK_BYTES),
    )


def decode_documents(
    encoded_docs: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column.

    Null lists are treated as empty; null or out-of-range ids decode as the unknown token.
    """
    ship_library(encoded_docs.sparkSession)
    codec = encoded_docs.sparkSession.sparkContext.broadcast(
        PieceCodec(load_model(model_path))
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), _CHUNK_IDS
            ):
                yield codec.value.decode(id_lists[row_slice])

    return encoded_docs.withColumn(
        "decoded", decode(col("token_ids").cast("array<int>"))
    )


class PieceCodec:
    """Codec for a BPE model with byte fallback and no normalization. Its lookup tables take a few MB."""

    def __init__(self, model: SentencePieceProcessor):
        vocab = get_text_pieces(model)
        self._size = len(model)
        self._end = model.eos_id()
        self._unknown = model.unk_id()
        if any(
            " " in piece.lstrip(" ") or not vocab.keys() >= set(piece)
            for piece in vocab
        ):
            raise ValueError(
                "pieces must stay within words and consist of characters that are pieces"
            )
        code_point_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._characters = np.full(max(code_point_to_id) + 2, _NO_PIECE, np.int32)
        self._characters[list(code_point_to_id)] = list(code_point_to_id.values())
        self._bytes = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        merges = {
            vocab[piece[:split]] * self._size + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._merges = merges
        self._pairs = pd.Index(list(merges))
        self._merged = np.array([*merges.values(), _NO_PIECE], np.int32)
        bigram_keys = {
            vocab[left] * self._size + vocab[right]
            for piece in vocab
            for left, right in pairwise(piece)
        }
        self._touching = pd.Index(list(bigram_keys))
        # Equal scores share a rank, so ties go to the leftmost pair. _NO_PIECE ranks last.
        scores = [model.get_score(piece_id) for piece_id in range(self._size)]
        self._ranks = np.unique(-np.array([*scores, -np.inf]), return_inverse=True)[
            1
        ].astype(np.int64)
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._bytes.tolist())
        }
        id_to_bytes[self._unknown] = _UNKNOWN_TEXT.encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self._size)]
        )
        piece_ids = np.arange(self._size)
        self._is_control = ~np.isin(piece_ids, list(id_to_bytes))
        self._continues = np.isin(piece_ids, self._bytes[0x80:0xC0])
        self._starts_word = np.isin(
            piece_ids,
            [piece_id for piece, piece_id in vocab.items() if piece[0] == " "],
        )
        if self.encode(pa.array([_PROBE_TEXT]), add_end=False)[
            0
        ].as_py() != model.encode(_PROBE_TEXT):
            raise ValueError(
                "the model must be BPE with byte fallback, a dummy prefix and no normalisation"
            )

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, WORD_START, " "), ""
        )
        data, text_offsets = get_string_buffers(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return build_list_array(
            np.insert(ids, offsets[1:], self._end) if add_end else ids,
            np.diff(offsets) + add_end,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        has_text = ~self._is_control[ids]
        # A control token emits no text, but invalidates any multi-byte character that it interrupts.
        ids[1:][~has_text[:-1] & self._continues[ids[1:]]] = self._bytes[0xFF]
        offsets = counts_to_offsets(has_text)[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[has_text]
        data, byte_offsets = get_string_buffers(self._surfaces.take(ids))
        has_prefix = self._starts_word[np.append(ids, self._end)[offsets[:-1]]]
        spans = zip(
            (byte_offsets[offsets[:-1]] + has_prefix).tolist(),
            byte_offsets[offsets[1:]].tolist(),
        )
        content = data.tobytes()
        return pa.array(
            [_decode_utf8(content[start:end]) for start, end in spans], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self._characters.take(decode_code_points(data), mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        # Out-of-vocabulary characters fall back to byte pieces, which never merge.
        is_symbol = is_lead_byte | (char_ids == _NO_PIECE)
        symbols = np.where(char_ids == _NO_PIECE, self._bytes[data], char_ids)[
            is_symbol
        ]
        offsets = counts_to_offsets(is_symbol)[offsets]
        # Split at character bigrams that occur in no piece, to keep segments short in text without spaces.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._touching.get_indexer(self._pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        pieces = self._merge_in_rounds(symbols, np.diff(np.flatnonzero(is_boundary)))
        return build_list_array(
            pieces[pieces != _NO_PIECE],
            np.diff(counts_to_offsets(pieces != _NO_PIECE)[offsets]),
        )

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to concatenated words, returning each piece id at the index of its first symbol."""
        pieces = np.full(len(symbols), _NO_PIECE, np.int32)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        for start, length in zip(
            counts_to_offsets(lengths)[:-1][is_long], lengths[is_long]
        ):
            pieces[start : start + length] = self._merge_with_heap(
                symbols[start : start + length].tolist()
            )
        original_idx = np.flatnonzero(np.repeat(~is_long, lengths))
        lengths = lengths[~is_long]
        symbols = symbols[original_idx]
        merged_ids = self._merge_of(symbols, np.roll(symbols, -1))
        merged_ids[np.cumsum(lengths) - 1] = _NO_PIECE
        while len(lengths):
            starts = counts_to_offsets(lengths)[:-1]
            best_idx = np.minimum.reduceat(
                self._ranks[merged_ids] << 32 | np.arange(len(merged_ids)), starts
            ) & (2**32 - 1)
            can_merge = merged_ids[best_idx] != _NO_PIECE
            is_active = np.repeat(can_merge, lengths)
            pieces[original_idx[~is_active]] = symbols[~is_active]
            best_idx = best_idx[can_merge]
            starts = starts[can_merge]
            lengths = lengths[can_merge]
            symbols[best_idx], merged_ids[best_idx], is_active[best_idx + 1] = (
                merged_ids[best_idx],
                _NO_PIECE,
                False,
            )
            idx_with_prev = best_idx[best_idx > starts]
            idx_with_next = best_idx[best_idx + 2 < starts + lengths]
            merged_ids[idx_with_prev - 1] = self._merge_of(
                symbols[idx_with_prev - 1], symbols[idx_with_prev]
            )
            merged_ids[idx_with_next] = self._merge_of(
                symbols[idx_with_next], symbols[idx_with_next + 2]
            )
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            merged_ids = merged_ids[active_idx]
            original_idx = original_idx[active_idx]
            lengths = lengths - 1
        return pieces

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        num_symbols, heap = len(symbols), []
        next_idx = list(range(1, num_symbols + 1))
        prev_idx = list(range(-1, num_symbols))

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < num_symbols:
                pair = (symbols[left], symbols[next_idx[left]])
                if (
                    piece_id := self._merges.get(pair[0] * self._size + pair[1])
                ) is not None:
                    heapq.heappush(
                        heap,
                        (
                            int(self._ranks[piece_id]),
                            left,
                            next_idx[left],
                            pair,
                            piece_id,
                        ),
                    )

        for left in range(num_symbols):
            push_candidate(left)
        while heap:
            _, left, right, pair, piece_id = heapq.heappop(heap)
            if pair == (symbols[left], symbols[right]):
                symbols[left], symbols[right] = piece_id, _NO_PIECE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(self._pair_keys(left, right))]


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
