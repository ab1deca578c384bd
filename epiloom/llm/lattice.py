"""Lattices of all segmentations of words into vocabulary pieces, marginalized with the forward algorithm."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from epiloom.llm.batches import (
    get_string_buffers,
    decode_code_points,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
)

# Placeholder piece for out-of-vocabulary letters.
UNKNOWN_LETTER = "?"


class Edges(NamedTuple):
    """Start nodes and piece IDs of all matching pieces of one length."""

    length: int
    starts: np.ndarray
    pieces: np.ndarray


class Lattice(NamedTuple):
    """Segmentation lattices for a batch of words, stored in flat arrays.

    Words are split into spans at boundaries that no piece crosses, since the sums factorize there.
    A span of n letters has n + 1 consecutive nodes.
    """

    edges: list[Edges]
    span_nodes: np.ndarray
    span_words: np.ndarray

    def span_scores(self, log_weights: list[np.ndarray]) -> np.ndarray:
        """Return the log-sum-exp over each span's segmentations, for each column of the edge ``log_weights``."""
        return self._forward(log_weights)[np.cumsum(self.span_nodes) - 1]

    def posteriors(self, log_weights: list[np.ndarray]) -> list[np.ndarray]:
        """Compute each edge's posterior probability within its span using the forward-backward algorithm."""
        forward = self._forward(log_weights)
        last_node = len(forward) - 1
        reversed_edges = [
            edges._replace(starts=last_node - edges.starts - edges.length)
            for edges in self.edges
        ]
        backward = Lattice(
            reversed_edges, self.span_nodes[::-1], self.span_words[::-1]
        )._forward(log_weights)[::-1]
        backward = backward - np.repeat(
            forward[np.cumsum(self.span_nodes) - 1], self.span_nodes, axis=0
        )
        return [
            np.exp(
                forward[edges.starts] + weight + backward[edges.starts + edges.length]
            )
            for edges, weight in zip(self.edges, log_weights)
        ]

    def _forward(self, log_weights: list[np.ndarray]) -> np.ndarray:
        """Run the forward pass, vectorized across all spans, one letter per step.

        Nodes are ordered by depth, so each step fills one contiguous slice. Sums are computed relative
        to the single-letter edge, which always exists, to avoid underflow for spans of any length.
        """
        depths = ranges(0, self.span_nodes)
        depths = depths.astype(np.min_scalar_type(depths.max()))
        depth_offsets = counts_to_offsets(np.bincount(depths))
        slots = np.empty(len(depths), np.int64)
        slots[np.argsort(depths, kind="stable")] = np.arange(len(depths))
        sorted_edges = []
        for edges, weight in zip(self.edges, log_weights):
            end_depths = depths[edges.starts + edges.length]
            order = np.argsort(end_depths, kind="stable")
            starts = edges.starts[order]
            bounds = counts_to_offsets(
                np.bincount(end_depths, minlength=len(depth_offsets))
            )
            sorted_edges.append(
                (
                    slots[starts],
                    slots[starts + edges.length],
                    weight.take(order, 0),
                    bounds.tolist(),
                )
            )
        log_sums = np.zeros((len(depths), log_weights[0].shape[1]))
        for depth in range(1, len(depth_offsets) - 1):
            level = log_sums[depth_offsets[depth] : depth_offsets[depth + 1]]
            scaled_sums = np.ones_like(level)
            for i, (sources, targets, weight, bounds) in enumerate(sorted_edges):
                active = slice(bounds[depth], bounds[depth + 1])
                if active.start < active.stop:
                    nodes = targets[active] - depth_offsets[depth]
                    path_scores = log_sums.take(sources[active], 0) + weight[active]
                    if i == 0:
                        level[nodes] = path_scores
                    else:
                        scaled_sums[nodes] = scaled_sums.take(nodes, 0) + np.exp(
                            path_scores - level.take(nodes, 0)
                        )
            level += np.log(scaled_sums)
        return log_sums.take(slots, 0)


class PieceTrie:
    """Trie of the vocabulary pieces made of lowercase or caseless letters, with an optional leading space."""

    def __init__(self, vocabulary: Iterable[str]):
        valid_pieces = [
            piece
            for piece in vocabulary
            if piece.removeprefix(" ").isalpha() and piece == piece.lower()
        ]
        letters = [UNKNOWN_LETTER, " ", *sorted(set("".join(valid_pieces)) - {" "})]
        self.pieces = [*letters, *(piece for piece in valid_pieces if len(piece) > 1)]
        self._letters = {letter: letter_id for letter_id, letter in enumerate(letters)}
        # Node IDs match piece IDs; prefixes that are not pieces get the IDs after them.
        prefixes = dict.fromkeys(
            [
                *self.pieces,
                *(
                    piece[:end]
                    for piece in valid_pieces
                    for end in range(1, len(piece))
                ),
            ]
        )
        nodes = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [
                nodes.get(prefix[:-1], -1) * len(letters) + nodes[prefix[-1]]
                for prefix in nodes
            ]
        )

    def lattice(self, words: pa.Array) -> Lattice | None:
        """Build a lattice of the words' letter runs, lowercased and space-prefixed. Return None if there are none."""
        letter_ids, word_indices = self._spelled(words)
        if not len(letter_ids):
            return None
        padded_ids = np.append(letter_ids, self._letters[" "])
        edges = []
        starts = np.arange(len(letter_ids))
        nodes = letter_ids
        max_ends = np.zeros(len(letter_ids), np.int64)
        while len(starts):
            length = len(edges) + 1
            matches = np.flatnonzero(nodes < len(self.pieces))
            edges.append(Edges(length, starts[matches], nodes[matches]))
            max_ends[edges[-1].starts] = edges[-1].starts + length
            nodes = self._steps.get_indexer(
                nodes * len(self._letters) + padded_ids[starts + length]
            )
            active = np.flatnonzero(nodes >= 0)
            starts, nodes = starts[active], nodes[active]
        span_ends = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(1, len(letter_ids) + 1)
        )
        span_sizes = np.diff(span_ends, prepend=-1)
        span_ids = counts_to_parent_indices(span_sizes)
        return Lattice(
            [e._replace(starts=e.starts + span_ids[e.starts]) for e in edges],
            span_sizes + 1,
            word_indices[span_ends],
        )

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        space_id = self._letters[" "]
        code_points = decode_code_points(
            get_string_buffers(
                pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
            )[0]
        )
        occurrences = np.bincount(code_points)
        lookup = np.full(len(occurrences), space_id)
        for code_point in np.flatnonzero(occurrences).tolist():
            if chr(code_point).isalpha():
                lookup[code_point] = self._letters.get(
                    chr(code_point).lower(), self._letters[UNKNOWN_LETTER]
                )
        letter_ids = lookup[code_points]
        keep_indices = np.flatnonzero(
            (letter_ids != space_id) | np.append(letter_ids[1:] != space_id, False)
        )
        return (
            letter_ids[keep_indices],
            np.cumsum(code_points == ord(" "))[keep_indices] - 1,
        )
