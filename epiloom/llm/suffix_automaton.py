"""A word-level suffix automaton (Blumer et al., 1985) that tracks the earliest document containing each passage."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT_STATE = 0


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the given passages, using at most two states per word."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        """Build the automaton from ``(doc_id, words)`` pairs. Matches never cross passage boundaries."""
        self._steps: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._owners = [None]
        state = _ROOT_STATE
        # Insert in doc_id order so that the document creating a state is the earliest one containing its substrings.
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            for word in (*words, None):
                state = self._extend(state, word, doc_id)

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with id < ``before_doc_id``."""
        transitions = self._steps
        suffix_links = self._links
        lengths = self._lengths
        first_doc_ids = self._owners
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_doc_ids[target] < before_doc_id:
                    state, length = target, length + 1
                    break
                if state == _ROOT_STATE:
                    break
                state = suffix_links[state]
                length = lengths[state]
            yield length

    def repeated_spans(
        self, words: Iterable[Hashable], before_doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal [start, end) spans covered by matches of at least ``min_words`` words."""
        matches = enumerate(self.matching_statistics(words, before_doc_id), 1)
        return merge_spans(
            (end - length, end) for end, length in matches if length >= min_words
        )

    def _extend(self, last_state: int, word: Hashable, doc_id: int) -> int:
        transitions = self._steps
        suffix_links = self._links
        lengths = self._lengths
        new_state = self._add({}, _ROOT_STATE, lengths[last_state] + 1, doc_id)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state >= 0:
            target = suffix_links[new_state] = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = self._add(
                    dict(transitions[target]),
                    suffix_links[target],
                    lengths[state] + 1,
                    self._owners[target],
                )
                suffix_links[target] = suffix_links[new_state] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        return new_state

    def _add(
        self, transitions: dict, suffix_link: int, length: int, doc_id: int
    ) -> int:
        self._steps.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        self._owners.append(doc_id)
        return len(self._steps) - 1


def merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
