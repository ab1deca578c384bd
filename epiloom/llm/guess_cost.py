"""Estimate the number of guesses needed to crack a password from its minimum-cost segmentation into patterns.

Based on Wheeler, "Low-Budget Password Strength Estimation" (USENIX Security 2016). All costs are
log10 guess counts, so segment costs are additive.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain
from math import comb, log10
from typing import NamedTuple

# Well-known passwords and placeholders, ranked ahead of ordinary dictionary words.
COMMON_PASSWORDS = (
    "password",
    "123456",
    "qwerty",
    "admin",
    "letmein",
    "welcome",
    "changeme",
    "secret",
    "iloveyou",
    "abc123",
    "monkey",
    "dragon",
    "football",
    "baseball",
    "sunshine",
    "princess",
    "master",
    "shadow",
    "superman",
    "trustno1",
    "login",
    "root",
    "test",
    "guest",
    "default",
    "example",
    "placeholder",
    "redacted",
    "dummy",
    "todo",
)

# US keyboard rows as (indent in half-key widths, unshifted keys, shifted keys).
KEYBOARD_LAYOUT = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (3, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (4, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (5, "zxcvbnm,./", "ZXCVBNM<>?"),
)

BRUTE_FORCE_COST = 1.0
# Each additional segment multiplies the guess count by the number of possible segment kinds.
SEGMENT_JOIN_COST = log10(5)

_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (indent, *layers) in enumerate(KEYBOARD_LAYOUT)
    for layer in layers
    for column, key in enumerate(layer)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, _, shifted in KEYBOARD_LAYOUT))
_ADJACENT_KEY_OFFSETS = frozenset({(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)})
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")
_YEARS = range(1900, 2050)
_YEAR = "(?:19|20)?[0-9]{2}"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_DATE_PATTERNS = [
    re.compile(rf"{first}([-/._]?){second}\1{third}")
    for first, second, third in (
        (_YEAR, _MONTH, _DAY),
        (_DAY, _MONTH, _YEAR),
        (_MONTH, _DAY, _YEAR),
    )
]
_MIN_PATTERN_LENGTH = 3
# Longer words and keyboard walks are split into several segments. For repeats, only the unit length is capped.
_MAX_PATTERN_LENGTH = 24


class Segment(NamedTuple):
    """A span of the input string and the cost of guessing it as a single pattern."""

    kind: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Guess-cost estimator for an attacker who tries common passwords first, then ``words`` in order."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(
                dict.fromkeys(chain(COMMON_PASSWORDS, words)), 1
            )
        }

    def cost(self, value: str) -> float:
        """Return log10 of the estimated guess count for ``value``, or 0 for an empty string."""
        segments = self.segmentation(value)
        return sum(segment.cost for segment in segments) + SEGMENT_JOIN_COST * max(
            len(segments) - 1, 0
        )

    def segmentation(self, value: str) -> list[Segment]:
        """Return the minimum-cost split of ``value`` into pattern and brute-force segments, in linear time."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)
        min_costs = [0.0]
        last_segments = {}
        brute_start = 0
        for end in range(1, len(value) + 1):
            # Brute force has a constant cost per character, so only the best start so far needs tracking.
            if (
                min_costs[end - 1]
                < min_costs[brute_start] + (end - 1 - brute_start) * BRUTE_FORCE_COST
            ):
                brute_start = end - 1
            candidates = [
                Segment(
                    "brute_force",
                    brute_start,
                    end,
                    (end - brute_start) * BRUTE_FORCE_COST,
                ),
                *segments_by_end[end],
            ]
            last_segments[end] = min(
                candidates, key=lambda segment: min_costs[segment.start] + segment.cost
            )
            min_costs.append(
                min_costs[last_segments[end].start]
                + last_segments[end].cost
                + SEGMENT_JOIN_COST
            )
        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = last_segments[end].start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Find all dictionary words, dates, repeats and keyboard walks in ``value``. Matches may overlap."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        for start in range(len(value)):
            for end in range(
                start + _MIN_PATTERN_LENGTH,
                min(start + _MAX_PATTERN_LENGTH, len(value)) + 1,
            ):
                lowered = value[start:end].lower()
                word = (
                    lowered
                    if lowered in self._ranks
                    else lowered.translate(_LEET_SUBSTITUTIONS)
                )
                if word in self._ranks:
                    case_variations = _count_shift_variations(
                        [letter.isupper() for letter in value[start:end]]
                    )
                    leet_variations = 2 ** sum(
                        original != decoded for original, decoded in zip(lowered, word)
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        log10(self._ranks[word] * case_variations * leet_variations),
                    )

    def _repeats(self, value: str) -> Iterator[Segment]:
        """Yield the longest repeat for each end position and period, skipping units that are themselves repeats."""
        unit_cost = cache(self.cost)
        for period in range(1, min(_MAX_PATTERN_LENGTH, len(value) // 2) + 1):
            match_length = 0
            for end in range(period + 1, len(value) + 1):
                match_length = (
                    match_length + 1 if value[end - 1] == value[end - 1 - period] else 0
                )
                if (
                    match_length >= period
                    and (unit := value[end - period : end]) not in (unit + unit)[1:-1]
                ):
                    repeat_count = match_length // period + 1
                    yield Segment(
                        "repeat",
                        end - repeat_count * period,
                        end,
                        unit_cost(unit) + log10(repeat_count),
                    )


def _count_shift_variations(shifted: list[bool]) -> int:
    """Count the shift-key variations an attacker tries, up to and including the given one."""
    if not any(shifted):
        return 1
    if all(shifted) or not any(shifted[1:]):
        return 2
    minority_count = min(sum(shifted), len(shifted) - sum(shifted))
    return sum(comb(len(shifted), count) for count in range(minority_count + 1))


def _match_dates(value: str) -> Iterator[Segment]:
    for run in re.finditer("[0-9][-/._0-9]{3,}", value):
        for start in range(run.start(), run.end() - 3):
            if (
                value[start : start + 4].isdigit()
                and int(value[start : start + 4]) in _YEARS
            ):
                yield Segment("date", start, start + 4, log10(len(_YEARS)))
            for end in range(start + 6, min(start + 10, run.end()) + 1):
                if match := next(
                    filter(
                        None,
                        (
                            regex.fullmatch(value, start, end)
                            for regex in _DATE_PATTERNS
                        ),
                    ),
                    None,
                ):
                    yield Segment(
                        "date",
                        start,
                        end,
                        log10(len(_YEARS) * 366 * (4 if match[1] else 1)),
                    )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    positions = [_KEY_POSITIONS.get(key) for key in value]
    offsets = [
        (dst[0] - src[0], dst[1] - src[1]) if src and dst else None
        for src, dst in zip(positions, positions[1:])
    ]
    for start in range(len(offsets)):
        turns = 0
        for i in range(start, min(start + _MAX_PATTERN_LENGTH - 1, len(offsets))):
            if offsets[i] not in _ADJACENT_KEY_OFFSETS:
                break
            turns += i == start or offsets[i] != offsets[i - 1]
            walk = value[start : i + 2]
            if len(walk) >= _MIN_PATTERN_LENGTH:
                guesses = (
                    len(_SHIFTED_KEYS) * len(walk) * len(_ADJACENT_KEY_OFFSETS) ** turns
                )
                shift_variations = _count_shift_variations(
                    [key in _SHIFTED_KEYS for key in walk]
                )
                yield Segment("walk", start, i + 2, log10(guesses * shift_variations))
