"""Tests for secret scanning. All keys and passwords in this file are synthetic."""

import hashlib
import random
from functools import cache

import pytest

from epiloom.llm import queries
from epiloom.llm.guess_cost import BRUTE_FORCE_COST, SEGMENT_JOIN_COST, GuessModel

GUESS_MODEL = GuessModel(["house", "summer", "horse"])
HEX = "0f3a9c7be1d24865a0b7c3e9"


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("Summer1987", ["word", "date"]),
        ("p@ssw0rd", ["word"]),
        ("24.12.1999house", ["date", "word"]),
        ("x7x7x7x7x7", ["repeat"]),
        ("horsehorsehorse", ["repeat"]),
        ("sdfghjkl", ["walk"]),
        ("k9Lq2house", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_segments_value_into_expected_patterns(value, kinds):
    assert [segment.kind for segment in GUESS_MODEL.segmentation(value)] == kinds


def test_segmentation_has_minimum_cost():
    rng = random.Random(1)
    for _ in range(200):
        value = "".join(
            rng.choices(
                ["House", "2001", "asdf", "zz", "k", "9!", "0102", "horse", "qaz"], k=4
            )
        )
        patterns = list(GUESS_MODEL.patterns(value))

        @cache
        def compute_min_cost(start: int) -> float:
            candidates = [
                (end, (end - start) * BRUTE_FORCE_COST)
                for end in range(start + 1, len(value) + 1)
            ]
            candidates += [
                (pattern.end, pattern.cost)
                for pattern in patterns
                if pattern.start == start
            ]
            return min(
                (
                    cost + SEGMENT_JOIN_COST + compute_min_cost(end)
                    for end, cost in candidates
                ),
                default=-SEGMENT_JOIN_COST,
            )

        assert GUESS_MODEL.cost(value) == pytest.approx(compute_min_cost(0))
