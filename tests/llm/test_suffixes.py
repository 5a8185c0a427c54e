"""Longest previous factors against a search of every earlier place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stationstats.llm.suffixes import nearest_smaller, previous_factors


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 64, 201])
def test_nearest_smaller_value_to_the_left(n):
    values = np.random.default_rng(n).permutation(n)
    expected = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(n)]
    assert nearest_smaller(values).tolist() == expected


def test_rising_and_falling_values():
    assert nearest_smaller(np.arange(100)).tolist() == list(range(-1, 99))
    assert nearest_smaller(np.arange(100)[::-1]).tolist() == [-1] * 100
    assert nearest_smaller(np.append(np.arange(1, 100), 0))[-1] == -1


@pytest.mark.parametrize("length", [8, 20, 100])
@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc\xff\x00"])
def test_previous_factors_equal_a_search_of_all_earlier_starts(length, letters):
    rng = random.Random(len(letters) * length)
    texts = [bytes(rng.choices(letters, k=rng.randint(length, 3 * length))) for _ in range(5)]
    texts += [texts[1], texts[0][3:] + texts[2]]
    kinds = [0, 0, 0, 1, 1, 1, 2]
    groups = np.repeat(kinds, [len(t) for t in texts])
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([np.arange(end - len(t), end - length + 1) for t, end in zip(texts, ends, strict=True)])
    data = b"".join(texts)

    def shared(a, b):
        return next((k for k in range(length) if data[a + k] != data[b + k]), length)

    expected = [max((shared(a, b) for b in starts[:i] if groups[a] == groups[b]), default=0) for i, a in enumerate(starts)]
    assert previous_factors(np.frombuffer(data, np.uint8), groups, starts, length).tolist() == expected


def test_no_starts():
    assert len(previous_factors(np.empty(0, np.uint8), np.empty(0, int), np.empty(0, int), 100)) == 0
