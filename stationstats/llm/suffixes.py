"""Longest previous factors: how much of the text at each place already stands at an earlier place."""

from __future__ import annotations

import numpy as np


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the place of the nearest smaller value before it, or -1.

    All values climb a tree of minima together until a branch to their left
    holds a smaller one, and then go down in that branch.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append(np.minimum(last[::2], np.append(last[1::2], last[-1:]) if len(last) % 2 else last[1::2]))
    found = np.full(len(values), -1)
    node = rows = np.arange(len(values))
    for height, least in enumerate(levels):
        smaller = (node % 2 == 1) & (least[node - 1] < values[rows])
        at, settled = node[smaller] - 1, rows[smaller]
        for below in reversed(levels[:height]):
            at = 2 * at + (below[2 * at + 1] < values[settled])
        found[settled] = at
        node, rows = node[~smaller] // 2, rows[~smaller]
    return found


def _shared_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes agree from places ``a`` and ``b`` on, up to ``length``; ``words`` has the eight bytes at each place."""
    shared = np.full(len(a), length)
    rows = np.arange(len(a))
    for ahead in [*range(0, length - 8, 8), length - 8]:
        differ = words[a[rows] + ahead] ^ words[b[rows] + ahead]
        ends = differ != 0
        shared[rows[ends]] = ahead + 8 - np.searchsorted(np.uint64(1) << np.arange(0, 64, 8, np.uint64), differ[ends], "right")
        rows = rows[~ends]
    return shared


def previous_factors(data: np.ndarray, groups: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, the most bytes from there on, up to ``length``, that also begin at an earlier start of its group.

    ``groups`` has a group number for every byte of ``data``; ``starts`` rise
    and have ``length`` bytes (8 or more) after them.  Suffixes are put in
    order by their first ``length`` bytes with prefix doubling.  The longest
    earlier match of a suffix is then one of two: the nearest suffix before it
    in this order that starts earlier, or the nearest one after it.
    """
    if not len(starts):
        return starts
    words = np.ndarray(len(data) - 7, ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    rank, width = np.unique(words, return_inverse=True)[1], 8
    while width < length:
        ahead = min(width, length - width)
        rank = np.unique(rank[:-ahead] * np.int64(len(data)) + rank[ahead:], return_inverse=True)[1]
        width += ahead
    order = np.argsort(groups[starts] * np.int64(len(data)) + rank[starts], kind="stable")
    at, longest = starts[order], np.zeros(len(starts), np.int64)
    for near in (nearest_smaller(at), len(at) - 1 - nearest_smaller(at[::-1])[::-1]):
        rows = np.nonzero((near >= 0) & (near < len(at)))[0]
        rows = rows[groups[at[rows]] == groups[at[near[rows]]]]
        found = order[rows]
        longest[found] = np.maximum(longest[found], _shared_bytes(words, at[rows], at[near[rows]], length))
    return longest
