"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in order.

    Larsson-Sadakane refinement: suffixes are sorted by eight bytes, then each
    group that is still tied is sorted by the rank of what follows, which
    doubles the sorted length in every pass.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(size, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + size]
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.zeros(size + 1, np.int64)  # the number of each suffix's group: its first place in the order; the end is 0
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0)) + 1
    sorted_to = 8
    while sorted_to <= size:
        single = new & np.append(new[1:], True)
        tied = np.flatnonzero(~single)
        if not len(tied):
            break
        starts = order[tied]
        follow = rank[np.minimum(starts + sorted_to, size)]
        key = rank[starts] * (size + 1) + follow
        turn = np.argsort(key, kind="stable")
        order[tied] = starts[turn]
        key = key[turn]
        new[tied] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0)) + 1
        sorted_to *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, lane: int = 256) -> np.ndarray:
    """Length, up to ``most``, that each suffix shares with the one before it in ``order``.

    Kasai's method: from one text position to the next the length drops by one
    at most, so little is compared anew.  The text is cut into lanes that
    advance side by side.
    """
    size = len(text)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(size, np.int64)
    padded = np.concatenate([text.astype(np.int16), np.full(most + 1, -1, np.int16)])
    at = np.arange(0, size, lane)
    length = np.zeros(len(at), np.int64)
    for _ in range(lane):
        other = before[at]
        length = np.where(other < 0, 0, np.maximum(length - 1, 0))
        active = np.flatnonzero((other >= 0) & (length < most))
        while len(active):
            a, b, n = at[active], other[active], length[active]
            left, right = padded[a + n], padded[b + n]
            active = active[(left == right) & (left >= 0)]
            length[active] += 1
            active = active[length[active] < most]
        shared[at] = length
        at = at + 1
        inside = at < size
        at, length = at[inside], length[inside]
    return shared[order]
