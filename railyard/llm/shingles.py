"""Distinct word shingles of texts as 64-bit codes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256)
LOWER[65:91] += 32
SIGNS = np.random.default_rng(2024).integers(1, 1 << 63, 256).astype(np.uint64)[LOWER]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of each position, modulo 2 ** 64."""
    near, far = np.full(4096, base, np.uint64), np.full(size // 4096 + 1, pow(base, 4096, 1 << 64), np.uint64)
    near[0] = far[0] = 1
    return np.multiply.outer(np.multiply.accumulate(far), np.multiply.accumulate(near)).ravel()[:size]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in a row, A-Z taken as a-z, and the words per text; words lie between ASCII white space."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    base = int(ODD)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(SIGNS[data] * powers(base, len(data)), dtype=np.uint64)])
    codes = (total[ends] - total[starts]) * powers(pow(base, -1, 1 << 64), len(data))[starts]
    return mixed(codes), np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingles of ``words`` words of each text.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    codes, lengths = word_codes(texts)
    joined = codes.copy()
    for k in range(1, words):
        joined[:-k or None] = mixed(joined[:-k or None] * ODD + codes[k:]) if len(codes) > k else joined[:-k or None]
    found, at = [], 0
    for n in lengths:
        if n >= words:
            found.append(np.unique(joined[at:at + n - words + 1]))
        elif n:
            whole = codes[at:at + 1]
            for k in range(1, n):
                whole = mixed(whole * ODD + codes[at + k:at + k + 1])
            found.append(mixed(whole + np.uint64(n)))
        else:
            found.append(codes[:0])
        at += n
    return found
