"""Hashes of words and of word shingles, computed on whole texts with NumPy.

Words are the runs between blanks and ASCII control spaces, with A-Z lowered.
A shingle is a run of ``WORDS`` words; a text with fewer words is one shingle.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"

_rng = np.random.default_rng(5)
_BASE = int(_rng.integers(1 << 62)) | 1
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_PLACE = _rng.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.ones((2, max(n, 1 << 16)), dtype=np.uint64)
        steps[:, 1:] = [[_BASE], [pow(_BASE, -1, 1 << 64)]]
        _powers, _inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers, _inverses


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of UTF-8 ``data``."""
    edges = np.flatnonzero(np.diff(_IS_WORD[data].astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers[:len(data)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * inverses[starts])


def combine_words(words: np.ndarray) -> np.ndarray:
    """Shingle hashes in text order; empty without words."""
    n = len(words)
    if not n:
        return words
    if n < WORDS:
        return scramble((words * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
    total = words[:n - WORDS + 1] * _PLACE[0]
    for k in range(1, WORDS):
        total += words[k:n - WORDS + 1 + k] * _PLACE[k]
    return scramble(total)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    return np.unique(combine_words(word_hashes(data, *word_spans(data))))
