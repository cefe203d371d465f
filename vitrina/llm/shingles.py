"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    factor, half = np.uint64(0xD6E8FEB86659FD93), np.uint64(32)
    x = x ^ x >> half
    for _ in range(2):  # in place: new memory would cost more than the arithmetic
        x *= factor
        x ^= x >> half
    return x


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of a UTF-8 text, A-Z in lower case.

    Words are split at ASCII white space. A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        shingles = mixed(shingles ^ hashes[k:len(words) - size + 1 + k])
    return np.unique(shingles)
