"""Word-shingle sets of texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Remembers the hash of each word; forgets all when ``most`` are held."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A-Z is lower-cased; words are separated by ASCII white space.  A shorter text is one
    shingle, a text without words none.
    """
    said = (text or "").encode().lower().split()
    if not said:
        return np.empty(0, np.uint64)
    one = np.array([hashes[w] for w in said], np.uint64)
    size = min(words, len(one))
    total = np.full(len(one) - size + 1, np.uint64(size))
    for i in range(size):
        total = mix(total * STEP + one[i : len(one) - size + 1 + i])
    return np.unique(total)
