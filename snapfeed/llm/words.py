"""Words and word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The hash of each word, computed when first asked for."""

    def __init__(self, limit: int = 200_000):
        self._limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self._limit:
            self.clear()
        self[word] = h = xxh3_64_intdigest(word)
        return h

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in lower case, and where each text's words start (and the last end)."""
        words = [WORD.findall(t.lower()) for t in texts]
        starts = np.cumsum([0, *map(len, words)])
        return np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.uint64, int(starts[-1])), starts


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on; runs that cross texts must be left out by the caller."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i : len(words) - size + 1 + i]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed
