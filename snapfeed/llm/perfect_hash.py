"""Minimal perfect hashing of distinct 64-bit keys: n keys get the slots 0 to n - 1."""

from __future__ import annotations

import numpy as np


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each key, drawn anew on each level."""
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Levels of bits: a key's slot is the rank of the first bit set at its place.

    A key settles on the first level where it has its place to itself; the
    others go on to the next one. ``levels`` holds the size of each level and
    ``bits`` all their bits, end to end.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self._rank = np.cumsum(bits, dtype=np.int64)

    @classmethod
    def of(cls, keys: np.ndarray, room: float = 2.0) -> PerfectHash:
        """The hash of distinct keys; more ``room`` takes more bits and fewer levels."""
        levels, bits = [], [np.zeros(0, bool)]
        while len(keys):
            levels.append(int(room * len(keys)) + 1)
            place = _places(keys, len(levels), levels[-1])
            bits.append(np.bincount(place, minlength=levels[-1]) == 1)
            keys = keys[~bits[-1][place]]
        return cls(np.array(levels, np.int64), np.concatenate(bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; one that the hash wasn't made for gets any slot or -1, so compare stored keys."""
        slots, left, offset = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist(), 1):
            place = offset + _places(keys[left], level, size)
            settled = self.bits[place]
            slots[left[settled]] = self._rank[place[settled]] - 1
            left, offset = left[~settled], offset + size
        return slots
