"""Encode each distinct chunk of text once and join the ids back by position."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class _Rows(dict):
    """The table row of each chunk; an unknown chunk gets the next row and waits in ``new`` to be encoded."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = row = len(self)
        self.new.append(chunk)
        return row


class ChunkTable:
    """The distinct chunks met by one task, with their ids.

    ``encode`` turns a list of chunks into one id list each. The table is
    emptied once it holds ``limit`` chunks, so memory stays bounded whatever
    the texts hold; results do not depend on it.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 300_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._row = _Rows()
        self._ids = np.zeros(0, np.int32)
        self._start = np.zeros(1, np.int64)

    def _learn(self) -> None:
        ids = self._encode(self._row.new)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        self._ids = np.concatenate([self._ids, flat])
        self._start = np.concatenate([self._start, self._start[-1] + np.cumsum(sizes)])
        self._row.new = []

    def join(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as chunk lists: all ids in order, and each text's first position (and the end)."""
        if len(self._row) >= self._limit:
            self._clear()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        rows = np.fromiter(map(self._row.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if self._row.new:
            self._learn()
        sizes = self._start[rows + 1] - self._start[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(self._start[rows] - ends[:-1], sizes)
        where += np.arange(ends[-1])
        per_text = np.concatenate([[0], np.cumsum(counts)])
        return self._ids[where], ends[per_text]
