"""Simple-8b: pack unsigned integers into 64-bit words.

The top 4 bits of a word select how many values of equal width share its other
60 bits. Values are packed in blocks of ``BLOCK``; each block starts at a word
of its own, so blocks can be read alone and all words of one selector are
decoded together. Selector 0 marks an escape: a value of over 60 bits, held in
the list of exceptions at the index in the word.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word, by selector.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAYLOAD = np.uint64((1 << 60) - 1)


#: Bits of each 16-bit value.
_BITS = np.ceil(np.log2(np.arange(1 << 16) + 1)).astype(np.uint8)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    bits = _BITS[values & np.uint64(0xFFFF)]
    for part in range(1, 4 if values.max(initial=0) > 0xFFFF else 0):
        high = (values >> np.uint64(16 * part)) & np.uint64(0xFFFF)
        bits = np.where(high > 0, _BITS[high] + np.uint8(16 * part), bits)
    return bits


def _selectors(bits: np.ndarray) -> np.ndarray:
    """The selector that packs most values, for a word starting at each position of each block."""
    widest, chosen = {1: bits}, np.where(bits > 60, 0, 14).astype(np.uint8)
    for selector in range(13, 0, -1):
        n = int(COUNTS[selector])
        k = max(m for m in widest if m < n and 2 * m >= n)
        most = widest[k].copy()  # widest of the n values from here on, out of two runs of k
        np.maximum(most[:, : k - n], widest[k][:, n - k :], out=most[:, : k - n])
        widest[n] = most
        chosen[most <= 60 // n] = selector
    return chosen


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the exceptions."""
    values = np.asarray(values).astype(np.uint64)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(values)] = values
    grid = np.zeros((blocks, BLOCK + 60), np.uint64)  # zeros after each block fill its last word
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    chosen = _selectors(_bit_lengths(grid))
    flat, selectors, width = grid.ravel(), chosen.ravel(), grid.shape[1]
    opens = np.zeros(len(flat), bool)
    at = np.arange(blocks) * width
    end = at + BLOCK
    while len(at):  # the next word of every unfinished block
        opens[at] = True
        at = at + COUNTS[selectors[at]]
        unfinished = at < end
        at, end = at[unfinished], end[unfinished]
    first = np.flatnonzero(opens)
    selector = selectors[first]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(1, len(COUNTS)):
        own = np.flatnonzero(selector == s)
        if len(own):
            at, packed = first[own], words[own]
            for j in range(COUNTS[s]):
                packed |= flat[at + j] << np.uint64(j * (60 // int(COUNTS[s])))
            words[own] = packed
    escaped = np.flatnonzero(selector == 0)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(first, np.arange(blocks) * width).astype(np.int32), flat[first[escaped]]


def unpack(words: np.ndarray, block_starts: np.ndarray, exceptions: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that :func:`pack` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    sizes = np.diff(np.append(block_starts, len(words)))
    before = ends[block_starts] - COUNTS[selector[block_starts]] if len(words) else np.zeros(0, np.int64)
    block = np.repeat(np.arange(len(block_starts)), sizes)
    at = ends - COUNTS[selector] - before[block] + block * (BLOCK + 60)
    out = np.zeros(len(block_starts) * (BLOCK + 60), np.uint64)
    payload = words & PAYLOAD
    for s in range(1, len(COUNTS)):
        own = np.flatnonzero(selector == s)
        width = 60 // int(COUNTS[s])
        for j in range(COUNTS[s] if len(own) else 0):
            out[at[own] + j] = (payload[own] >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    escaped = selector == 0
    out[at[escaped]] = exceptions[payload[escaped].astype(np.int64)]
    return out.reshape(-1, BLOCK + 60)[:, :BLOCK].ravel()[:count]
