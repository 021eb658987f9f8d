"""Stretches of words that repeat with a period, such as looping phrases, found and cut to their first period.

A diagonal is a distance between equal words, and its match length grows as
long as each next word also has an earlier occurrence at that distance. A
frequent word has too many earlier occurrences to follow them all. So each
range of periods is searched with blocks of words instead of single ones:
within a run, the latest earlier occurrence of a block at least as long as the
period is exactly one period back. One occurrence per block is therefore
enough, and the work stays near n log n however often a word occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapfeed.llm.arrow import add_from_text

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def word_runs(words: np.ndarray, starts: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """Rows (start, length, period) of the runs in texts laid end to end, in order of start, then period.

    ``words`` holds a number for each word, ``starts`` where each text begins
    (and the last one ends). A run repeats with its smallest period, has at
    least ``least`` words and ``times`` periods, and can't be extended either way.
    """
    sizes = np.diff(starts)
    text_end = np.repeat(starts[1:], sizes)
    block = np.repeat(np.arange(len(sizes)), sizes) * (int(words.max(initial=0)) + 1) + words
    at, found, size = np.arange(len(words)), [], 1
    name = np.full(len(words), -1)
    # Blocks of ``size`` words find the periods over size / 2 and up to size.
    while len(at) and size // 2 * times < sizes.max():
        order = np.argsort(block, kind="stable")
        again = np.concatenate([[False], np.diff(block[order]) == 0])
        lag = np.zeros(len(words), np.int64)
        lag[at[order[again]]] = at[order[again]] - at[order[:-1][again[1:]]]
        lag[(lag <= size // 2) | (lag > size)] = 0
        # A diagonal goes on while neighbouring blocks have the same lag, and ends where it changes.
        edges = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        first, last = edges[:-1], edges[1:] - 1
        on = lag[first] > 0 if len(edges) else np.zeros(0, bool)
        first, last = first[on], last[on]
        period = lag[first]
        length = last + size - first + period
        long_enough = length >= np.maximum(least, times * period)
        found.append(np.stack([first - period, length, period], 1)[long_enough])
        # Only a block that occurs twice in its text can start a longer one that does.
        twice = again.copy()
        twice[:-1] |= again[1:]
        name[:] = -1
        name[at[order]] = np.where(twice, np.cumsum(~again), -1)
        at = at[order[twice]]
        at = np.sort(at[at + 2 * size <= text_end[at]])
        at = at[name[at + size] >= 0]
        block = name[at] * (len(words) + 1) + name[at + size]
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(df: DataFrame, text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """``df`` with ``runs`` (start and period in words, from 0) and ``collapsed``, the text without the repeats.

    Words are what ASCII white space separates, compared exactly. Of each run
    the first period stays; a word goes if any run holds it after that. The
    words left are joined by single spaces. Null, empty and blank texts have no
    runs and an empty ``collapsed``. Rows are independent: repeated rows and
    null ids stay as they are, and only columns named ``runs`` and
    ``collapsed`` are replaced.
    """

    def start():
        def work(texts: list[str]) -> list[pa.Array]:
            split = [t.encode().split() for t in texts]
            starts = np.cumsum([0, *map(len, split)])
            numbers: dict[bytes, int] = {}
            words = np.fromiter((numbers.setdefault(w, len(numbers)) for own in split for w in own), np.int64, int(starts[-1]))
            runs = word_runs(words, starts, least, times)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change) == 0
            collapsed = [
                b" ".join(own if kept[a:b].all() else [w for w, k in zip(own, kept[a:b]) if k]).decode()
                for own, a, b in zip(split, starts[:-1], starts[1:])
            ]
            per_text = np.searchsorted(runs[:, 0], starts)
            runs[:, 0] -= np.repeat(starts[:-1], np.diff(per_text))
            rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            return [pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), rows), pa.array(collapsed, pa.string())]

        return work

    return add_from_text(df, text, f"runs array<{RUN}>, collapsed string", start)
