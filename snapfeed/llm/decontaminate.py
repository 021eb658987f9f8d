"""Benchmark decontamination: SimHash of item-sized windows, looked up in a multi-index of the items.

Each item has a fingerprint of its word shingles. A document's windows of the
same number of words get fingerprints too. Four blocks of 16 bits index the
items: two fingerprints within ``RADIUS`` bits differ in at most ``RADIUS // 4``
bits of some block, so looking up every block near the window's finds all items
within the radius. An exact weighted similarity of the shingles decides.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from snapfeed.llm.arrow import text_slices
from snapfeed.llm.words import WordHashes, shingles
from snapfeed.session import materialize, run_folder

SHINGLE = 5
RADIUS = 15
_BLOCKS = [np.uint64(16 * i) for i in range(4)]
_NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)], np.uint64)


def _majority(ones: np.ndarray, total: int) -> np.ndarray:
    """Fingerprints from how many of ``total`` shingles set each bit."""
    return np.packbits(2 * ones > total, axis=1, bitorder="little").view(np.uint64).ravel()


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


class ItemIndex:
    """Benchmark items by fingerprint, for one task.

    ``texts`` tells how many different texts of the whole benchmark hold a
    shingle, where it is more than one: such a shingle weighs less.
    """

    def __init__(self, items: list[tuple[int, str]], texts: dict[int, int]):
        hashes = WordHashes()
        own = [(item, hashes.of([text])[0]) for item, text in items]
        own = [(item, words) for item, words in own if len(words)]
        self.ids = np.array([item for item, _ in own], np.int64)
        self.length = np.array([len(words) for _, words in own])
        self.shingles = [shingles(words, min(SHINGLE, len(words))) for _, words in own]
        self.weight = {s: 1 / n for s, n in texts.items()}
        #: What a shingle weighs that the item does not hold: as much as the item's own on average.
        self.mean = [sum(self.weight.get(s, 1.0) for s in own.tolist()) / len(own) for own in self.shingles]
        self.known = {}  # by shingle size: the shingles of all items, sorted
        for size in np.unique(np.minimum(self.length, SHINGLE)).tolist():
            self.known[size] = np.unique(np.concatenate([s for s, n in zip(self.shingles, self.length) if min(n, SHINGLE) == size]))
        self.prints = np.concatenate([_majority(_bits(s).sum(0, dtype=np.int64)[None], len(s)) for s in self.shingles]) if own else np.zeros(0, np.uint64)
        self._near = []  # by block: items sorted by each value near their own, and where each value starts
        for shift in _BLOCKS:
            values = (((self.prints >> shift) & np.uint64(0xFFFF))[:, None] ^ _NEAR).astype(np.int64)
            order = np.argsort(values, axis=None, kind="stable")
            self._near.append((order // len(_NEAR), np.searchsorted(values.ravel()[order], np.arange((1 << 16) + 1))))

    def within(self, prints: np.ndarray) -> set[tuple[int, int]]:
        """(window, item) for every two fingerprints within the radius."""
        found = set()
        for shift, (items, starts) in zip(_BLOCKS, self._near):
            value = ((prints >> shift) & np.uint64(0xFFFF)).astype(np.int64)
            sizes = starts[value + 1] - starts[value]
            window = np.repeat(np.arange(len(prints)), sizes)
            ends = np.cumsum(sizes)
            item = items[np.arange(len(window)) + np.repeat(starts[value] - ends + sizes, sizes)]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            found.update(zip(window[close].tolist(), item[close].tolist()))
        return found

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's shingles and a window's, repeats counted."""
        a, b = Counter(self.shingles[item].tolist()), Counter(window.tolist())
        both, either = (sum(n * (self.weight.get(s, 1.0) if s in a else self.mean[item]) for s, n in c.items()) for c in (a & b, a | b))
        return both / either

    def matches(self, words: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """The best window of each item that reaches the similarity: (similarity, first word)."""
        best: dict[int, tuple[float, int]] = {}
        for size, known in self.known.items():
            own = shingles(words, size)
            held = np.flatnonzero(np.isin(own, known))
            if not len(held):
                continue
            # An item longer than the text is compared with the whole text.
            lengths = np.minimum(self.length, len(words))
            for length in np.unique(lengths[np.minimum(self.length, SHINGLE) == size]).tolist():
                span = length - size + 1  # shingles in a window
                near = np.zeros(len(own) + 1, np.int64)  # only windows that hold some item's shingle can match
                np.add.at(near, np.maximum(held - span + 1, 0), 1)
                np.add.at(near, held + 1, -1)
                at = np.flatnonzero(np.cumsum(near)[: max(len(own) - span + 1, 0)])
                for some in np.array_split(at, len(at) // 50_000 + 1):
                    if not len(some):
                        continue
                    low = some[0]
                    ones = np.cumsum(np.vstack([np.zeros((1, 64), np.int32), _bits(own[low : some[-1] + span])]), axis=0, dtype=np.int32)
                    prints = _majority(ones[some - low + span] - ones[some - low], span)
                    for window, item in self.within(prints):
                        if lengths[item] == length and min(self.length[item], SHINGLE) == size:
                            start = int(some[window])
                            alike = self.similarity(item, own[start : start + span])
                            if alike >= least and (alike, -start) > (best.get(item, (0.0, 0))[0], -best.get(item, (0.0, 0))[1]):
                                best[item] = (alike, start)
        return best


def _item_shingles(batches):
    """(slice, content, shingle) for each different shingle of an item; ``content`` is the hash of its words."""
    hashes = WordHashes()
    for batch in batches:
        for own, text in zip(batch.column("slice").to_pylist(), batch.column("text").to_pylist()):
            words, _ = hashes.of([text])
            if len(words):
                held = np.unique(shingles(words, min(SHINGLE, len(words)))).view(np.int64)
                content = np.full(len(held), xxh3_64_intdigest(words.tobytes()), np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), own, np.int32)), pa.array(content), pa.array(held)], names=["slice", "content", "shingle"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, most_items: int = 2_000) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for each benchmark item that a document holds.

    A document holds an item if a window as long as the item (or the whole
    document, if that is shorter) reaches the similarity ``least`` on shingles of five words (of all words, for a shorter
    item), letter case and punctuation aside. Null or wordless texts match
    nothing; repeated rows match alike. The benchmark is sent to the tasks in
    slices of about ``most_items`` items, each with a pass over the documents,
    so that a task's index stays small.
    """
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    slices = -(-items.count() // most_items) or 1
    items = items.withColumn("slice", F.pmod(F.xxhash64("item_id"), F.lit(slices)).cast("int"))
    held = items.select("slice", "text").mapInArrow(_item_shingles, "slice int, content bigint, shingle bigint")
    texts = held.select("content", "shingle").distinct().groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    texts = materialize(held.select("slice", "shingle").distinct().join(texts, "shingle"), run_folder(docs.sparkSession, "benchmark_shingles"))

    def search(own: list[tuple[int, str]], shared: dict[int, int]):
        def run(batches):
            index, hashes = ItemIndex(own, shared), WordHashes()
            filters = {size: np.bincount((known >> np.uint64(44)).astype(np.int64), minlength=1 << 20) > 0 for size, known in index.known.items()}
            for batch in batches:
                for rows in text_slices(batch, "text"):
                    words, starts = hashes.of([t or "" for t in rows.column("text").to_pylist()])
                    hit = np.zeros(len(words) + 1, np.int64)
                    for size, known in index.known.items():
                        all_ = shingles(words, size)
                        some = np.flatnonzero(filters[size][(all_ >> np.uint64(44)).astype(np.int64)])
                        hit[some[np.isin(all_[some], known)]] = 1
                    held = np.concatenate([[0], np.cumsum(hit)])
                    ids, found = rows.column("doc_id").to_pylist(), []
                    for i in np.flatnonzero(held[starts[1:]] > held[starts[:-1]]).tolist():
                        for item, (alike, at) in index.matches(words[starts[i] : starts[i + 1]], least).items():
                            found.append((ids[i], int(index.ids[item]), alike, at))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64(), pa.int32()))], names=["doc_id", "item_id", "similarity", "first_word"])

        return run

    found = None
    for k in range(slices):
        own = [tuple(r) for r in items.filter(F.col("slice") == k).select("item_id", "text").collect()]
        shared = {r.shingle & (2**64 - 1): r.n for r in texts.filter(F.col("slice") == k).collect()}
        some = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search(own, shared), "doc_id bigint, item_id bigint, similarity double, first_word int")
        found = some if found is None else found.union(some)
    return found


def document_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the similarity and the place of the best window."""
    return benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
