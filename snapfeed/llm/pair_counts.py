"""How many documents hold each pair of ids, kept as dense vectors behind minimal perfect hashes.

Pairs are dealt into shards by their first id, so what a shard can hold is
bounded by the two vocabularies and not by the corpus. Each shard has a perfect
hash of its distinct pairs and the pairs themselves in hash order, to verify
what is looked up. Counts are vectors in the same order, summed in a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.perfect_hash import PerfectHash
from snapfeed.session import materialize

SHARDS = 128
#: Sources that one task counts or answers at a time, and vectors that it adds up.
BUNDLE, FAN = 128, 16
LINKS = "array<struct<shard:int,pairs:array<bigint>,documents:array<int>>>"
_HASH = "shard int, levels binary, bits binary, pairs binary"


def by_shard(pairs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings pairs (first id times ``width`` plus second id) together by shard, and where each shard starts (and the last ends)."""
    shard = pairs // width % SHARDS
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(SHARDS + 1))


def _each_row(df: DataFrame, work: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """``df`` with each row replaced by those that ``work`` gives; binary columns come as bytes, the others as Arrow values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: c[i].as_py() if pa.types.is_binary(c.type) or pa.types.is_integer(c.type) else c[i].values for n, c in zip(batch.schema.names, batch.columns)}
                for made in work(row):
                    yield pa.RecordBatch.from_pydict({n: pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int32()) for n, v in made.items()})

    return df.mapInArrow(run, schema)


def _hash(row: dict) -> Iterator[dict]:
    pairs = row["pairs"].to_numpy()
    made = PerfectHash.of(pairs)
    ordered = np.empty_like(pairs)
    ordered[made.slots(pairs)] = pairs
    yield {"shard": row["shard"], "levels": made.levels.tobytes(), "bits": made.bits.tobytes(), "pairs": ordered.tobytes()}


def _slots(row: dict) -> np.ndarray:
    """The slot of each pair that a bundle asks for, -1 for pairs that the shard doesn't hold."""
    asked, held = row["asked"].field("pairs").flatten().to_numpy(), np.frombuffer(row["pairs"], np.int64)
    slots = PerfectHash(np.frombuffer(row["levels"], np.int64), np.frombuffer(row["bits"], bool)).slots(asked)
    return np.where(held[slots] == asked, slots, -1)


def _count(row: dict) -> Iterator[dict]:
    slots, counts = _slots(row), np.zeros(len(row["pairs"]) // 8, np.int64)
    np.add.at(counts, slots, row["asked"].field("documents").flatten().to_numpy())
    yield {"shard": row["shard"], "bundle": row["bundle"], "counts": counts.tobytes()}


def _add(row: dict) -> Iterator[dict]:
    total = sum(np.frombuffer(v, np.int64) for v in row["vectors"].to_pylist())
    yield {"shard": row["shard"], "bundle": row["bundle"], "counts": total.tobytes()}


def _answer(row: dict) -> Iterator[dict]:
    slots, asked = _slots(row), row["asked"]
    counts = np.where(slots >= 0, np.frombuffer(row["counts"], np.int64)[slots], 0)
    best = (slots >= 0) & np.frombuffer(row["best"], bool)[slots]
    ends = np.cumsum([0, *asked.field("pairs").value_lengths().to_pylist()])
    for part, number, a, b in zip(asked.field("part").to_pylist(), asked.field("slice").to_pylist(), ends[:-1], ends[1:]):
        yield {"part": part, "slice": number, "shard": row["shard"], **{name: zstandard.compress(v[a:b].tobytes(), 1) for name, v in (("counts", counts), ("best", best))}}


def count_pairs(slices: DataFrame, width: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Sum up the ``links`` (see :data:`LINKS`) of all slices, known by ``part`` and ``slice``.

    Returns the table of all pairs (see :func:`list_pairs`), and for each slice
    the ``answers``: per shard, the count of each of its pairs in the given
    order, and whether that is the highest count of the pair's first id, both
    compressed.
    """

    def mark_best(row: dict) -> Iterator[dict]:
        counts = np.frombuffer(row["counts"], np.int64)
        _, first = np.unique(np.frombuffer(row["pairs"], np.int64) // width, return_inverse=True)
        highest = np.zeros(len(counts), np.int64)
        np.maximum.at(highest, first, counts)
        yield {**row, "best": (counts == highest[first]).tobytes()}

    asked = slices.select("part", "slice", F.inline("links")).filter(F.size("pairs") > 0)
    distinct = asked.select("shard", F.explode("pairs").alias("pair")).distinct()
    hashes = _each_row(distinct.groupBy("shard").agg(F.collect_list("pair").alias("pairs")), _hash, _HASH)
    hashes = materialize(hashes, f"{folder}/hashes")
    bundles = -(-slices.count() // BUNDLE) or 1
    bundle = F.pmod(F.xxhash64("part", "slice"), F.lit(bundles)).cast("int").alias("bundle")
    bundled = asked.groupBy("shard", bundle).agg(F.collect_list(F.struct("part", "slice", "pairs", "documents")).alias("asked"))
    counts = _each_row(bundled.join(hashes, "shard"), _count, "shard int, bundle int, counts binary")
    while bundles > 1:
        bundles = -(-bundles // FAN)
        vectors = counts.groupBy("shard", (F.col("bundle") % bundles).alias("bundle")).agg(F.collect_list("counts").alias("vectors"))
        counts = _each_row(vectors, _add, "shard int, bundle int, counts binary")
    table = _each_row(hashes.join(counts.drop("bundle"), "shard"), mark_best, f"{_HASH}, counts binary, best binary")
    table = materialize(table, f"{folder}/pairs")
    answers = _each_row(bundled.join(table, "shard"), _answer, "part int, slice int, shard int, counts binary, best binary")
    return table, answers.groupBy("part", "slice").agg(F.collect_list(F.struct("shard", "counts", "best")).alias("answers"))


def list_pairs(table: DataFrame, width: int) -> DataFrame:
    """(a_id, b_id, documents): each linked pair of ids and how many documents hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
                a, b = np.divmod(np.frombuffer(pairs, np.int64), width)
                yield pa.RecordBatch.from_pydict({"a_id": a.astype(np.int32), "b_id": b.astype(np.int32), "documents": np.frombuffer(counts, np.int64)})

    return table.select("pairs", "counts").mapInArrow(run, "a_id int, b_id int, documents bigint")
