"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked through BK-trees.

Fingerprints are cut into ``max_distance + 2`` blocks. Two within the distance
agree on at least two blocks, so there is a shard for each pair of blocks and
each pair of values, with a BK-tree of its own, and a fingerprint visits only
the shards that can hold its neighbours.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapfeed.llm.arrow import add_from_text, whole_groups
from snapfeed.llm.bk_tree import BKTree
from snapfeed.llm.components import connected_components
from snapfeed.llm.hot_groups import spread_groups
from snapfeed.session import materialize, run_folder

SEED = 42
_STEP = 1 << 15


def text_fingerprint(texts: list[str], shingle: int) -> np.ndarray:
    """The SimHash of each text: bit i is 1 if it is set in over half the hashes of its word shingles.

    Words are runs of bytes other than ASCII white space, A-Z in lower case.
    Fewer than ``shingle`` words make one shingle; no word gives zero.
    """
    hashes, sizes = [], []
    for text in texts:
        words = text.encode().lower().split()
        runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
        own = [xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)] if words else [0]
        hashes.append(np.array(own, np.uint64))
        sizes.append(len(own))
    flat = np.concatenate(hashes)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    ones = np.zeros((len(texts), 64), np.int64)
    for low in range(0, len(flat), _STEP):
        first = np.searchsorted(starts, low, side="right") - 1
        last = np.searchsorted(starts, low + _STEP)
        at = np.maximum(starts[first:last] - low, 0)
        bits = np.unpackbits(flat[low : low + _STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[first:last] += np.add.reduceat(bits, at, axis=0, dtype=np.int32)
    set_bits = 2 * ones > np.array(sizes)[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``df`` with ``fingerprint`` (long, the 64 bits); a null text counts as empty."""

    def start():
        return lambda texts: [pa.array(text_fingerprint(texts, shingle).view(np.int64))]

    return add_from_text(df, text, "fingerprint bigint", start)


def _shard_masks(max_distance: int) -> list[int]:
    """For each pair of blocks, the bits of both, as a signed 64-bit number."""
    edges = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def links(distinct: DataFrame, max_distance: int = 4, tree_size: int = 20_000) -> DataFrame:
    """Links (a, b) between distinct fingerprints of at most ``max_distance`` differing bits.

    They connect exactly the fingerprints that all such links would connect,
    without listing every pair. A shard of over ``tree_size`` fingerprints is
    spread over several trees in which every two still meet.
    """
    shards = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_shard_masks(max_distance))])
    rows = distinct.select("fingerprint", F.explode(shards).alias("s")).select("s.*", "fingerprint")
    keys = ["blocks", "bits", "part"]

    def run(batches):
        for table, starts in whole_groups(batches, keys):
            values = table.column("fingerprint").to_numpy().view(np.uint64).tolist()
            found = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if b - a > 1:
                    tree = BKTree(max_distance)
                    found += [(v, w) for v in values[a:b] for w in tree.add(v)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    spread = spread_groups(rows, ["blocks", "bits"], "fingerprint", tree_size).select(*keys, "fingerprint")
    return spread.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, b bigint")


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document of ``df``.

    ``component_id`` is the smallest document id reachable over fingerprints
    that differ in at most ``max_distance`` bits, the document's own included.
    Null texts count as empty ones, and all empty texts have the same
    fingerprint. A null id never names a component that holds another id.
    """
    spark = df.sparkSession
    docs = fingerprints(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle).drop("text")
    docs = materialize(docs, run_folder(spark, "fingerprints"))
    distinct = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = materialize(distinct, run_folder(spark, "distinct_fingerprints"))
    groups = connected_components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written first: Spark then knows its size and may split a fingerprint that many documents share.
    classes = materialize(named.join(smallest.hint("rebalance"), "component").select("fingerprint", "component_id"), run_folder(spark, "fingerprint_classes"))
    return docs.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hexadecimal and the group of near copies it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
