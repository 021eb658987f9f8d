"""Embedding near-duplicates by counting collisions of one-dimensional projections.

Two near vectors lie close on almost every random direction. Vectors meet in
cells of a few directions each; within a cell they are sorted along one
direction, and a window around each vector counts on how many of all directions
the others lie near it. Pairs that reach a count set for the wanted recall are
verified with their exact cosine.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.arrow import whole_groups
from snapfeed.llm.components import connected_components
from snapfeed.llm.hot_groups import spread_groups
from snapfeed.session import materialize, run_folder

#: Tables of cells, directions of a table, and a cell's width along each.
TABLES, DIRECTIONS, WIDTH = 12, 5, 1.6
#: Half of the window around a vector, on every direction.
WINDOW = 0.6


@lru_cache(maxsize=4)
def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(size)
    return random.normal(size=(size, TABLES * DIRECTIONS)), random.uniform(0, WIDTH, TABLES * DIRECTIONS)


def _cells(places: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The cell of each vector in each table, as one number."""
    steps = np.floor((places + shifts) / WIDTH).astype(np.int64).reshape(len(places), TABLES, DIRECTIONS)
    return (steps + 64) @ (np.int64(128) ** np.arange(DIRECTIONS))


def least_collisions(cosine: float, recall: float = 0.999) -> int:
    """The highest count that a pair of this cosine still reaches with the wanted probability."""
    near, n = erf(WINDOW / sqrt(2 * (2 - 2 * cosine))) if cosine < 1 else 1.0, TABLES * DIRECTIONS
    missed = 0.0
    for count in range(n + 1):
        missed += comb(n, count) * near**count * (1 - near) ** (n - count)
        if missed > 1 - recall:
            return count
    return n


def _pairs(vectors: np.ndarray, chunk: np.ndarray, table: int, mixed: bool, cosine: float, block: int = 512):
    """Index pairs (i, j) of one cell with at least this cosine, each pair in the first table that holds it."""
    directions, shifts = _directions(vectors.shape[1])
    places = vectors @ directions
    order = np.argsort(places[:, table * DIRECTIONS])
    vectors, places, chunk = vectors[order], places[order].astype(np.float32), chunk[order]
    cells, along, needed = _cells(vectors @ directions, shifts), places[:, table * DIRECTIONS], least_collisions(cosine)
    for low in range(0, len(vectors), block):
        high = min(low + block, len(vectors))
        end = int(np.searchsorted(along, along[high - 1] + 2 * WINDOW, side="right"))
        for start in range(low, end, 4096):
            stop = min(start + 4096, end)
            count = np.zeros((high - low, stop - start), np.uint8)
            for p in places.T:
                count += np.abs(p[low:high, None] - p[None, start:stop]) <= WINDOW
            i, j = np.nonzero(count >= needed)
            i, j = i + low, j + start
            keep = (i < j) & ((chunk[i] != chunk[j]) | (not mixed)) & (cells[i, :table] != cells[j, :table]).all(1)
            i, j = i[keep], j[keep]
            near = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine
            yield order[i[near]], order[j[near]]


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of the linked members i and j in place; ``root`` leads each member to one of its group."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def near_vectors(df: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding", cell_size: int = 4_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each vector of ``df``.

    ``n_links`` counts the other rows found with at least this cosine (in double
    precision), ``component_id`` is the smallest id reachable over them, and
    ``kept`` marks the vector of that id. Vectors that are null, zero, or hold
    null or non-finite numbers link with nothing. Repeated vectors link like
    any others. All vectors need the same size. A cell of over ``cell_size``
    vectors is spread over several tasks.
    """
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    usable = rows.withColumn("length", length).filter("length > 0 and length < double('infinity') and vec_id is not null")

    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.stack([v.values.to_numpy() for v in batch.column("vector")]) / batch.column("length").to_numpy()[:, None]
            directions, shifts = _directions(vectors.shape[1])
            cells = _cells(vectors @ directions, shifts)
            for t in range(TABLES):
                raw = pa.array([v.tobytes() for v in vectors], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(vectors), t, np.int32)), pa.array(cells[:, t]), batch.column("vec_id"), raw], names=["table", "cell", "vec_id", "vector"])

    placed = usable.select("vec_id", "vector", "length").mapInArrow(place, "table int, cell bigint, vec_id bigint, vector binary")
    keys = ["table", "cell", "part"]
    spread = spread_groups(placed, ["table", "cell"], "vec_id", cell_size)

    def link(batches):
        for table, starts in whole_groups(batches, keys):
            ids, chunk, of, part = (table.column(c).to_numpy() for c in ("vec_id", "own", "table", "part"))
            raw = table.column("vector").to_pylist()
            for a, b in zip(starts[:-1], starts[1:]):
                vectors = np.frombuffer(b"".join(raw[a:b]), np.float64).reshape(b - a, -1)
                links, root, least = np.zeros(b - a, np.int64), np.arange(b - a), ids[a:b].copy()
                for i, j in _pairs(vectors, chunk[a:b], int(of[a]), part[a] >= 0, cosine):
                    links += np.bincount(i, minlength=b - a) + np.bincount(j, minlength=b - a)
                    _merge(root, i, j)
                # Links to the smallest id of each group connect all that the pairs connect.
                np.minimum.at(least, root, ids[a:b])
                least, some = least[root], links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][some]), pa.array(links[some]), pa.array(least[some])], names=["vec_id", "n", "least"])

    # In a part of two chunks, only pairs across them count: those within one have a part of their own.
    found = spread.select(*keys, "own", "vec_id", "vector").repartition(*keys).sortWithinPartitions(*keys)
    found = materialize(found.mapInArrow(link, "vec_id bigint, n bigint, least bigint"), run_folder(df.sparkSession, "vector_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    named = rows.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its near-duplicates counted and grouped."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
