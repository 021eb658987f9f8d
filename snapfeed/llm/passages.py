"""Passages that repeat across documents, by the MinHash of every run of words.

Two passages that are alike have a run of equal words in common. The smallest
hash among the shingles of a run is the same wherever the run stands, so equal
values, the anchors, mark the places where runs may repeat. Each document that
holds a run is compared with the first one that does: the words around it are
laid on each other, which gives the passage its true ends, and the exact Jaccard
similarity of the whole passage decides. Alike passages form components, of
which the first occurrence stays.

Texts are read once: their words are kept as hashes in small blocks, and only
the blocks around common runs are looked up again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.llm.arrow import text_slices, whole_groups
from snapfeed.llm.components import connected_components
from snapfeed.llm.words import WordHashes, shingles
from snapfeed.session import discard, materialize, run_folder

SHINGLE = 5
#: Words of a shingle whose hash stands for a run. Longer ones are rarer by chance, but more of them must be kept.
ANCHOR = 8
#: Words in a block of hashes.
BLOCK = 64
#: How far a passage is followed beyond the outermost runs it has in common.
MARGIN = 48


def common_run(least: float, least_words: int) -> int:
    """How many equal words in a row any two passages have in common that are this alike and this long.

    A differing word breaks ``SHINGLE`` shingles, so a passage with one has at
    least ``whole`` shingles, and the longer of its two parts half of the rest.
    More differing words need a passage that is longer still.
    """
    whole = SHINGLE * (1 + least) / (1 - least) if least < 1 else float("inf")
    return max(ANCHOR, int(min(least_words, (whole + SHINGLE - 2) / 2)))


def _over_neighbours(pick: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (the smaller or larger of two) over every ``size`` neighbouring values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values, reach = pick(values[:-step], values[step:]), reach + step
    return values


def anchors(words: np.ndarray, starts: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of the shingles that have the smallest hash in some run of ``run`` words, given where each text starts (and the last ends)."""
    if len(words) < run:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, span = shingles(words, ANCHOR), run - ANCHOR + 1
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    smallest = np.where(text[: len(text) - run + 1] == text[run - 1 :], _over_neighbours(np.minimum, hashes, span), np.uint64(0))
    places = np.flatnonzero(hashes == _over_neighbours(np.maximum, np.pad(smallest, span - 1), span))
    return hashes[places], places


def alike_ranges(one: np.ndarray, two: np.ndarray, least: float, least_words: int) -> list[tuple[int, int]]:
    """Ranges of at least ``least_words`` words in which two word sequences of equal length, laid on each other, are alike.

    Common stretches are joined over differing words as long as the Jaccard
    similarity of the joined range, over its shingles with repeats, stays at
    ``least`` or more.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[False], one == two, [False]])))
    found: list[tuple[int, int, int]] = []  # start, end, common shingles
    for a, b in edges.reshape(-1, 2).tolist():
        common = b - a - SHINGLE + 1
        if common < 1:
            continue
        while found:
            start, _, before = found[-1]
            both, each = before + common, b - start - SHINGLE + 1
            if both < least * (2 * each - both):
                break
            a, common = start, both
            found.pop()
        found.append((a, b, common))
    return [(a, b) for a, b, _ in found if b - a >= least_words]


def _contexts(words: np.ndarray, starts: np.ndarray, at: np.ndarray, text: np.ndarray, run: int) -> np.ndarray:
    """The hash of all words that can stand in one run with the anchor at each place."""
    mixed = np.zeros(len(at), np.uint64)
    for i in range(ANCHOR - run, run):
        inside = (at + i >= starts[text]) & (at + i < starts[text + 1])
        mixed = (mixed ^ np.where(inside, words[np.where(inside, at + i, 0)], np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _blocks(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """Word hashes of texts in blocks, and the anchors in each block: as rows of two kinds, to be kept apart."""
    hashes = WordHashes()
    for batch in batches:
        for rows in text_slices(batch, "text"):
            words, starts = hashes.of([t or "" for t in rows.column("text").to_pylist()])
            words >>= np.uint64(32)  # half of each hash is kept, so anchors must not depend on the rest
            key, at = anchors(words, starts, run)
            text = np.searchsorted(starts, at, side="right") - 1
            sizes = np.diff(starts)
            count = -(-sizes // BLOCK)
            owner = np.repeat(np.arange(len(sizes)), count)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            begin = starts[owner] + number * BLOCK
            short = words.astype(np.uint32)
            raw = pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((np.append(begin, len(words)) * 4).astype(np.int32)), pa.py_buffer(short)])
            context = _contexts(words, starts, at, text, run)
            seeds = pa.StructArray.from_arrays([pa.array(key.view(np.int64)), pa.array(context.view(np.int64)), pa.array((at - starts[text]).astype(np.int32))], names=["key", "context", "at"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(at, begin), len(at)).astype(np.int32)), seeds)
            doc, number = rows.column("doc").take(pa.array(owner)), pa.array(number.astype(np.int32))
            for kind, own in (("words", [raw, pa.nulls(len(raw), lists.type)]), ("seeds", [pa.nulls(len(raw), raw.type), lists])):
                yield pa.RecordBatch.from_arrays([doc, number, *own, pa.array([kind] * len(raw), pa.string())], names=["doc", "block", "words", "seeds", "kind"])


def _runs(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """The hash of each run of words in which an anchor has the smallest hash, and of its place in the run, given the ``blocks`` around it."""
    for batch in batches:
        raw = [b"".join(b["words"] for b in blocks) for blocks in batch.column("blocks").to_pylist()]
        ends = np.cumsum([0, *(len(r) // 4 for r in raw)])
        place = batch.column("at").to_numpy() - batch.column("first").to_numpy().astype(np.int64) * BLOCK
        before = np.arange(run - ANCHOR + 1)
        start = place[:, None] - before
        row, before = np.nonzero((start >= 0) & (start + run <= np.diff(ends)[:, None]))
        words = np.frombuffer(b"".join(raw), np.uint32).astype(np.uint64)
        keys, at = shingles(words, ANCHOR), ends[row] + place[row]
        smallest = _over_neighbours(np.minimum, keys, run - ANCHOR + 1)[at - before] == keys[at]
        at, row, before = at[smallest], row[smallest], before[smallest]
        found = shingles(words, run)[at - before] + before.astype(np.uint64)
        kept = ["doc", "at", "alone"]
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *(batch.column(c).take(pa.array(row)) for c in kept)], names=["run", *kept])


def _shared_anchors(seeds: DataFrame) -> DataFrame:
    """The anchors that several documents hold, with the first place (``other``) that has the same words all around.

    ``alone``: no other place has them. ``mixed``: the anchor also stands among other words.
    """
    of_key, same = Window.partitionBy("key"), Window.partitionBy("key", "context")
    held = seeds.repartition("key").withColumns({"low": F.min("doc.row").over(of_key), "high": F.max("doc.row").over(of_key), "mixed": F.min("context").over(of_key) < F.max("context").over(of_key)})
    return held.filter("low < high").drop("low", "high").withColumns({"other": F.min(F.struct("doc", "at")).over(same), "alone": F.count("*").over(same) == 1})


def _common_places(held: DataFrame, blocks: DataFrame, run: int, folder: str) -> DataFrame:
    """(key, doc, other, at): each place of a document that lies in a run which an earlier one holds, and where the first of these has it.

    Anchors with the same words all around have all their runs in common. So
    only the first anchor of each such class is looked at run by run, and what
    it finds holds for the others too.
    """
    numbers = F.sequence(*(F.floor(F.greatest(F.col("at") + x, F.lit(0)) / BLOCK).cast("int") for x in (ANCHOR - run, run - 1)))
    place = ["doc", "at", "alone"]
    leaders = held.filter("mixed and doc.row = other.doc.row and at = other.at").select(*place, F.explode(numbers).alias("block"))
    around = leaders.join(blocks.select("doc", "block", "words"), ["doc", "block"]).groupBy(*place)
    around = around.agg(F.min("block").alias("first"), F.sort_array(F.collect_list(F.struct("block", "words"))).alias("blocks"))
    doc = "struct<id:bigint,row:bigint>"
    runs = around.mapInArrow(lambda batches: _runs(batches, run), f"run bigint, doc {doc}, at int, alone boolean")
    runs = materialize(runs, folder)
    # Nearly all runs stand in one place only: these are dropped before anything else is made of them.
    runs = runs.withColumn("other", F.min(F.struct("doc", "at")).over(Window.partitionBy("run"))).filter("not alone or doc.row <> other.doc.row")
    found = runs.select(F.struct("doc", "at").alias("leader"), "other").distinct().hint("rebalance")
    more = held.filter("mixed").withColumnRenamed("other", "leader").join(found, "leader")
    met = held.filter("not mixed").select("key", "doc", "at", "other").union(more.select("key", "doc", "at", "other")).filter("doc.row <> other.doc.row")
    # What a document holds several times counts where it stands first.
    return met.groupBy("key", "doc", "other").agg(F.min("at").alias("at"))


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """Each range (doc, removed, first, end) with the ``passage`` it belongs to: overlapping ranges of one document and kind are one."""
    inside = Window.partitionBy("doc", "removed").orderBy("first", "end")
    apart = F.col("first") >= F.coalesce(F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begun = F.max(F.when(F.col("apart"), F.col("first"))).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return ranges.distinct().withColumn("apart", apart).withColumn("begun", begun).drop("apart").withColumn("passage", F.xxhash64("doc", "removed", "begun"))


def repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.8, least_words: int = 20) -> DataFrame:
    """(doc_id, first_word, n_words, component_id, removed) for each passage that also stands in another document.

    A passage has at least ``least_words`` words and a similarity of ``least``
    or more to its other occurrence. ``removed`` is true if an earlier document
    (by id) holds it too, so that dropping the removed passages leaves one
    occurrence of each. A passage that a document holds several times is
    reported where it stands first. Null, empty and short texts have none. Each
    row is a document of its own, also with an id that others have or with none.
    Removed and kept passages of one document may overlap; then the common words
    stand in an earlier document, and the others in later ones alone.
    """
    spark = df.sparkSession
    run = common_run(least, least_words)
    # Numbers given here are read back from the written blocks, so every later step sees the same ones.
    doc = F.struct(F.col(doc_id).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"))
    blocks = df.select(doc.alias("doc"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _blocks(batches, run), "doc struct<id:bigint,row:bigint>, block int, words binary, seeds array<struct<key:bigint,context:bigint,at:int>>, kind string"
    )
    texts, places = run_folder(spark, "passage_words"), run_folder(spark, "passage_places")
    written = materialize(blocks, texts, by="kind")
    blocks = written.filter("kind = 'words'").select("doc", "block", "words")
    held = materialize(_shared_anchors(written.filter("kind = 'seeds'").select("doc", F.inline("seeds"))), f"{places}/anchors")
    discard(spark, f"{texts}/kind=seeds")
    met = _common_places(held, blocks, run, f"{places}/runs")
    pairs = met.groupBy("doc", F.col("other.doc").alias("partner"), (F.col("at") - F.col("other.at")).alias("shift")).agg(F.min("at").alias("first"), (F.max("at") + ANCHOR).alias("end"))
    pairs = materialize(pairs.withColumn("pair", F.xxhash64("doc", "partner", "shift")), run_folder(spark, "passage_pairs"))
    discard(spark, places)

    def needed(side: int, holder: str, shift: Column) -> DataFrame:
        numbers = F.sequence(*(F.floor(F.greatest(x - shift, F.lit(0)) / BLOCK).cast("int") for x in (F.col("first") - MARGIN, F.col("end") + MARGIN)))
        return pairs.select("pair", "shift", F.lit(side).alias("side"), F.col(holder).alias("doc"), F.explode(numbers).alias("block"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["pair"]):
            pair, shift, side, block = (table.column(c).to_numpy() for c in ("pair", "shift", "side", "block"))
            raw, found = table.column("words").to_pylist(), []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                middle = a + int(np.searchsorted(side[a:b], 1))
                if middle in (a, b):
                    continue
                one, two = (np.frombuffer(b"".join(raw[x:y]), np.uint32) for x, y in ((a, middle), (middle, b)))
                left, right = int(block[a]) * BLOCK, int(block[middle]) * BLOCK + int(shift[a])
                begin, stop = max(left, right), min(left + len(one), right + len(two))
                if begin < stop:
                    ranges = alike_ranges(one[begin - left : stop - left], two[begin - right : stop - right], least, least_words)
                    found += [(pair[a], begin + x, begin + y) for x, y in ranges]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *(pa.array(c.astype(np.int32)) for c in columns[1:])], names=["pair", "first", "end"])

    wanted = needed(0, "doc", F.lit(0)).union(needed(1, "partner", F.col("shift")))
    wanted = wanted.join(blocks.select("doc", "block", "words"), ["doc", "block"]).select("pair", "shift", "side", "block", "words")
    alike = wanted.repartition("pair").sortWithinPartitions("pair", "side", "block").mapInArrow(verify, "pair bigint, first int, end int")
    links = alike.join(pairs.select("pair", "doc", "partner", "shift"), "pair").select(
        F.struct("doc", F.lit(True).alias("removed"), "first", "end").alias("a"),
        F.struct(F.col("partner").alias("doc"), F.lit(False).alias("removed"), (F.col("first") - F.col("shift")).alias("first"), (F.col("end") - F.col("shift")).alias("end")).alias("b"),
    )
    links = materialize(links, run_folder(spark, "passage_links"))

    ranges = materialize(_joined_ranges(links.select("a.*").union(links.select("b.*"))), run_folder(spark, "passage_ranges"))
    known = ranges.select(F.struct("doc", "removed", "first", "end").alias("range"), "passage").hint("rebalance")
    edges = links.join(known.select(F.col("range").alias("a"), F.col("passage").alias("from")), "a").join(known.select(F.col("range").alias("b"), F.col("passage").alias("to")), "b")
    groups = connected_components(edges.select(F.col("from").alias("a"), F.col("to").alias("b")).distinct())
    passages = ranges.groupBy("passage", "doc", "removed").agg(F.min("first").alias("first_word"), (F.max("end") - F.min("first")).alias("n_words"))
    return passages.join(groups, F.col("passage") == F.col("node")).select(F.col("doc.id").alias("doc_id"), "first_word", "n_words", F.col("component").alias("component_id"), "removed")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a document that also stands in another one."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
