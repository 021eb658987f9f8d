"""Text quality by compression: which of two dictionaries, good or bad text, shortens a document more."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.arrow import add_from_text
from snapfeed.llm.labelled import fit_logistic, fold, labelled_sample, probability
from snapfeed.session import materialize, run_folder

PIECE = 2_000
LEVEL = 3


def pieces(text: str) -> list[bytes]:
    """A whole text in pieces of ``PIECE`` bytes: in longer ones the dictionary loses to the text's own repeats."""
    raw = text.encode()
    return [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]


def size_difference(dictionaries: tuple[bytes, bytes]):
    """A function from texts to (size with the bad dictionary - size with the good one) / size."""
    bad, good = (zstandard.ZstdCompressionDict(d) for d in dictionaries)
    for d in (bad, good):
        d.precompute_compress(level=LEVEL)
    bad, good = (zstandard.ZstdCompressor(dict_data=d, write_content_size=False) for d in (bad, good))

    def measure(texts: list[str]) -> np.ndarray:
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            own = pieces(text)
            if own:
                out[i] = sum(len(bad.compress(p)) - len(good.compress(p)) for p in own) / sum(map(len, own))
        return out

    return measure


def _all_pieces(batches):
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            own = pieces(text)
            columns = [pa.array(own, pa.binary()), pa.array(range(len(own)), pa.int32()), pa.array([label] * len(own), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["piece", "place", "label"])


def _dictionary(own: list[bytes], size: int) -> bytes:
    """A dictionary trained on pieces, or their plain text where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, own, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(own)[:size] or b" " * 8


def fit(
    docs: DataFrame, labels: DataFrame, per_class: int = 2_000, pieces_per_class: int = 10_000, dictionary_bytes: int = 110_000
) -> tuple[tuple[bytes, bytes], np.ndarray]:
    """The two dictionaries and the weights that calibrate the difference.

    About ``per_class`` labelled documents of each class are read whole, and
    about ``pieces_per_class`` of their pieces, drawn by hash from all places,
    train the dictionaries. The last fold calibrates; the held-out fold is never
    read. Without labelled texts, all scores are alike.
    """
    sample = labelled_sample(docs, labels, "quality", per_class)
    cut = sample.filter("fold < 4").select("text", "label").mapInArrow(_all_pieces, "piece binary, place int, label int")
    cut = materialize(cut, run_folder(docs.sparkSession, "labelled_pieces"))
    sizes = {r.label: r.n for r in cut.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = [F.when(F.col("label") == k, pieces_per_class / n) for k, n in sizes.items()]
    rows = cut.filter(F.pmod(F.xxhash64("piece", "place"), F.lit(1_000_003)) < F.coalesce(*drawn, F.lit(0.0)) * 1_000_003).toPandas()
    rows = rows.sort_values(["label", "piece", "place"])  # the same dictionaries whatever order the tasks end in
    dictionaries = tuple(_dictionary([bytes(p) for p in rows.piece[rows.label == k]], dictionary_bytes) for k in (0, 1))

    def start():
        measure = size_difference(dictionaries)
        return lambda texts: [pa.array(measure(texts))]

    known = add_from_text(sample.filter("fold = 4"), "text", "difference double", start).select("difference", "label").toPandas()
    weights = fit_logistic(known[["difference"]].to_numpy(), known.label.to_numpy()) if known.label.nunique() == 2 else np.array([50.0, 0.0])
    return dictionaries, weights


def score(df: DataFrame, dictionaries: tuple[bytes, bytes], weights: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` with ``score`` from 0 to 1 (higher: likelier good). Null and empty texts have a difference of zero."""

    def start():
        measure = size_difference(dictionaries)
        return lambda texts: [pa.array(probability(measure(texts)[:, None], weights))]

    return add_from_text(df, text, "score double", start)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score(docs, *fit(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
