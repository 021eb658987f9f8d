"""Toxicity from class-conditional Kneser-Ney models.

The toxic and the ordinary model each count how many different words a word
follows in their labelled texts. A discount below 1 is taken off each count, and
its mass goes to the word frequencies of the whole corpus, which both models
share, so a word that neither has seen weighs the same in both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.arrow import add_from_text, text_slices
from snapfeed.llm.labelled import fit_logistic, fold, labelled_sample, probability
from snapfeed.llm.words import WordHashes
from snapfeed.session import materialize, run_folder


def _pairs(batches):
    """(label, previous, word) for each two words in a row; -1 stands before the first."""
    hashes = WordHashes()
    for batch in batches:
        for rows in text_slices(batch, "text"):
            words, starts = hashes.of(rows.column("text").to_pylist())
            before = np.concatenate([[0], words[:-1]]).astype(np.uint64)[: len(words)]
            before[starts[:-1][starts[:-1] < len(words)]] = 2**64 - 1
            label = np.repeat(rows.column("label").to_numpy(), np.diff(starts))
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(before.view(np.int64)), pa.array(words.view(np.int64))], names=["label", "previous", "word"])


def _word_counts(batches):
    """(word, n) of the texts, summed over each batch."""
    hashes = WordHashes()
    for batch in batches:
        for rows in text_slices(batch, "text"):
            words, n = np.unique(hashes.of([t or "" for t in rows.column("text").to_pylist()])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


def _discount(counts: np.ndarray) -> float:
    """The Kneser-Ney discount, from how many counts are 1 and how many are 2."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


class ToxicityModel:
    """Log-likelihood ratios of words (sorted by hash) and the weights that turn them into a probability."""

    def __init__(self, words: np.ndarray, ratios: np.ndarray, other: float):
        self.words, self.ratios, self.other = words, ratios, other
        self.weights = np.array([1.0, 1.0, 0.0])

    def features(self, texts: list[str], hashes: WordHashes) -> np.ndarray:
        """How much likelier the words are toxic than ordinary: the log of the mean ratio, and the mean log-ratio.

        A few telling words weigh much in the first, while a single rare one does not decide a long text.
        """
        words, starts = hashes.of(texts)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        ratio = np.where(self.words[at] == words, self.ratios[at], self.other)
        sizes = np.diff(starts)
        odds, total = (np.add.reduceat(np.append(x, 0.0), starts[:-1]) / np.maximum(sizes, 1) for x in (np.exp(ratio), ratio))
        return np.where(sizes[:, None] > 0, np.stack([np.log(np.where(sizes > 0, odds, 1.0)), total], axis=1), 0.0)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 4_000) -> ToxicityModel:
    """Fit the models on about ``per_class`` labelled documents of each class and the word counts of all documents.

    The last fold calibrates the score; the held-out fold is never read.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class)
    pairs = sample.filter("fold < 4").select("text", "label").mapInArrow(_pairs, "label int, previous bigint, word bigint").distinct()
    counts = pairs.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary"))
    # The frequencies of all words of the corpus stay a table; the models need those of the words they have seen.
    corpus = docs.select("text").mapInArrow(_word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    corpus = materialize(corpus, run_folder(docs.sparkSession, "word_counts"))
    total = corpus.agg(F.sum("n")).first()[0] or 1
    table = counts.join(corpus, "word").toPandas()
    words = table.word.to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, shared = words[order], table.n.to_numpy()[order] / total

    def likelihood(kind: str) -> tuple[np.ndarray, float]:
        own = table[kind].to_numpy()[order].astype(float)
        discount = _discount(own)
        left, seen = discount * max((own > 0).sum(), 1), max(own.sum(), 1.0)
        return (np.maximum(own - discount, 0) + left * shared) / seen, left / seen

    (toxic, toxic_left), (ordinary, ordinary_left) = likelihood("toxic"), likelihood("ordinary")
    model = ToxicityModel(words, np.log(toxic / ordinary), float(np.log(toxic_left / ordinary_left)))

    def measure(batches):
        hashes = WordHashes()
        for batch in batches:
            for rows in text_slices(batch, "text"):
                x = model.features(rows.column("text").to_pylist(), hashes)
                yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), rows.column("label")], names=["odds", "mean", "label"])

    rows = sample.filter("fold = 4").select("text", "label").mapInArrow(measure, "odds double, mean double, label int").toPandas()
    if rows.label.nunique() == 2:
        model.weights = fit_logistic(rows[["odds", "mean"]].to_numpy(), rows.label.to_numpy())
    return model


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``score`` from 0 to 1 (higher: likelier toxic). Null and wordless texts score as neutral ones."""

    def start():
        hashes = WordHashes()
        return lambda texts: [pa.array(probability(model.features(texts, hashes), model.weights))]

    return add_from_text(df, text, "score double", start)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score(docs, model)
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
