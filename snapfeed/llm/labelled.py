"""Labelled training rows, held-out folds and a small logistic model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str = "doc_id") -> Column:
    """Fold 0 to 4 of a document by the CRC-32 of its id as text; fold 0 is held out. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label, fold) of about ``per_class`` documents of each class 0 and 1, none of them held out.

    Labels are drawn by the hash of the document id, so a rerun draws the same
    rows. Null texts, ids and labels are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter((fold() > 0) & F.col("label").isin(0, 1)).distinct()
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        raise ValueError(f"labels.{label} needs rows of both classes outside the held-out fold")
    share = F.when(F.col("label") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).withColumn("fold", fold())
    return docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "label", "fold")


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights (the constant last) of a logistic model fitted with Newton steps, both classes weighing the same."""
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    scale = np.maximum(np.abs(features).max(0), 1e-9)
    x = np.hstack([features / scale, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (share * (labels - p)) - penalty * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return np.append(w[:-1] / scale, w[-1])


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -500, 500)))
