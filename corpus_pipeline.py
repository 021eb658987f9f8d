"""From raw documents to token ids: identify languages, drop near copies and benchmark leaks, hide personal data, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
every stage's result to the shared folder and hands it to the next one. A row
is known by the hash of its id and text, so repeated ids and null ids are safe.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm import decontaminate, language, pieces, simhash, surrogates
from snapfeed.session import materialize, run_folder

ROW = "_row"


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, dropped: DataFrame, stage: str) -> DataFrame:
    """``docs`` without the rows whose hashes are in ``dropped``, written first so that Spark knows its size."""
    dropped = materialize(dropped.select(F.col(ROW)).distinct(), run_folder(docs.sparkSession, stage))
    return docs.join(dropped, ROW, "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages."""
    rows = language.documents_evidence(_with_row(docs))
    found = language.identify(rows, *language.fit(docs), [ROW])
    return _without(_with_row(docs), found.filter(~F.col("accepted")), "rejected_languages").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = _with_row(docs)
    found = simhash.near_duplicates(rows, ROW, "text", shingle=4, max_distance=4)
    kept = _without(rows, found.filter("doc_id <> component_id").select(F.col("doc_id").alias(ROW)), "near_copies")
    return kept.dropDuplicates([ROW]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _with_row(docs)
    found = decontaminate.benchmark_matches(rows.select(F.col(ROW).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(rows, found.select(F.col("doc_id").alias(ROW)), "benchmark_leaks").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data; ``n_chars`` follows the new text."""
    return surrogates.pseudonymize(docs, key=b"corpus").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = pieces.encode(docs, model, decoded="decoded")
    return both.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
