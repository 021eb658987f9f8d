"""Token-id files: documents in id order, their ids packed with Simple-8b.

The files are Parquet, so that Spark's commit protocol, retries and remote
stores work as for any table. Each row is a segment: some whole documents,
their ids as 64-bit words, and the first word of each block of ids.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.llm.arrow import text_slices
from snapfeed.llm.byte_pairs import byte_encoder
from snapfeed.llm.simple8b import pack, unpack
from snapfeed.session import run_folder

SEGMENT = "part int, segment int, doc_ids array<bigint>, n_tokens array<int>, words binary, block_starts array<int>, exceptions binary"


def write_token_files(df: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode the whole texts of ``df`` and write them to ``folder`` in ascending document id.

    ``end_id`` follows each document; null and empty texts hold it alone.
    Documents of equal id stand next to each other. A null id comes first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches):
        encoder = byte_encoder(tokenizer_json)
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                each = [np.array([*encoder.encode(t or "", allowed_special="all"), end_id], np.int64) for t in rows.column("text").to_pylist()]
                ids, sizes = np.concatenate(each), np.array([len(own) for own in each])
                words, blocks, exceptions = pack(ids)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "segment": pa.array([segment], pa.int32()),
                        "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "n_tokens": pa.array([sizes.astype(np.int32)], pa.list_(pa.int32())),
                        "words": pa.array([words.tobytes()], pa.binary()),
                        "block_starts": pa.array([blocks], pa.list_(pa.int32())),
                        "exceptions": pa.array([exceptions.tobytes()], pa.binary()),
                    }
                )
                segment += 1

    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, as
    ``numpy.frombuffer(tokens, "<u4")`` reads them.
    """
    files = spark.read.schema(SEGMENT).parquet(folder)
    # Running totals: of segments within each part, and of the few parts.
    sizes = files.select("part", "segment", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("segment")) - F.col("n")
    starts = sizes.withColumn("before", before).join(before_part, "part").select("part", "segment", (F.col("before") + F.col("before_part")).alias("start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["n_tokens"], np.int64)
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.array(row["block_starts"], np.int64), np.frombuffer(row["exceptions"], np.uint64), int(sizes.sum()))
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(row["start"] + ends - sizes, pa.int64()),
                        "n_tokens": pa.array(sizes),
                        "tokens": pa.array([raw[4 * a : 4 * b] for a, b in zip(ends - sizes, ends)], pa.binary()),
                    }
                )

    return files.join(starts, ["part", "segment"]).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents, read them back, and give each document's place, size and checksum."""
    folder = run_folder(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer, end_id=0)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
