"""SentencePiece encoding and decoding through a table of distinct chunks.

No piece of the vocabulary holds a whitespace marker after another character,
so a text can be cut before each run of spaces and its chunks encoded one by
one. Each task encodes every distinct chunk once and joins the ids back by
position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from snapfeed.llm.arrow import add_from_text, text_slices
from snapfeed.llm.chunk_table import ChunkTable

MARK = "▁"
_RUNS = re.compile(r" *[^ ]+| +")


def marked_chunks(text: str) -> list[str]:
    """Cut a text before each run of spaces, the first space of each chunk left out.

    The library puts a space before every text that isn't empty, so the first
    chunk is like the others. A run of spaces at the end is a chunk of its own.
    """
    text = text.replace(MARK, " ")
    parts = text.split(" ")
    if "" not in parts:
        return parts
    return [c[1:] for c in _RUNS.findall(" " + text)] if text else []


def _check(model: SentencePieceProcessor) -> None:
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())):
        raise ValueError("this vocabulary has pieces that cross whitespace markers")


@lru_cache(maxsize=1)
def _chunk_table(model: bytes) -> ChunkTable:
    """One table for all tasks that a Python worker runs."""
    sp = SentencePieceProcessor(model_proto=model)
    space = [sp.piece_to_id(MARK)]
    return ChunkTable(lambda chunks: [ids or space for ids in sp.encode(chunks, num_threads=1)])


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode(df: DataFrame, model_file: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """``df`` with ``ids`` (array of int): its whole texts as the sentencepiece library encodes them.

    The driver reads the model file; executors need no copy. No begin or end
    ids are added. Null and empty texts give no ids. With ``decoded``, a column
    of that name holds the text that :func:`decode` gives for the ids, made in
    the same pass.
    """
    model = _read(model_file)
    _check(SentencePieceProcessor(model_proto=model))

    def start():
        table, texts_of = _chunk_table(model), _decoder(model) if decoded else None

        def work(texts: list[str]) -> list[pa.Array]:
            ids, starts = table.join([marked_chunks(t) for t in texts])
            made = [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))]
            return [*made, pa.array(texts_of(ids, starts), pa.string())] if texts_of else made

        return work

    return add_from_text(df, text, "ids array<int>" + (f", `{decoded}` string" if decoded else ""), start)


def _piece_bytes(model: SentencePieceProcessor) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes that each piece stands for, end to end, and where each piece starts (and the last ends)."""
    parts = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        parts.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else piece.replace(MARK, " ").encode())
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> Callable[[np.ndarray, np.ndarray], list[str]]:
    """A function from ids, and where each text's start (and the last end), to the texts.

    The bytes of all pieces are gathered at once. Texts with unknown or control
    ids, or bytes that aren't UTF-8, go to the library itself.
    """
    sp = SentencePieceProcessor(model_proto=model)
    table, piece_starts = _piece_bytes(sp)
    special = np.array([sp.is_control(i) or sp.is_unknown(i) for i in range(sp.get_piece_size())])

    def texts_of(ids: np.ndarray, starts: np.ndarray) -> list[str]:
        sizes = piece_starts[ids + 1] - piece_starts[ids]
        at = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(piece_starts[ids] - at[:-1], sizes)
        where += np.arange(at[-1])
        raw, texts, odd = table[where].tobytes(), [], np.concatenate([[0], np.cumsum(special[ids])])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            own = raw[at[a] : at[b]]
            try:
                texts.append(own[own[:1] == b" " :].decode() if odd[a] == odd[b] else sp.decode(ids[a:b].tolist()))
            except UnicodeDecodeError:
                texts.append(sp.decode(ids[a:b].tolist()))
        return texts

    return texts_of


def decode(df: DataFrame, model_file: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``df`` with the text of each id list in column ``out``, as the library's decode(ids) gives it.

    Null and empty lists give an empty text; a null id counts as the unknown one.
    """
    model = _read(model_file)
    unknown = SentencePieceProcessor(model_proto=model).unk_id()
    kept = [f for f in df.schema.fields if f.name != out]

    def run(batches):
        texts_of = _decoder(model)
        for batch in batches:
            for rows in text_slices(batch, ids):
                column = rows.column(ids)
                flat = pc.fill_null(column.flatten(), unknown).to_numpy(zero_copy_only=False)
                starts = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
                texts = pa.array(texts_of(flat, starts), pa.string())
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in kept), texts], names=[*(f.name for f in kept), out])

    return df.mapInArrow(run, StructType([*kept, StructField(out, StringType())]))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count, and digests of the ids and the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    both = encode(docs, model, decoded="decoded")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
