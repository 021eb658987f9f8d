"""Aligning the tokens of two vocabularies: which tokens cover the same text, and in how many documents.

Texts are encoded once. The encoded documents lie in slices of about half a
million tokens, each with its linked pairs of ids, which :mod:`~snapfeed.llm.pair_counts`
adds up over the corpus. A second pass aligns the slices again and looks up the
counts of their pairs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from snapfeed.llm.arrow import text_slices
from snapfeed.llm.byte_pairs import byte_encoder, token_bytes
from snapfeed.llm.chunk_table import ChunkTable
from snapfeed.llm.pair_counts import LINKS, SHARDS, by_shard, count_pairs, list_pairs
from snapfeed.llm.pieces import MARK, marked_chunks
from snapfeed.session import materialize, run_folder

_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_TOKENS = ["a", "b", "n_a", "n_b"]
#: Tokens whose groups are written out at a time.
WRITTEN = 50_000


@dataclass
class Vocabulary:
    """A way to encode texts, and the bytes of all tokens, end to end, with where each starts (and the last ends).

    ``encode`` gives the ids of all texts, and where each text's start (and the last end).
    """

    encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    table: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, encode: Callable, tokens: list[bytes]) -> Vocabulary:
        return cls(encode, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]))

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.starts[ids + 1] - self.starts[ids]

    def spell(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of ``ids``, and where each id's start (and the last end)."""
        sizes = self.sizes(ids)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(self.starts[ids] - ends[:-1], sizes)
        where += np.arange(ends[-1])
        return self.table[where].tobytes(), ends


def byte_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    ids = token_bytes(tokenizer_json)
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return tokens


def piece_tokens(sp: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a SentencePiece model."""
    pieces = [sp.id_to_piece(i) for i in range(len(sp))]
    return [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]


@lru_cache(maxsize=1)
def byte_vocabulary(tokenizer_json: str) -> Vocabulary:
    """A byte-level vocabulary that encodes each text with a space in front."""
    encoder = byte_encoder(tokenizer_json)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = [np.array(encoder.encode_ordinary(" " + t) if t else [], np.int64) for t in texts]
        return np.concatenate(each), np.cumsum([0, *map(len, each)])

    return Vocabulary.of(encode, byte_tokens(tokenizer_json))


@lru_cache(maxsize=1)
def piece_vocabulary(model: bytes) -> Vocabulary:
    """A SentencePiece model, which puts a space before each text itself."""
    sp = SentencePieceProcessor(model_proto=model)
    space = [sp.piece_to_id(MARK)]
    chunks = ChunkTable(lambda new: [ids or space for ids in sp.encode(new, num_threads=1)])
    return Vocabulary.of(lambda texts: chunks.join([marked_chunks(t) for t in texts]), piece_tokens(sp))


def encode_exactly(vocabularies: list[Vocabulary], texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and tokens per text from each vocabulary; a text that either one doesn't spell exactly has none in both."""
    encoded = [v.encode(texts) for v in vocabularies]
    exact = np.ones(len(texts), bool)
    for vocabulary, (ids, starts) in zip(vocabularies, encoded):
        spelled, ends = vocabulary.spell(ids)
        for i, (text, a, b) in enumerate(zip(texts, ends[starts[:-1]].tolist(), ends[starts[1:]].tolist())):
            exact[i] &= spelled[a:b] == (b" " + text.encode() if text else b"")
    return [(ids[np.repeat(exact, np.diff(starts))], np.diff(starts) * exact) for ids, starts in encoded]


@dataclass
class Cuts:
    """Two token sequences over the same bytes, cut wherever a token of either one ends.

    Each stretch between cuts lies in one token of both, and every two tokens
    that overlap share exactly one stretch. ``a`` and ``b`` are the positions of
    these tokens; ``ends_a`` and ``ends_b`` tell whose token ends there.
    """

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    def __getitem__(self, part: slice) -> Cuts:
        return Cuts(self.a[part], self.b[part], self.ends_a[part], self.ends_b[part])

    @classmethod
    def of(cls, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Cuts:
        """The cuts of tokens with these numbers of bytes."""
        marks = np.zeros(int(sizes_a.sum()) + 1, np.uint8)
        marks[np.cumsum(sizes_a)] = 1
        marks[np.cumsum(sizes_b)] |= 2
        marks = marks[marks > 0]
        ends_a, ends_b = (marks & 1).astype(bool), marks > 1
        return cls(np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b, ends_a, ends_b)


@lru_cache(maxsize=None)
def _digits(most: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``most`` as rows of digits, filled up with zero bytes, and how many digits each has."""
    written = np.array([str(i) for i in range(most)], "S")
    return written.view(np.uint8).reshape(most, -1), np.char.str_len(written)


def group_texts(a: np.ndarray, b: np.ndarray, cuts: Cuts, n_a: np.ndarray, n_b: np.ndarray) -> pa.Array:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    both = cuts.ends_a & cuts.ends_b
    group = np.cumsum(both) - both
    of_a, of_b = group[cuts.ends_a], group[cuts.ends_b]
    per_a, per_b = np.bincount(of_a), np.bincount(of_b)
    # The ids of a group stand together, those of the first vocabulary in front.
    at_a = np.arange(len(a)) + (np.cumsum(per_b) - per_b)[of_a]
    at_b = np.arange(len(b)) + np.cumsum(per_a)[of_b]
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    for own, at, of, mark in ((a, at_a, of_a, "|"), (b, at_b, of_b, ";")):
        ids[at] = own
        marks[at] = np.where(np.diff(of, append=-1) != 0, ord(mark), ord(","))
    tokens = np.concatenate([[0], np.cumsum(n_a + n_b)])
    marks[tokens[1:][n_a > 0] - 1] = 0
    digits, lengths = _digits(1 << int(ids.max(initial=0)).bit_length())
    cells = np.column_stack([digits[ids], marks])
    written = np.concatenate([[0], np.cumsum(lengths[ids] + (marks > 0))])[tokens]
    return pa.LargeStringArray.from_buffers(len(n_a), pa.py_buffer(written), pa.py_buffer(cells[cells > 0])).cast(pa.string())


@dataclass
class Aligner:
    """What a task needs to encode and align texts.

    ``sizes`` are the numbers of bytes of the tokens of both vocabularies, and
    ``width`` is the size of the second; documents are gathered into slices of
    about ``slice_tokens`` tokens. Ids are kept as numbers of ``id_type``.
    """

    tokenizer_json: str
    model: bytes
    sizes: list[np.ndarray]
    width: int
    slice_tokens: int
    id_type: str

    def vocabularies(self) -> list[Vocabulary]:
        return [byte_vocabulary(self.tokenizer_json), piece_vocabulary(self.model)]

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[Cuts, np.ndarray, np.ndarray]:
        """The cuts, the distinct linked pairs of ids as one number each, and the pair of each link."""
        cuts = Cuts.of(*(sizes[ids] for sizes, ids in zip(self.sizes, (a, b))))
        links = pa.array(a[cuts.a] * self.width + b[cuts.b]).dictionary_encode()
        return cuts, links.dictionary.to_numpy(), links.indices.to_numpy().astype(np.int64)

    def types(self) -> list[str]:
        return [self.id_type, self.id_type, "u4", "u4"]

    def slice_row(self, part: int, number: int, encoded: list[tuple]) -> dict[str, pa.Array]:
        """One row for some documents: their ids, tokens and linked pairs."""
        doc_ids = pa.chunked_array([own for own, _, _ in encoded]).combine_chunks()
        (a, n_a), (b, n_b) = ([np.concatenate(x) for x in zip(*own)] for own in list(zip(*encoded))[1:])
        cuts, pairs, pair_of = self.align(a, b)
        document = np.repeat(np.arange(len(n_a)), n_a)[cuts.a]
        held = pc.unique(pa.array(pair_of * len(n_a) + document)).to_numpy() // len(n_a)
        order, starts = by_shard(pairs, self.width)
        offsets = pa.array(starts, pa.int32())
        lists = [pa.array(np.arange(SHARDS, dtype=np.int32))]
        lists += [pa.ListArray.from_arrays(offsets, pa.array(v[order])) for v in (pairs, np.bincount(held, minlength=len(pairs)).astype(np.int32))]
        return {
            "part": pa.array([part], pa.int32()),
            "slice": pa.array([number], pa.int32()),
            "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
            **{name: pa.array([zstandard.compress(v.astype(t).tobytes(), 1)]) for name, v, t in zip(_TOKENS, (a, b, n_a, n_b), self.types())},
            "links": pa.ListArray.from_arrays(pa.array([0, SHARDS], pa.int32()), pa.StructArray.from_arrays(lists, ["shard", "pairs", "documents"])),
        }

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, encoded, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                a, b = encode_exactly(self.vocabularies(), [t or "" for t in rows.column("text").to_pylist()])
                encoded.append((rows.column("doc_id"), a, b))
                size += len(a[0])
                if size >= self.slice_tokens:
                    yield pa.RecordBatch.from_pydict(self.slice_row(part, number, encoded))
                    number, encoded, size = number + 1, [], 0
        if encoded:
            yield pa.RecordBatch.from_pydict(self.slice_row(part, number, encoded))

    def figures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents of each slice with their groups and the corpus-wide counts of their links."""
        for kept in (byte_vocabulary, piece_vocabulary, byte_encoder):
            kept.cache_clear()  # a worker that encoded texts before still holds them
        for batch in batches:
            for i in range(batch.num_rows):
                yield from self.slice_figures({name: column[i] for name, column in zip(batch.schema.names, batch.columns)})

    def slice_figures(self, row: dict[str, pa.Scalar]) -> Iterator[pa.RecordBatch]:
        a, b, n_a, n_b = (np.frombuffer(zstandard.decompress(row[c].as_py()), t).astype(np.int64) for c, t in zip(_TOKENS, self.types()))
        cuts, pairs, pair_of = self.align(a, b)
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        order, starts = by_shard(pairs, self.width)
        for answer in row["answers"].as_py() or []:
            at = order[starts[answer["shard"]] : starts[answer["shard"] + 1]]
            counts[at], best[at] = (np.frombuffer(zstandard.decompress(answer[c]), t) for c, t in (("counts", np.int64), ("best", bool)))
        del pairs, order
        of_a, of_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        first = np.searchsorted(cuts.a, of_a)
        edges = np.flatnonzero(np.diff(of_a[:-1] // WRITTEN, prepend=-1, append=-1))
        for x, y in zip(edges[:-1], edges[1:]):
            links = slice(first[x], first[y])
            own, pair = cuts[links], pair_of[links]
            per_link = [own.ends_a & own.ends_b, np.ones(len(pair)), best[pair], counts[pair]]
            sums = [np.diff(np.concatenate([[0], np.cumsum(v, dtype=np.int64)])[first[x : y + 1] - first[x]]) for v in per_link]
            groups = group_texts(a[of_a[x] : of_a[y]], b[of_b[x] : of_b[y]], own, n_a[x:y], n_b[x:y])
            made = [pa.array(v) for v in (n_a[x:y], n_b[x:y], *sums)]
            yield pa.RecordBatch.from_arrays([row["doc_ids"].values[x:y], *made, groups], names=["doc_id", *_COUNTS, "groups"])


@dataclass
class Alignment:
    """``documents``: the groups and figures of each document; ``pairs``: the linked pairs of ids (``a_id``,
    ``b_id``) and how many ``documents`` hold each."""

    documents: DataFrame
    pairs: DataFrame


def align_vocabularies(df: DataFrame, tokenizer_file: str, model_file: str, doc_id: str = "doc_id", text: str = "text", slice_tokens: int = 500_000) -> Alignment:
    """Align the tokens of a byte-level vocabulary (A) and a SentencePiece model (B) over whole texts.

    Both encode a text with a space in front. Its ``groups`` are the shortest
    stretches at whose end tokens of both end. ``n_links`` counts the pairs of
    tokens that overlap. A link's count is the number of documents that hold its
    pair of ids: ``count_sum`` adds these up, and ``n_best`` counts the links
    whose count is the highest that their A id has.

    Null and empty texts, and those that a vocabulary can't spell exactly, have
    no tokens: zeros and an empty ``groups``. Each row is a document of its own,
    also where ids are null or repeated. An empty table gives empty results.
    """
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        tokenizer_json, model = f.read(), g.read()
    sizes = [np.array([len(t) for t in tokens], np.int32) for tokens in (byte_tokens(tokenizer_json), piece_tokens(SentencePieceProcessor(model_proto=model)))]
    aligner = Aligner(tokenizer_json, model, sizes, len(sizes[1]), slice_tokens, "u2" if max(map(len, sizes)) <= 1 << 16 else "u4")
    folder = run_folder(df.sparkSession, "aligned_tokens")
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    slices = docs.mapInArrow(aligner.encode, f"part int, slice int, doc_ids array<{id_type}>, a binary, b binary, n_a binary, n_b binary, links {LINKS}")
    slices = materialize(slices, f"{folder}/slices")
    table, answers = count_pairs(slices, aligner.width, folder)
    figures = ", ".join([f"doc_id {id_type}", *(f"{c} bigint" for c in _COUNTS), "groups string"])
    documents = slices.drop("links").join(answers, ["part", "slice"], "left").mapInArrow(aligner.figures, figures)
    return Alignment(documents, list_pairs(table, aligner.width))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in two vocabularies: how they group and overlap, and how common their links are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = align_vocabularies(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model").documents
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256"))
