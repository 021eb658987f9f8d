"""Token alignment against a plain version, the perfect hash, and the fast byte-level encoder."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapfeed.llm import alignment, pair_counts
from snapfeed.llm.byte_pairs import byte_encoder, token_bytes
from snapfeed.llm.perfect_hash import PerfectHash

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts with unusual spacing, scripts and special strings.
TEXTS = [None, "", " ", "a", "a ", " a  b ", "x   y\t\tz", "<|endoftext|> x", "日本語 テスト 😀", "a▁b", "can't  '  s", "é\x85b", "plain words here", "plain words here", "word " * 3000, "z" * 50_000, "\0<0x41><s>"]


def plain_alignment(texts):
    """Tokens, groups and links of each text, and the counts of the links, by comparing byte ranges."""
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as f:
        spelled = {i: t for t, i in token_bytes(f.read()).items()}
    sp = SentencePieceProcessor(model_file=FILES[1])
    found = []
    for text in texts:
        a, b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, sp.encode(text)) if text else ([], [])
        pieces = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and b"".join(pieces) != (" " + text).encode():
            a, b, pieces = [], [], []
        ends_a, ends_b = np.cumsum([len(spelled[i]) for i in a]).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            x, y = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            for k in range(i, x):
                for m in range(j, y):
                    if max(ends_a[k - 1] if k else 0, ends_b[m - 1] if m else 0) < min(ends_a[k], ends_b[m]):
                        links.append((a[k], b[m]))
            i, j = x, y
        found.append((len(a), len(b), groups, links))
    counts = Counter(pair for _, _, _, links in found for pair in {*links})
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for n_a, n_b, groups, links in found
    ]
    return rows, counts


@pytest.mark.parametrize("slice_tokens, fan", [(1_000_000, 16), (1, 2)])
def test_alignment_equals_comparing_byte_ranges(spark, monkeypatch, slice_tokens, fan):
    monkeypatch.setattr(pair_counts, "BUNDLE", fan)
    monkeypatch.setattr(pair_counts, "FAN", fan)
    docs = spark.createDataFrame([(i // 2 if i else None, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, n_a string").repartition(3)
    found = alignment.align_vocabularies(docs, *FILES, slice_tokens=slice_tokens)
    rows, counts = plain_alignment(TEXTS)
    got = [tuple(r) for r in found.documents.collect()]
    key = lambda r: (r[0] is not None, *map(str, r))
    assert sorted(got, key=key) == sorted([(i // 2 if i else None, *r) for i, r in enumerate(rows)], key=key)
    assert {(r.a_id, r.b_id): r.documents for r in found.pairs.collect()} == counts


def test_figures_of_a_slice_take_bounded_memory():
    """A slice of 500,000 tokens is held once as numbers; its groups are written out part by part."""
    with open(FILES[0], encoding="utf-8") as f, open(FILES[1], "rb") as g:
        tokenizer_json, model = f.read(), g.read()
    sizes = [np.array([len(t) for t in tokens], np.int32) for tokens in (alignment.byte_tokens(tokenizer_json), alignment.piece_tokens(SentencePieceProcessor(model_proto=model)))]
    aligner = alignment.Aligner(tokenizer_json, model, sizes, len(sizes[1]), 500_000, "u2")
    made_up = ["plain words stand here in a row " * 700] * 100
    a, b = alignment.encode_exactly(aligner.vocabularies(), made_up)
    assert len(a[0]) > 450_000
    row = aligner.slice_row(0, 0, [(pa.array(range(100)), a, b)]) | {"answers": pa.array([None], pa.list_(pa.int32()))}
    batch = pa.RecordBatch.from_pydict(row)
    tracemalloc.start()
    try:
        assert sum(made.num_rows for made in aligner.figures([batch])) == 100
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_alignment_of_an_empty_table(spark):
    found = alignment.align_vocabularies(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert found.documents.count() == found.pairs.count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**60, n))
        assert sorted(PerfectHash.of(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_byte_encoder_matches_the_library():
    tokenizer = Tokenizer.from_file(FILES[0])
    with open(FILES[0], encoding="utf-8") as f:
        fast = byte_encoder(f.read())
    for text in filter(None, TEXTS):
        assert fast.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids
