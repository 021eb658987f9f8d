"""Periodic runs against trying every period at every word."""

import random

import numpy as np

from snapfeed.llm.repetition import collapse_runs, word_runs


def every_run(words, least=6, times=4):
    found = []
    for q in range(1, len(words) // times + 1):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            start, length = first - q, i - first + q
            smaller = any(words[start + d : start + length] == words[start : start + length - d] for d in range(1, q))
            if length >= max(least, times * q) and not smaller:
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(text):
    words = (text or "").encode().split()
    runs = every_run(words)
    return runs, b" ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)).decode()


def looping_words(r):
    words = []
    for _ in range(r.randrange(8)):
        phrase = [r.choice("abc"[: r.randint(1, 3)]) for _ in range(r.randint(1, 7))]
        words += (phrase * 6)[: r.randint(1, 40)]
    return words


def test_word_runs_equal_trying_every_period():
    r = random.Random(1)
    for _ in range(500):
        texts = [looping_words(r) for _ in range(3)]
        starts = np.cumsum([0, *map(len, texts)])
        got = word_runs(np.array([ord(w) for t in texts for w in t], np.int64), starts)
        assert got.tolist() == [[s + start, n, q] for s, t in zip(starts.tolist(), texts) for start, n, q in every_run(t)]


def test_frequent_words_take_near_linear_work():
    n = 300_000
    assert word_runs(np.zeros(n, np.int64), np.array([0, n])).tolist() == [[0, n, 1]]
    r = random.Random(2)
    words = np.array([0 if r.random() < 0.5 else r.randrange(1000) for _ in range(n)])
    assert (word_runs(words, np.array([0, n]))[:, 1] < 100).all()


def test_collapse_keeps_rows_and_other_columns(spark):
    r = random.Random(3)
    # Made-up texts: missing, empty and blank ones, odd white space, letters of other scripts, and loops.
    texts = [None, "", " \t\n ", "ha " * 7, "ha\x0bha\fha ha\rha\nha", "é b " * 5, "x" * 100_000, "так и так " * 2000]
    texts += [" ".join(looping_words(r)) for _ in range(40)]
    rows = [(None if i % 9 == 0 else i // 2, t, "a", 1) for i, t in enumerate(texts + texts[:5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, words int")
    got = collapse_runs(docs).collect()
    key = lambda r: tuple(map(str, r))
    want = [(i, t, n, *plain_collapse(t)) for i, t, _, n in rows if t != texts[7]]
    assert sorted([(g.doc_id, g.text, g.words, [tuple(x) for x in g.runs], g.collapsed) for g in got if g.text != texts[7]], key=key) == sorted(want, key=key)
    long = next(g for g in got if g.text == texts[7])
    assert [tuple(x) for x in long.runs] == [(0, 6000, 3)] and long.collapsed == "так и так"
    assert collapse_runs(docs.limit(0)).count() == 0
