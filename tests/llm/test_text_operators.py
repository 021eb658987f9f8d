"""Text operators against the libraries they match, brute force, and odd rows."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapfeed.llm import decontaminate, embeddings, language, passages, pieces, quality, simhash, surrogates, token_files, toxicity
from snapfeed.llm.bk_tree import BKTree
from snapfeed.llm.components import connected_components
from snapfeed.llm.simple8b import pack, unpack
from snapfeed.session import folder_bytes, is_directory, workspace

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up texts with unusual spacing, scripts and special strings.
ODD = [None, "", " ", "a", "a ", " a  b ", "a\n b", "x   y\t\tz", "<|endoftext|> x", "日本語 テスト 😀", "a▁b", "can't  '  s", "é\x85b", "a\x1cb", "word " * 3000]
SCHEMA = "doc_id long, text string, ids string, score string, n_tokens string"


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i // 2 if i else None, t, "x", "y", "z") for i, t in enumerate(ODD + ODD)], SCHEMA)


def test_sentencepiece_matches_the_library(odd):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    sp = SentencePieceProcessor(model_file=model)
    rows = pieces.decode(pieces.encode(odd, model), model).collect()
    assert len(rows) == len(ODD) * 2
    for r in rows:
        assert r.ids == sp.encode(r.text or "") and r.decoded == sp.decode(r.ids)
    assert pieces.encode(odd.limit(0), model).count() == 0
    at_once = pieces.encode(odd, model, decoded="decoded").collect()
    assert sorted((r.ids, r.decoded) for r in at_once) == sorted((r.ids, r.decoded) for r in rows)


def test_simple8b_round_trip():
    random_ = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        for most in (2, 60_000, 2**63):
            values = random_.integers(0, most, n, dtype=np.uint64)
            values[: n // 100] = 2**64 - 1
            words_, blocks, exceptions = pack(values)
            assert (unpack(words_, blocks, exceptions, n) == values).all()


def test_token_files_match_the_library(spark, odd, tmp_path):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_files.write_token_files(odd, str(tmp_path / "ids"), file, end_id=0)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(file)
    want = sorted((-1 if r.doc_id is None else r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in odd.collect())
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_bk_tree_and_links_connect_what_brute_force_connects(spark):
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(6):
            v ^= 1 << r.randrange(64) | 1 << r.randrange(64) | 1 << r.randrange(64)
            values.add(v)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)

    def groups(pairs):
        above = {v: v for v in signed}

        def root(v):
            while above[v] != v:
                v = above[v]
            return v

        for a, b in pairs:
            above[root(a)] = root(b)
        found = {}
        for v in signed:
            found.setdefault(root(v), set()).add(v)
        return sorted(map(sorted, found.values()))

    want = groups((a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    tree = BKTree(4)
    wrap = lambda v: v - (1 << 64) if v >> 63 else v
    assert groups([(v, wrap(w)) for v in signed for w in tree.add(v & (2**64 - 1))]) == want
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for size in (20_000, 3):  # one tree for each shard, or several
        assert groups(map(tuple, simhash.links(df, 4, size).collect())) == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_duplicates_of_odd_rows(odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD) * 2
    assert len({r.component_id for r in rows if r.fingerprint == 0}) == 1


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    item, short = words(1, 30), ["one", "two", "three"]
    near = item[:29] + ["other"]
    texts = [" ".join(words(2, 50) + item + words(3, 9)), " ".join(near).upper() + ".", " ".join(words(4, 80)), "x One, two three y", None, "", " ".join(item[:12])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string")
    for most in (2_000, 1):
        got = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_matches(docs, items, most_items=most).collect()}
        assert set(got) == {(0, 1), (1, 1), (3, 2)}
        assert got[0, 1].first_word == 50 and got[0, 1].similarity == 1.0 and got[1, 1].similarity < 1
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


def test_a_benchmark_item_cut_short_is_found(spark):
    item = words(1, 30)
    docs = spark.createDataFrame([(1, " ".join(item[:29])), (2, " ".join(item[2:])), (3, " ".join(item[:20])), (4, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "one two three")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, round(r.similarity, 3), r.first_word) for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert got == {1: (7, 0.962, 0), 2: (7, 0.923, 0)}


def test_repeated_benchmark_items_are_found_with_a_changed_word(spark):
    item = words(1, 59)
    near = item[:30] + ["other"] + item[31:]
    docs = spark.createDataFrame([(1, " ".join(words(2, 40) + near + words(3, 40)))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item).upper()), (9, " ".join(words(4, 30)))], "item_id long, text string")
    for most in (2_000, 1):  # the similarity does not depend on how the benchmark is cut
        got = {r.item_id: round(r.similarity, 3) for r in decontaminate.benchmark_matches(docs, items, most_items=most).collect()}
        assert got == {7: 0.833, 8: 0.833}


def test_repeated_passages(spark):
    passage = words(1, 70)
    texts = [" ".join(words(i, 40) + (passage if i in (20, 21) else []) + words(i + 100, 40)) for i in range(18, 26)] + [None, "", "a " * 400]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, doc string, words string")
    got = {tuple(r)[:3] + (r.removed,) for r in passages.repeated_passages(docs).collect()}
    assert got == {(2, 40, 70, False), (3, 40, 70, True)}
    assert passages.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("size", "changed"), [(50, 0), (60, 1), (100, 2)])
def test_near_copies_of_passages_are_found(spark, size, changed):
    texts, r = [], random.Random(size)
    for i in range(200):
        passage = words(f"p{i}", size)
        copy = list(passage)
        for at in r.sample(range(size), changed):
            copy[at] = "changed"
        texts += [" ".join(words(f"{i}{side}a", r.randrange(80)) + own + words(f"{i}{side}b", r.randrange(80))) for side, own in enumerate((passage, copy))]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    pairs = {c: {r.doc_id for r in found if r.component_id == c} for c in {r.component_id for r in found}}
    assert all(len({d // 2 for d in ids}) == 1 and len(ids) == 2 for ids in pairs.values())
    assert len({r.doc_id for r in found}) >= 0.95 * len(texts)
    # Nearly all passages are reported whole, apart from a few words beyond a change close to an end.
    assert sum(r.n_words >= size - 8 for r in found) >= 0.9 * len(found)


@pytest.mark.parametrize("size", [20, 60])
def test_passages_are_found_whatever_stands_in_earlier_documents(spark, size):
    # Every nine words of the passage also stand alone in an earlier document of their own.
    shared = [words(f"shared{i}", size) for i in range(10)]
    texts = [" ".join(words(f"before{i}-{k}", 30) + p[k : k + 9] + words(f"after{i}-{k}", 30)) for i, p in enumerate(shared) for k in range(size - 8)]
    alone = len(texts)
    texts += [" ".join(words(f"{side}{i}", 7 * i) + p + words(f"{i}{side}", 30)) for i, p in enumerate(shared) for side in "ab"]
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.removed) for r in got) == [(alone + i, 7 * (i // 2), size, i % 2 == 1) for i in range(20)]
    assert all(len({r.component_id for r in got if (r.doc_id - alone) // 2 == i}) == 1 for i in range(10))


def test_only_words_stay_written_while_passages_are_compared(spark):
    folder = f"{workspace(spark)}/passage_words"
    size = lambda: folder_bytes(spark, folder) if is_directory(spark, folder) else 0
    before, texts = size(), [(i, " ".join(words(i, 5000))) for i in range(20)]
    passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).count()
    assert size() - before < 5 * 20 * 5000  # the hash of a word takes 4 bytes


def test_passages_of_documents_with_equal_or_no_ids(spark):
    texts = [" ".join(words(i, 30) + words("shared", 60)) for i in range(6)]
    rows = list(zip([None, None, 7, 7, 8, 9, 9], [*texts, texts[5]]))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.first_word, r.n_words) for r in got if r.doc_id != 9) == [(0, 30, 60), (0, 30, 60), (7, 30, 60), (7, 30, 60), (8, 30, 60)]
    # The last row repeats the one before it, first half included.
    assert [r.removed for r in got if r.doc_id != 9].count(False) == 1 and {r.removed for r in got if r.doc_id == 9 and r.first_word == 0} == {False, True}


def test_alike_ranges_stop_where_texts_part():
    one = np.arange(200, dtype=np.uint32)
    two = one.copy()
    two[[3, 90]] = 999
    two[150:] = 0
    assert passages.alike_ranges(one, two, 0.8, 20) == [(4, 150)]
    assert passages.alike_ranges(one, two + np.uint32(1), 0.8, 20) == []


@pytest.mark.parametrize("cell_size", [4_000, 20])
def test_near_vectors_equal_brute_force(spark, cell_size):
    random_ = np.random.default_rng(5)
    base = random_.normal(size=(40, 16))
    x = np.vstack([base, base[:20] + 0.02 * random_.normal(size=(20, 16)), np.repeat(base[:1], 60, 0)])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_size=cell_size).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert all(got[i].component_id == np.flatnonzero(near[i])[0] for i in range(len(x)))
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(4))


@pytest.mark.parametrize("cell_size", [4_000, 5])
def test_near_vectors_join_chains(spark, cell_size):
    # Vectors on an arc, 12 degrees apart: only neighbours are near, and the ids are shuffled along it.
    ids = random.Random(2).sample(range(12), 12)
    angles = {v: np.radians(12 * k) for k, v in enumerate(ids)} | {20: np.radians(240), 21: np.radians(252)}
    rows = [(v, [float(np.cos(a)), float(np.sin(a)), 0.0]) for v, a in angles.items()]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_size=cell_size).collect()}
    assert {v: r.component_id for v, r in got.items()} == {**dict.fromkeys(range(12), 0), 20: 20, 21: 20}
    assert sorted(v for v, r in got.items() if r.kept) == [0, 20]


def test_surrogates_keep_type_and_identity(spark):
    # Personal data made up for this test.
    text = 'Mr. John Smith and Frau Anna Berg: a.b3@mail9.example.com +1 (658) 555-4270 4732521966887787 token = "dfd1944d2e84f15e89902e34b677eb5a"'
    rows = [(1, text), (2, "Mr. John Smith 4732521966887787"), (3, "nothing here"), (4, None), (5, "")]
    got = {r.doc_id: r for r in surrogates.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), b"k").collect()}
    before, after = surrogates.entities(text), surrogates.entities(got[1].text)
    assert [e[2] for e in before] == [e[2] for e in after] and got[1].n_replaced == 6
    assert not {e[3] for e in before} & {e[3] for e in after}
    assert got[2].text == f"Mr. {after[0][3]} {[e[3] for e in after if e[2] == 'card'][0]}"
    assert (got[3].text, got[4].text, got[5].text) == ("nothing here", None, "")
    cards = {surrogates.surrogate("phone", f"+{i:03}", "n", b"k", 3) for i in range(1000)}
    assert len(cards) == 1000


def test_spellings_of_one_name_share_a_surrogate(spark):
    # Names made up for this test.
    rows = [(1, "Mr Smith"), (2, "Mr SMITH"), (3, "Miss The"), (4, "Miss the")]
    got = dict(surrogates.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), b"k").select("doc_id", "text").collect())
    assert got[1] == got[2] and got[3] == got[4] and got[1].split()[1] != got[3].split()[1]


def test_addresses_of_any_script_are_replaced():
    # Addresses made up for this test.
    for value in ("иван@mail.ru", "ИванЁж@почта.рф", "josé@ñandú.es", "山田太郎@例え.jp", "γιώργος@παράδειγμα.gr", "محمد@مثال.com"):
        made = surrogates.surrogate("email", value, "n", b"k", 3)
        assert len(made) == len(value) and made.rsplit(".", 1)[1] == value.rsplit(".", 1)[1]
        assert made.split("@")[0] != value.split("@")[0] and [e[2:4] for e in surrogates.entities(made)] == [("email", made)]
    made = {surrogates.surrogate("email", f"{a}{b}@-.ru", "n", b"k", 3) for a in "абвгдежзий" for b in "éèêëíìîïóò"}
    assert len(made) == 100


def test_a_person_stays_one_person(spark):
    # Persons made up for this test.
    texts = [
        "Mr John Smith came. Later Mr Smith left, John Smith said. Smith's car and John stayed.",
        "Dr Kim Lee and then Ms Kim Lee.",
        "Dr Kim Lee alone.",
        "Mr Brown saw a brown fox. Brown is a colour, said Brown.",
        " ".join(f"Mr {a}{b} Smith," for a in ("Ab", "Ac", "Ad", "Af") for b in ("el", "im", "on", "ur", "yt")),
    ]
    rows = surrogates.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").orderBy("doc_id").collect()
    given, family = rows[0].text.split()[1:3]
    assert rows[0].text == texts[0].replace("John", given).replace("Smith", family) and rows[0].n_replaced == 5
    kim = rows[2].text.split(" ", 1)[1].removesuffix(" alone.")
    assert rows[1].text == f"Dr {kim} and then Ms {kim}." and not {"Kim", "Lee"} & set(kim.split())
    brown = rows[3].text.split()[1]
    assert rows[3].text == f"Mr {brown} saw a brown fox. Brown is a colour, said {brown}."
    assert len({e[3] for e in surrogates.entities(rows[4].text)}) == 20


def test_rare_toxic_words_count(spark):
    # Made-up words stand for toxic expressions; each is in about three of the 300 toxic texts.
    r, plain, toxic = random.Random(4), words(1, 200), [f"toxic{i}" for i in range(300)]
    rows = [(i, " ".join(r.sample(r.choices(plain, k=30) + (r.sample(toxic, 3) if i % 2 else []), 30 + i % 2 * 3)), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs)
    got = toxicity.score(docs, model).filter("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").toPandas()
    assert ((got.score >= 0.5) == (got.toxic == 1)).mean() > 0.95


def test_scores_on_held_out_rows(spark, sf001):
    root = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for job, label, least in ((toxicity.document_toxicity, "toxic", 0.93), (quality.document_quality, "quality", 0.95)):
        rows = job(spark, root).filter("held_out").join(labels, "doc_id")
        right = rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
        assert right > least


def test_languages(spark, sf001, odd):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    languages, likelihood = language.fit(docs)
    got = language.identify(language.documents_evidence(docs), languages, likelihood, ["doc_id", "lang"])
    assert got.filter((F.col("language") != F.col("lang")) | ~F.col("accepted")).count() <= 10
    rows = language.identify(odd.withColumns({c: F.lit(None).cast("string") for c in ("declared", "host", "suffix")}), languages, likelihood, ["doc_id", "text"]).collect()
    assert len(rows) == len(ODD) * 2 and all(r.language == "und" for r in rows if not (r.text or "").strip())


def test_a_long_run_of_letters_takes_no_longer_than_its_length():
    # Made-up texts: a million letters beside an address, and as a password.
    for text in ("a" * 1_000_000 + " 1 ab@example.com", "password=" + "a1" * 500_000):
        start = time.monotonic()
        found = surrogates.mentions(text, {})
        assert len(found) == 1
        a, b, kind, value, gender = found[0]
        made = surrogates.surrogate(kind, value, gender, b"key", 3, 0)
        assert len(made) == b - a and made != value and time.monotonic() - start < 20


def test_empty_tables_have_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(20)], "doc_id long, quality int, toxic int")
    assert quality.score(docs, *quality.fit(docs, labels)).count() == 0
    rows = language.documents_evidence(docs)
    assert language.identify(rows, *language.fit(docs), ["doc_id"]).count() == 0
    assert surrogates.pseudonymize(docs, b"key").count() == 0


def test_few_labelled_texts_still_give_scores(spark):
    # Made-up texts of two kinds, too few to train a dictionary.
    texts = [(i, ("good plain words " if i % 2 else "bad !!! $$$ click ") * 5) for i in range(30)] + [(30, None), (31, ""), (31, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    scores = quality.score(docs, *quality.fit(docs, labels)).collect()
    assert len(scores) == 33 and all(0 <= r.score <= 1 for r in scores)
    assert min(r.score for r in scores if r.text and "good" in r.text) > max(r.score for r in scores if r.text and "bad" in r.text)
