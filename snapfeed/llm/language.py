"""Language identification: evidence from the text, the markup and the address, fused by Bayes' rule.

A naive Bayes model over byte trigrams gives the text's likelihood under each
language. How often a declared language comes with each text language, and how
the languages spread over each host, come from grouped counts over all rows. A
host's prior is smoothed towards that of its address suffix, and this one
towards the whole table's.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.arrow import add_from_text
from snapfeed.session import materialize, run_folder

BUCKETS = 1 << 16
#: Neighbouring trigrams share letters, so each counts as a third of a piece of evidence.
TEMPER = 1 / 3
#: Log-likelihood of any trigram in unknown text: rarer than a language's rare ones, likelier than those it never has.
UNKNOWN = -14.0
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams that hold a letter, and where each text's start (and the last end)."""
    raw = [f" {t.lower()} ".encode() for t in texts]
    b = np.frombuffer(b"".join(raw) + b"  ", np.uint8)
    letter = _LETTER[b]
    code = (b[:-2].astype(np.uint32) << 16) | (b[1:-1].astype(np.uint32) << 8) | b[2:]
    keep = letter[:-2] | letter[1:-1] | letter[2:]
    ends = np.cumsum([0, *map(len, raw)])
    keep[ends[1:] - 1] = False  # these two run into the next text
    keep[ends[1:] - 2] = False
    return ((code * np.uint32(2654435761)) >> np.uint32(16))[keep], np.concatenate([[0], np.cumsum(keep)])[ends]


def fit(docs: DataFrame, per_language: int = 1_000) -> tuple[list[str], np.ndarray]:
    """Languages of the column ``lang``, and the log-likelihood of each trigram bucket under each.

    About ``per_language`` documents of each language are read, drawn by the
    hash of their text. The last column is a model of unknown text, in which all
    buckets are alike. Without any known language it is the only one.
    """
    known = docs.filter("lang is not null and text is not null").select("lang", "text")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    share = reduce(lambda c, x: c.when(F.col("lang") == x, min(1.0, per_language / sizes[x])), languages, F.when(F.lit(False), 0.0))
    drawn = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches):
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                totals[languages.index(lang)] += np.bincount(_trigrams([text])[0], minlength=BUCKETS)
        row, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(bucket), pa.array(totals[row, bucket])], names=["row", "bucket", "n"])

    seen = drawn.mapInArrow(count, "row bigint, bucket bigint, n bigint").groupBy("row", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), BUCKETS), 0.05)
    counts[seen.row.to_numpy(int), seen.bucket.to_numpy(int)] += seen.n.to_numpy(int)
    likelihood = np.log(counts / counts.sum(1, keepdims=True))
    return languages, np.vstack([likelihood, np.full(BUCKETS, UNKNOWN)]).T.astype(np.float32)


def _posterior(text: Column, others: list[Column], size: int) -> Column:
    """Probabilities from log evidence: one array from the text and others by language."""
    total = [text[i] + reduce(lambda a, b: a + b, [o[i] for o in others]) for i in range(size)]
    most = F.array_max(F.array(*total))
    shares = [F.exp(t - most) for t in total]
    return F.array(*[s / reduce(lambda a, b: a + b, shares) for s in shares])


def identify(df: DataFrame, languages: list[str], likelihood: np.ndarray, key: list[str], strength: float = 5.0, least: float = 0.5) -> DataFrame:
    """``key`` columns with ``language``, ``probability`` and ``accepted`` for each row of ``df``.

    ``df`` has ``text``, ``declared`` (the markup's language), ``host`` and
    ``suffix`` (of the host's address); the last three may be null and then tell
    nothing. ``strength`` is how many rows a smoothed prior counts for. A row is
    accepted if a language reaches the probability ``least``. Null texts, texts
    without letters and texts unlike every language are "und" and not accepted.
    """
    names = [*languages, "und"]
    size = len(names)

    table = np.vstack([likelihood, np.zeros((1, size), np.float32)])

    def start():
        def work(texts: list[str]) -> list[pa.Array]:
            grams, starts = _trigrams(texts)
            rows = table[np.append(grams, BUCKETS)]  # the last row is empty, for texts without trigrams at the end
            sums = np.where(np.diff(starts)[:, None] > 0, np.add.reduceat(rows, starts[:-1], axis=0, dtype=np.float64), 0.0) * TEMPER
            sums[np.diff(starts) == 0, -1] = 50.0
            return [pa.ListArray.from_arrays(np.arange(0, sums.size + 1, size, dtype=np.int32), sums.ravel())]

        return work

    rows = df.select(*key, F.col("text").alias("_text"), F.lower(F.split_part("declared", F.lit("-"), F.lit(1))).alias("declared"), "host", "suffix")
    rows = add_from_text(rows, "_text", "evidence array<double>", start).drop("_text")
    rows = materialize(rows.withColumn("best", F.array_position("evidence", F.array_max("evidence")).cast("int") - 1), run_folder(df.sparkSession, "language"))

    tally = [F.count_if(F.col("best") == i).cast("double") for i in range(size)]
    whole = rows.agg(*tally).first()
    whole = [(n + 1) / (sum(whole) + size) for n in whole]

    def smoothed(counts: Column, towards: list[Column]) -> Column:
        n = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.array(*[(counts[i] + strength * towards[i]) / (n + strength) for i in range(size)])

    hosts = rows.filter("host is not null").groupBy("host", "suffix").agg(F.array(*tally).alias("own"))
    by_suffix = hosts.groupBy("suffix").agg(F.array(*[F.sum(F.col("own")[i]) for i in range(size)]).alias("all"))
    by_suffix = by_suffix.select(F.col("suffix").alias("of"), smoothed(F.col("all"), [F.lit(w) for w in whole]).alias("near"))
    priors = hosts.join(by_suffix, F.col("suffix").eqNullSafe(F.col("of"))).select("host", "suffix", smoothed(F.col("own"), [F.col("near")[i] for i in range(size)]).alias("prior"))
    priors = materialize(priors.withColumnsRenamed({"host": "_host", "suffix": "_suffix"}), run_folder(df.sparkSession, "host_priors"))
    # How likely each language is to come with the declared one.
    declared = rows.filter("declared <> ''").groupBy("declared").agg(F.array(*tally).alias("own"))
    declared = declared.select(F.col("declared").alias("_declared"), F.transform("own", lambda n, i: F.log((n + 0.5) / (F.element_at(F.array(*[F.lit(w) for w in whole]), i + 1)))).alias("said"))
    declared = materialize(declared, run_folder(df.sparkSession, "declared_languages"))

    joined = rows.join(priors, (F.col("host") == F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix")), "left").join(declared, F.col("declared") == F.col("_declared"), "left")
    prior = F.transform(F.coalesce("prior", F.array(*[F.lit(w) for w in whole])), lambda p: F.log(p))
    said = F.coalesce("said", F.array(*[F.lit(0.0)] * size))
    found = joined.select(*key, _posterior(F.col("evidence"), [prior, said], size).alias("p"))
    at = F.array_position("p", F.array_max("p")).cast("int")
    found = found.select(*key, F.element_at(F.array(*[F.lit(n) for n in names]), at).alias("language"), F.array_max("p").alias("probability"))
    return found.withColumn("accepted", (F.col("language") != "und") & (F.col("probability") >= least))


def documents_evidence(docs: DataFrame) -> DataFrame:
    """Documents as :func:`identify` wants them: the source stands for the host, and nothing is declared."""
    none = F.lit(None).cast("string")
    return docs.withColumns({"declared": none, "host": F.col("source"), "suffix": none})


def pages_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as :func:`identify` wants them: visible text, the html element's lang, host and last host label."""
    return pages.withColumns(
        {
            "text": F.regexp_replace("html", r"(?is)<(script|style|nav|title)\b.*?</\1>|<!--.*?-->|<[^>]*>", " "),
            "declared": F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z-]+)", 1), F.lit("")),
            "host": F.lower(F.try_parse_url("url", F.lit("HOST"))),
            "suffix": F.substring_index(F.lower(F.try_parse_url("url", F.lit("HOST"))), ".", -1),
        }
    )


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document (by doc_id) and every web page (by page_id)."""
    docs, pages = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "pages"))
    languages, likelihood = fit(docs)
    columns = ["doc_id", "page_id", "text", "declared", "host", "suffix"]
    rows = documents_evidence(docs).withColumn("page_id", F.lit(None).cast("long")).select(columns)
    rows = rows.union(pages_evidence(pages).withColumn("doc_id", F.lit(None).cast("long")).select(columns))
    return identify(rows, languages, likelihood, ["doc_id", "page_id"])
