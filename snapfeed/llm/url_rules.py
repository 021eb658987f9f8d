"""Judging URLs: by listed rules, else by combinations of URL tokens that go with bad pages.

Everything is DataFrame and SQL work. Frequent-pattern growth mines the token
combinations from labelled URLs, and the combinations that are common and
certain enough become rules. Each rule is filed under its rarest token, so a
URL meets only the rules of tokens that it has.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.session import materialize, run_folder

BAD = "label:bad"


@dataclass(frozen=True)
class ListedRule:
    """A verdict for a host with its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: str, path: str) -> Column:
        return ((F.col(host) == self.host) | F.col(host).endswith("." + self.host)) & F.col(path).startswith(self.path)


#: The list that page URLs are judged by.
LISTED = [
    ListedRule("block", "net", "/"),
    ListedRule("allow", "example.net", "/en/"),
    ListedRule("block", "example.com", "/de/"),
    ListedRule("allow", "org", "/fr/"),
]


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host`` (in small letters) and ``path``; both are empty for a null URL or one without ``://``."""
    rest = F.when(F.locate("://", F.col(url)) > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def url_tokens(url: str = "url", host: str = "host", path: str = "path") -> Column:
    """What a URL consists of, as at most eight tokens of different kinds.

    The last three labels of the host and the rest of them, the first and last
    parts of the path and those between, and the names in the query. Numbers
    are masked. So few kinds bound the combinations, however long a URL is.
    """
    labels = F.reverse(F.split(host, r"\."))
    parts = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda p: p != "")
    names = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "=[^&]*", "")
    kinds = {
        "top": F.get(labels, F.lit(0)),
        "domain": F.get(labels, F.lit(1)),
        "site": F.get(labels, F.lit(2)),
        "sub": F.array_join(F.slice(labels, 4, F.greatest(F.size(labels), F.lit(0))), "."),
        "first": F.get(parts, F.lit(0)),
        "inner": F.array_join(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))), "/"),
        "last": F.when(F.size(parts) > 1, F.get(parts, F.size(parts) - 1)),
        "query": names,
    }
    tokens = F.array(*[F.when(value != "", F.concat(F.lit(f"{kind}:"), value)) for kind, value in kinds.items()])
    return F.array_compact(tokens)


def mine_rules(labelled: DataFrame, share: float = 0.001, least: int = 30, confidence: float = 0.7) -> DataFrame:
    """(filed_under, tokens, confidence, support): token combinations that go with bad URLs.

    ``labelled`` has ``tokens`` and a flag ``bad``; rows without a flag are left
    out. A combination needs ``least`` bad URLs and a ``share`` of all labelled
    ones, and ``confidence`` is the part of its URLs that are bad.
    """
    spark = labelled.sparkSession
    known = labelled.filter("bad IS NOT NULL").select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    known = materialize(known, run_folder(spark, "labelled_urls"))
    size = known.count()
    if not size:
        return spark.createDataFrame([], "filed_under string, tokens array<string>, confidence double, support double")
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, max(share, least / size)), minConfidence=confidence).fit(known)
    rules = mined.associationRules.filter(F.col("consequent")[0] == BAD).select(F.col("antecedent").alias("tokens"), "confidence", "support")
    single = mined.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    filed = rules.withColumn("token", F.explode("tokens")).join(single, "token").groupBy("tokens", "confidence", "support")
    return filed.agg(F.min_by("token", F.struct("freq", "token")).alias("filed_under")).select("filed_under", "tokens", "confidence", "support")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, rule, confidence): the most certain rule of each token set that has one; ties go to more support, then to the greater text."""
    found = F.struct("confidence", "support", F.array_join(F.array_sort("tokens"), " ").alias("rule"))
    index = rules.select(F.col("filed_under").alias("token"), found.alias("found"), F.col("tokens").alias("needed"))
    candidates = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    fitting = candidates.filter(F.size(F.array_except("needed", "tokens")) == 0)
    return fitting.groupBy("tokens").agg(F.max("found").alias("found")).select("tokens", "found.rule", "found.confidence")


def judge_urls(pages: DataFrame, bad: Column, listed: list[ListedRule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, and the mined rule behind a verdict, if any.

    The longest of the ``listed`` rules that fits decides, and ``rule`` names it.
    Without one, a URL is blocked if a mined rule fits. ``bad`` tells which
    pages are known to be bad, and is null for pages without a label. Null and
    broken URLs have an empty host and path, fit no rule and are allowed. All
    rows stay, repeated ones too; columns named like the new ones are replaced.
    """
    spark = pages.sparkSession
    parts = with_host_and_path(pages.withColumn("_bad", bad), url)
    by_length = sorted(listed, key=lambda r: len(r.host + r.path), reverse=True)
    decided = [F.when(r.fits("host", "path"), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in by_length]
    tokens = F.when(F.col("host") != "", url_tokens(url)).otherwise(F.array().cast("array<string>"))
    judged = parts.withColumns({"_listed": F.coalesce(*decided), "_tokens": tokens})
    rules = materialize(mine_rules(judged.select(F.col("_tokens").alias("tokens"), F.col("_bad").alias("bad"))), run_folder(spark, "mined_url_rules"))
    open_sets = judged.filter("_listed IS NULL").select(F.col("_tokens").alias("tokens")).distinct()
    found = materialize(match_rules(open_sets, rules), run_folder(spark, "blocked_url_tokens"))
    found = found.select(F.col("tokens").alias("_tokens"), F.col("rule").alias("mined_rule"), F.col("confidence").alias("mined_confidence"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "mined_rule", "mined_confidence")]
    unlisted = F.col("_listed").isNull()
    verdict = F.coalesce("_listed.verdict", F.when(F.col("mined_rule").isNotNull(), "block"), F.lit("allow"))
    mined = [F.when(unlisted, F.col(c)).alias(c) for c in ("mined_rule", "mined_confidence")]
    joined = judged.drop("mined_rule", "mined_confidence").join(found, "_tokens", "left")
    return joined.select(*kept, "host", "path", F.col("_listed.rule").alias("rule"), verdict.alias("verdict"), *mined)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL with its verdict.

    A page shows the document whose number stands in its path, and counts as
    bad if that document is labelled as toxic or of low quality.
    """
    shown = F.regexp_extract("url", r"://[^/?#]+/[^/?#]+/([0-9]+)", 1).try_cast("long")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    labels = labels.groupBy(F.col("doc_id").alias("shown")).agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").withColumn("shown", shown).join(labels, "shown", "left")
    return judge_urls(pages, F.col("bad"), LISTED).drop("url", "shown", "bad")
