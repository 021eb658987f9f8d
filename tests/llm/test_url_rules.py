"""URL rules: parts, listed rules, and mined rules against counting every token combination."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from snapfeed.llm.url_rules import LISTED, ListedRule, judge_urls, mine_rules, url_tokens, with_host_and_path


def test_parts_and_listed_rules(spark):
    # Made-up addresses, broken ones included.
    want = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/1?q=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "https://a.example.net?x=/en/": ("a.example.net", "", None, "allow"),
        "https://a.example.com/de/x#y": ("a.example.com", "/de/x", "example.com/de/", "block"),
        "https://a.example.com/de": ("a.example.com", "/de", None, "allow"),
        "https://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "x://ÀB.org/fr/" + "9/" * 20_000: ("Àb.org", "/fr/" + "9/" * 20_000, "org/fr/", "allow"),
    }
    rows = [(i // 2 or None, u, "old", 1) for i, u in enumerate([*want, *want])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, mined_rule int")
    got = judge_urls(pages, F.lit(None).cast("boolean"), LISTED).collect()
    assert len(got) == 2 * len(want)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == want[r.url] and r.mined_rule is None
    assert judge_urls(pages.limit(0), F.lit(True), LISTED).count() == 0


def test_mined_rules_equal_counting_all_combinations(spark):
    r = random.Random(5)
    rows = []
    for i in range(1500):
        site, top, ref = r.choice(["news", "casino", "shop"]), r.choice(["com", "org"]), r.choice(["", "?ref=1", "?page=2&ref=1"])
        often_bad = site == "casino" and top == "org" or site == "shop" and ref.startswith("?page")
        rows.append((i, f"https://{site}.example.{top}/en/{i}{ref}", r.random() < (0.9 if often_bad else 0.1) if i % 3 else None))
    rows += rows[:700]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    sets = with_host_and_path(pages).select("*", url_tokens().alias("tokens"))
    held, bad = Counter(), Counter()
    labelled = [(x.tokens, x.bad) for x in sets.collect() if x.bad is not None]
    for tokens, flag in labelled:
        for n in range(1, len(tokens) + 1):
            for c in combinations(sorted(tokens), n):
                held[c] += 1
                bad[c] += flag
    want = {c: round(bad[c] / held[c], 9) for c in held if bad[c] >= 30 and bad[c] / held[c] >= 0.7}
    found = mine_rules(sets).collect()
    assert {tuple(sorted(x.tokens)): round(x.confidence, 9) for x in found} == want and len(found) == len(want) > 0
    assert all(x.filed_under in x.tokens for x in found)
    judged = judge_urls(pages, F.col("bad"), [ListedRule("allow", "casino.example.org", "/en/1")]).collect()
    assert len(judged) == len(rows)
    tokens_of = {x.url: x.tokens for x in sets.collect()}
    for x in judged:
        fits = any(set(c) <= set(tokens_of[x.url]) for c in want)
        assert (x.verdict, x.mined_rule is not None) == (("allow", False) if x.rule else ("block", True) if fits else ("allow", False))
