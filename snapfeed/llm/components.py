"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.session import discard, materialize, run_folder


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: its larger ones, or else the node and its smaller ones."""
    if larger_only:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # A rebalanced side has no partitioning to keep, so Spark may broadcast it or split a hot node.
    near = edges.join(least.hint("rebalance"), "a")
    moved = near.filter(F.col("b") > F.col("a")) if larger_only else near
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        moved = moved.union(least)
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns a and b, of type long); component is the smallest node reachable.

    Alternates stars over larger and smaller neighbours until every node hangs
    on the smallest of its component. Rounds grow with the logarithm of the
    graph; each is written to the shared folder, so a lost executor repeats
    only the round at hand. Self links and null ends are dropped: a node known
    from these alone has no row.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b and b is not null").distinct()
    now, before, step = materialize(now, f"{folder}/0"), None, 0
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before and state[0]:
        before, step = state, step + 1
        following = materialize(_star(_star(now, True), False), f"{folder}/{step}")
        discard(spark, f"{folder}/{step - 1}")
        now = following
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
