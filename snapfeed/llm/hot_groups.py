"""Spread the members of large groups over tasks so that every two still meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.session import materialize, run_folder


def spread_groups(df: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """``df`` with columns ``part`` and ``own``: any two rows of one group share at least one (keys, part).

    A group of up to ``limit`` rows is one part. A larger one is dealt into
    chunks of about ``limit`` rows by the hash of ``member``, and there is a
    part for every two chunks (and for each alone); ``own`` is the row's chunk.
    Parts of one chunk alone are negative: to count each pair once, take pairs
    within a chunk from these only. Groups of one row are dropped: they hold no pair.
    """
    sizes = df.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1")
    sizes = materialize(sizes.select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("chunks")), run_folder(df.sparkSession, "group_sizes"))
    chunk = F.pmod(F.xxhash64(member), F.col("chunks")).cast("int")
    others = F.sequence(F.lit(0), F.col("chunks") - 1)
    two = F.least("k", "chunk") * F.col("chunks") + F.greatest("k", "chunk")
    part = F.when(F.col("k") == F.col("chunk"), -1 - F.col("k")).otherwise(two).cast("int")
    dealt = df.join(sizes, keys).withColumn("chunk", chunk).withColumn("k", F.explode(others))
    return dealt.withColumn("part", part).withColumnRenamed("chunk", "own").drop("k", "chunks")
