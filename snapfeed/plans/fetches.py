"""Fetching what is still missing: requests without a successful attempt are tried again."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.session import is_directory, local_rows, settings
from snapfeed.sources.http import ATTEMPT_SCHEMA, Transport, fetch
from snapfeed.sources.landing import MAX_ATTEMPTS, is_success

#: Requests that a task takes over at a time, in number and in bytes: their addresses may be long, and all of them are held in memory.
BATCH, BATCH_BYTES = 128, 1_000_000

LANDED_SCHEMA = f"{ATTEMPT_SCHEMA}, feed string, run_date date"


def landed_attempts(spark, folder: str) -> DataFrame:
    """All attempts landed in ``folder``; none if it does not exist yet."""
    if not is_directory(spark, folder):
        return local_rows(spark, [], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(folder)


def pending_requests(requests: DataFrame, landed: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """``requests`` without a success and with attempts left, with the number of the next ``attempt``."""
    tried = landed.groupBy("request_id").agg(F.max("attempt").alias("_last"), F.bool_or(is_success()).alias("_succeeded"))
    attempt = F.coalesce("_last", F.lit(0)) + 1
    waiting = requests.join(tried, "request_id", "left").filter(~F.coalesce("_succeeded", F.lit(False)))
    return waiting.withColumn("attempt", attempt).filter(F.col("attempt") <= max_attempts).drop("_last", "_succeeded")


def small_batches(spark: SparkSession, rows: int = BATCH) -> AbstractContextManager[None]:
    """Jobs started inside hand at most ``rows`` rows at a time to Python, and fewer where they are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    return settings(spark, {
        name: str(min(rows, before) if before > 0 else rows),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    })


def fetch_pending(
    requests: DataFrame,
    folder: str,
    transport: Transport | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    api_key: str | None = None,
    address: Callable[[DataFrame], DataFrame] | None = None,
    pause: float = 0.5,
) -> DataFrame:
    """Try every request that still lacks a success, and return all landed attempts.

    ``requests`` holds request_id, feed, run_date, url and timeout_s. Attempts
    are appended to ``folder``, one sub-folder per run date, and numbered on from
    those landed there. Each pass makes one attempt per request and lands it, so
    a stopped job goes on where it was, and a finished one fetches nothing.
    ``address`` may set the url of each pass's attempts, such as a signed one.
    A retry waits ``pause`` seconds, the second one twice as long.
    """
    spark = requests.sparkSession
    for _ in range(max_attempts):
        pending = pending_requests(requests, landed_attempts(spark, folder), max_attempts)
        pending = (address(pending) if address else pending).repartition("request_id")
        tried = fetch(pending, transport, max_attempts, api_key, tries=1, keep=("feed", "run_date"), pause=pause)
        with small_batches(spark):
            tried.write.mode("append").partitionBy("run_date").parquet(folder)
    return landed_attempts(spark, folder)
