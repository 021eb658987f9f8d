"""Both daily jobs from URL to result: fetch, load the transactions table, greet the roster, report each day.

A ledger in the run's folder has a row for each feed and run date that is done.
A run takes all days that it lacks, in one pass per feed, so a backlog costs
little more than a day. A feed that fails is left out of the ledger and tried
again by the next run; the other feed goes on.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.functions.messages import DEFAULT_GREETING
from snapfeed.operators.roster import explode_members, with_message
from snapfeed.plans.fetches import fetch_pending, landed_attempts
from snapfeed.plans.roster import rosters
from snapfeed.plans.transactions import load_day, load_history
from snapfeed.session import is_directory, local_rows, materialize, run_folder
from snapfeed.sinks.tables import SnapshotTable
from snapfeed.sources.http import Transport
from snapfeed.sources.landing import PAYLOAD_TABLES, ROSTER_FEED, TRANSACTIONS_FEED

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "feed string, run_date date, accepted boolean, record_count bigint, failed_pages bigint, fallbacks bigint, messages bigint, greetings string"
)


class FeedsFailed(RuntimeError):
    """Some feed could not be brought up to date; the others were."""


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds and run dates that earlier runs finished, with their figures."""
    path = f"{folder}/ledger"
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if is_directory(spark, path) else local_rows(spark, [], LEDGER_SCHEMA)


def load_transactions(spark: SparkSession, tables: dict[str, DataFrame], days: list, table: SnapshotTable) -> DataFrame:
    """Load the batch of each day, oldest first. If they can't be loaded together, each is tried alone."""
    try:
        outcomes = load_history(spark, tables, table)
    except Exception:
        log.exception("loading %d days together failed; loading them one by one", len(days))
        outcomes = []
        for day in days:
            try:
                outcomes.append(load_day(spark, tables, day, table, raise_on_reject=False))
            except Exception:
                log.exception("the load of %s failed", day)
    rows = [(TRANSACTIONS_FEED, o.run_date, o.accepted, o.record_count, o.failed_requests, None, None, None) for o in outcomes]
    return local_rows(spark, rows, LEDGER_SCHEMA)


def greet_rosters(spark: SparkSession, tables: dict[str, DataFrame], folder: str, greeting: str) -> DataFrame:
    """Write the greeting lines of each day's rosters to a new folder, one sub-folder per run date."""
    requests = tables["feed_requests"].select("request_id", "run_date")
    chosen = materialize(rosters(spark, tables, requests), f"{run_folder(spark, 'daily-rosters')}/chosen")
    greetings = f"{folder}/greetings/{uuid.uuid4().hex}"
    lines = with_message(explode_members(chosen, ["request_id", "run_date", "used_fallback"]), greeting)
    lines.write.partitionBy("run_date").parquet(greetings)
    days = chosen.groupBy("run_date").agg(F.count_if("used_fallback").alias("fallbacks"), F.sum(F.size("people")).alias("messages"))
    return days.select(F.lit(ROSTER_FEED).alias("feed"), "run_date", "fallbacks", "messages", F.lit(greetings).alias("greetings"))


def greeting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The greeting lines of all finished days."""
    written = [r.greetings for r in ledger(spark, folder).select("greetings").distinct().collect() if r.greetings]
    schema = "request_id bigint, used_fallback boolean, member_index int, craft string, name string, message string, run_date date"
    parts = [spark.read.schema(schema).parquet(g) for g in written]
    return reduce(DataFrame.unionByName, parts, local_rows(spark, [], schema))


def run_days(
    requests: DataFrame,
    folder: str,
    table: SnapshotTable,
    defaults: DataFrame,
    transport: Transport | None = None,
    api_key: str | None = None,
    address: Callable[[DataFrame], DataFrame] | None = None,
    greeting: str = DEFAULT_GREETING,
    pause: float = 0.5,
) -> DataFrame:
    """Bring both feeds up to date for every run date of ``requests``, and report each date.

    ``requests`` is as for :func:`~snapfeed.plans.fetches.fetch_pending`, which
    lands all attempts in ``<folder>/attempts``. An accepted batch becomes the
    whole ``table``. ``defaults`` is the fallback roster. The same ``folder``
    lets a stopped run go on, and a later one take only new days.
    """
    spark = requests.sparkSession
    if not is_directory(spark, f"{folder}/ledger"):
        start = [("start", None, None, table.counts()["record_count"], None, None, None, None)]
        local_rows(spark, start, LEDGER_SCHEMA).write.parquet(f"{folder}/ledger")
    landed = fetch_pending(requests, f"{folder}/attempts", transport, api_key=api_key, address=address, pause=pause)
    failed = []
    for feed, payloads in PAYLOAD_TABLES.items():
        done = ledger(spark, folder).filter(F.col("feed") == feed).select("run_date")
        own = requests.filter(F.col("feed") == feed)
        days = sorted(r.run_date for r in own.select("run_date").distinct().join(done, "run_date", "left_anti").collect())
        if not days:
            continue
        of_days = (F.col("feed") == feed) & F.col("run_date").isin(days)
        tables = {"feed_requests": requests.filter(of_days), payloads: landed.filter(of_days).drop("feed", "run_date"), "roster_defaults": defaults}
        try:
            rows = load_transactions(spark, tables, days, table) if feed == TRANSACTIONS_FEED else greet_rosters(spark, tables, folder, greeting)
            rows.write.mode("append").parquet(f"{folder}/ledger")
        except Exception:
            log.exception("feed %s failed", feed)
            failed.append(feed)
    if failed:
        raise FeedsFailed(f"not up to date: {', '.join(failed)}")
    return day_report(spark, folder)


def day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: attempts, pages without a success, the load's outcome, the table's rows, fallbacks and greeting lines."""
    attempts = landed_attempts(spark, f"{folder}/attempts").groupBy("run_date").agg(F.count("*").alias("attempts"))
    zero = F.lit(0).cast("long")
    days = ledger(spark, folder).groupBy("run_date").agg(
        F.coalesce(F.sum("failed_pages"), zero).alias("failed_pages"),
        F.coalesce(F.bool_or("accepted"), F.lit(False)).alias("accepted"),
        F.max("record_count").alias("record_count"),
        F.coalesce(F.sum("fallbacks"), zero).alias("fallbacks"),
        F.coalesce(F.sum("messages"), zero).alias("messages"),
    )
    # One row per day; a day without a load keeps the rows of the day before. The row without a date is the start.
    kept = F.last("record_count", ignorenulls=True).over(Window.orderBy(F.col("run_date").asc_nulls_first()))
    days = days.withColumn("record_count", kept).filter("run_date IS NOT NULL")
    return days.join(attempts, "run_date", "left").select(
        "run_date", F.coalesce("attempts", zero).alias("attempts"), "failed_pages", "accepted", "record_count", "fallbacks", "messages"
    )
