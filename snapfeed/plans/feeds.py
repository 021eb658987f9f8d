"""Monitoring of the feeds themselves: attempts, outcomes, retries, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.sources.landing import MAX_ATTEMPTS, PAYLOAD_TABLES, is_success, read_table

SECONDS_PER_DAY = 86400


def attempts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct response attempts of both feeds with the request's feed and run date.

    Bodies are not read; each payload table only answers requests of its feed.
    """
    reqs = read_table(spark, root, "feed_requests").select("request_id", "feed", "run_date")
    parts = []
    for feed, table in PAYLOAD_TABLES.items():
        rows = read_table(spark, root, table).select("request_id", "attempt", "status", "error", "received_at")
        parts.append(rows.distinct().join(reqs.filter(F.col("feed") == feed), "request_id"))
    return parts[0].unionByName(parts[1])


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per request: attempts, success, final status and error, first and last arrival."""
    reqs = read_table(spark, root, "feed_requests").select("request_id", "feed", "run_date")
    per_request = attempts(spark, root).groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(is_success()).alias("succeeded"),
        F.max_by("status", "attempt").alias("final_status"),
        F.max_by("error", "attempt").alias("last_error"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return reqs.join(per_request, "request_id", "left").select(
        "request_id",
        "feed",
        "run_date",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("succeeded", F.lit(False)).alias("succeeded"),
        "final_status",
        "first_received",
        "last_received",
        "last_error",
    )


def request_outcomes_report(spark: SparkSession, root: str) -> DataFrame:
    """Request outcomes without the error text."""
    return request_outcomes(spark, root).drop("last_error")


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Requests without a successful attempt, with the attempts they have left."""
    left = F.greatest(F.lit(MAX_ATTEMPTS) - F.col("attempts"), F.lit(0))
    return (
        request_outcomes(spark, root)
        .filter(~F.col("succeeded"))
        .select("request_id", "feed", "run_date", left.alias("attempts_left"), "last_error")
        .withColumn("retry", F.col("attempts_left") > 0)
        .select("request_id", "feed", "run_date", "attempts_left", "retry", "last_error")
    )


def payload_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and run date: successful responses, late ones (a day or more) and the largest lag."""
    lag = F.unix_seconds("received_at") - F.unix_date("run_date").cast("long") * SECONDS_PER_DAY
    return (
        attempts(spark, root)
        .filter(is_success())
        .withColumn("lag", lag)
        .groupBy("feed", "run_date")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("lag") >= SECONDS_PER_DAY).alias("late_responses"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def status_class(status: str = "status"):
    """'2xx', '4xx', '5xx', 'none' for a missing status, else 'other'."""
    s = F.col(status)
    return (
        F.when(s.isNull(), F.lit("none"))
        .when(s.between(200, 299), F.lit("2xx"))
        .when(s.between(400, 499), F.lit("4xx"))
        .when(s.between(500, 599), F.lit("5xx"))
        .otherwise(F.lit("other"))
    )


def feed_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Response attempts per feed, run date and status class."""
    return (
        attempts(spark, root)
        .groupBy("feed", "run_date", status_class().alias("status_class"))
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


# Reference SQL (DuckDB dialect).
_ATTEMPTS = """
WITH a AS (
  SELECT DISTINCT p.request_id, attempt, status, error, received_at, r.feed, r.run_date
  FROM txn_payloads p JOIN feed_requests r ON p.request_id = r.request_id AND r.feed = 'transactions'
  UNION ALL
  SELECT DISTINCT p.request_id, attempt, status, error, received_at, r.feed, r.run_date
  FROM roster_payloads p JOIN feed_requests r ON p.request_id = r.request_id AND r.feed = 'roster')
"""

FEED_STATUS_MIX_SQL = _ATTEMPTS + """
SELECT feed, run_date,
  CASE WHEN status IS NULL THEN 'none' WHEN status BETWEEN 200 AND 299 THEN '2xx'
       WHEN status BETWEEN 400 AND 499 THEN '4xx' WHEN status BETWEEN 500 AND 599 THEN '5xx' ELSE 'other' END
    AS status_class,
  count(*) AS attempts
FROM a GROUP BY ALL
"""

PAYLOAD_ARRIVAL_LAG_SQL = _ATTEMPTS + """
SELECT feed, run_date, count(*) AS responses,
  count(*) FILTER (WHERE lag >= 86400) AS late_responses, max(lag) AS max_lag_s
FROM (SELECT feed, run_date,
        (floor(epoch_us(received_at) / 1000000) - epoch(run_date::TIMESTAMP))::BIGINT AS lag
      FROM a WHERE status BETWEEN 200 AND 299)
GROUP BY feed, run_date
"""

REQUEST_OUTCOMES_SQL = _ATTEMPTS + """
SELECT r.request_id, r.feed, r.run_date, count(a.attempt)::INT AS attempts,
  coalesce(bool_or(a.status BETWEEN 200 AND 299), false) AS succeeded,
  arg_max_null(a.status, a.attempt) AS final_status,
  min(a.received_at) AS first_received, max(a.received_at) AS last_received
FROM feed_requests r LEFT JOIN a ON a.request_id = r.request_id
GROUP BY r.request_id, r.feed, r.run_date
"""

RETRY_CANDIDATES_SQL = _ATTEMPTS + """
SELECT r.request_id, r.feed, r.run_date, greatest(3 - count(a.attempt), 0)::INT AS attempts_left,
  greatest(3 - count(a.attempt), 0) > 0 AS retry, arg_max_null(a.error, a.attempt) AS last_error
FROM feed_requests r LEFT JOIN a ON a.request_id = r.request_id
GROUP BY r.request_id, r.feed, r.run_date
HAVING NOT coalesce(bool_or(a.status BETWEEN 200 AND 299), false)
"""
