"""Landing tables: requests issued and the responses received for them.

A response attempt may be delivered more than once; copies are identical rows,
so a plain ``distinct`` (hash aggregate with a map-side combine) removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TRANSACTIONS_FEED = "transactions"
ROSTER_FEED = "roster"
# Landing table holding the responses of each feed.
PAYLOAD_TABLES = {TRANSACTIONS_FEED: "txn_payloads", ROSTER_FEED: "roster_payloads"}
# A request is retried at most twice, so it has at most this many attempts.
MAX_ATTEMPTS = 3


#: Where a job finds its tables: the folder that holds them, or the tables themselves by name.
Landing = str | dict[str, DataFrame]


def read_table(spark: SparkSession, root: Landing, name: str) -> DataFrame:
    """The landing table ``name``: a Parquet table stored under the folder ``root``, or the one given under that name."""
    if isinstance(root, dict):
        return root[name]
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def is_success(status: Column | str = "status") -> Column:
    """True for a 2xx status."""
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 299)


def distinct_attempts(payloads: DataFrame) -> DataFrame:
    """One row per (request_id, attempt); repeated deliveries are identical rows."""
    return payloads.distinct()


def successful_attempts(payloads: DataFrame) -> DataFrame:
    """Distinct attempts with a 2xx status."""
    return distinct_attempts(payloads.filter(is_success()))


def latest_successful(payloads: DataFrame) -> DataFrame:
    """Per request, its highest attempt with a 2xx status (copies collapse to one row).

    One shuffle on ``request_id``; a request has at most three attempts, so no
    window partition can grow with the data.
    """
    w = Window.partitionBy("request_id").orderBy(F.col("attempt").desc())
    return (
        payloads.filter(is_success())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def requests_of(requests: DataFrame, feed: str, run_date=None) -> DataFrame:
    """Requests of one feed, optionally of one run date (pushed to the scan)."""
    out = requests.filter(F.col("feed") == F.lit(feed))
    if run_date is not None:
        out = out.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    return out
