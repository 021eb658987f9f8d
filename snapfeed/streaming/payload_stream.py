"""Streaming jobs over the transaction landing stream (``txn_payloads``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators.validation import check_records, explode_violations
from snapfeed.schema import MONEY_SUM, PAYLOAD_SCHEMA, TABLE_NAMES, TABLE_SCHEMA
from snapfeed.session import run_folder, stable_name
from snapfeed.sinks.merged import MergedTable
from snapfeed.sinks.tables import SnapshotTable
from snapfeed.sources.json_pages import CORRUPT_PAYLOAD, explode_records, with_page_records
from snapfeed.sources.landing import TRANSACTIONS_FEED, is_success, read_table, requests_of
from snapfeed.streaming.common import (
    deduplicated,
    read_batches,
    read_landing_stream,
    run_until_caught_up,
    write_batch,
)

RECORD = ["request_id", "attempt", "record_index"]
VERSION_ORDER = ["received_at", "attempt", "request_id", "record_index"]


def payload_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The transaction landing stream, each response attempt once."""
    return deduplicated(read_landing_stream(spark, root, "txn_payloads", files_per_batch=files_per_batch))


def stream_dedupe_deliveries(spark: SparkSession, root: str, files_per_batch: int | None = None, folder: str | None = None) -> DataFrame:
    """Each response attempt once, however often and however late it is delivered."""
    folder = folder or run_folder(spark, "stream-dedupe")
    run_until_caught_up(
        payload_stream(spark, root, files_per_batch), f"{folder}/checkpoint", lambda b, i: write_batch(b, f"{folder}/out", i)
    )
    return read_batches(spark, f"{folder}/out", PAYLOAD_SCHEMA)


LATE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("late", T.BooleanType()),
    ]
)


def stream_late_payloads(spark: SparkSession, root: str, lateness: dt.timedelta = dt.timedelta(days=1), folder: str | None = None) -> DataFrame:
    """Responses arriving at or after run_date + 1 day + lateness go to a side table.

    A response without a known request has no deadline and counts as on time.
    """
    folder = folder or run_folder(spark, "stream-late")
    reqs = read_table(spark, root, "feed_requests").select("request_id", "run_date")
    seconds = int(lateness.total_seconds())
    close = F.timestamp_seconds(F.unix_date("run_date").cast("long") * 86400 + 86400 + seconds)
    tagged = (
        payload_stream(spark, root)
        .join(reqs, "request_id", "left")
        .select("request_id", "attempt", "run_date", "received_at", F.coalesce(F.col("received_at") >= close, F.lit(False)).alias("late"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter(~F.col("late")), f"{folder}/on_time", batch_id)
        write_batch(batch.filter(F.col("late")), f"{folder}/late", batch_id)
        batch.unpersist()

    run_until_caught_up(tagged, f"{folder}/checkpoint", handle)
    return read_batches(spark, f"{folder}/on_time", LATE_SCHEMA).unionByName(
        read_batches(spark, f"{folder}/late", LATE_SCHEMA)
    )


def stream_daily_record_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running per-run-date counts of records, pages and corrupt pages, late rows included."""
    folder = folder or run_folder(spark, "stream-daily-counts")
    reqs = requests_of(read_table(spark, root, "feed_requests"), TRANSACTIONS_FEED).select("request_id", "run_date")
    pages = with_page_records(payload_stream(spark, root).filter(is_success()).join(reqs, "request_id"))
    counts = pages.groupBy("run_date").agg(
        F.sum(F.when(F.col("records").isNull(), F.lit(0)).otherwise(F.size("records"))).cast("long").alias("records"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("records").isNull()).alias("corrupt_pages"),
    )
    schema = T.StructType(
        [
            T.StructField("run_date", T.DateType()),
            T.StructField("records", T.LongType()),
            T.StructField("pages", T.LongType()),
            T.StructField("corrupt_pages", T.LongType()),
        ]
    )
    table = SnapshotTable(spark, stable_name("daily_record_counts", folder), folder, schema)
    table.ensure()
    run_until_caught_up(counts, f"{folder}/checkpoint", lambda b, i: table.replace(b), output_mode="complete")
    return table.read()


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("rule", T.StringType()),
        T.StructField("violations", T.LongType()),
    ]
)


def page_alerts(pages: DataFrame) -> DataFrame:
    """Violations per page and rule; a corrupt page counts one ``corrupt_payload``."""
    pages = with_page_records(pages)
    corrupt = pages.filter(F.col("records").isNull()).select(
        "request_id", "attempt", F.lit(CORRUPT_PAYLOAD).alias("rule"), F.lit(1).cast("long").alias("violations")
    )
    records = explode_records(pages.filter(F.col("records").isNotNull()), ["request_id", "attempt"])
    found = explode_violations(check_records(records, RECORD), RECORD)
    per_rule = found.groupBy("request_id", "attempt", "rule").agg(F.count(F.lit(1)).alias("violations"))
    return per_rule.unionByName(corrupt)


def stream_violation_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per arriving page, the count of violations of each rule (duplicates need the whole day)."""
    folder = folder or run_folder(spark, "stream-alerts")
    pages = payload_stream(spark, root).filter(is_success())
    run_until_caught_up(pages, f"{folder}/checkpoint", lambda b, i: write_batch(page_alerts(b), f"{folder}/alerts", i))
    return read_batches(spark, f"{folder}/alerts", ALERT_SCHEMA)


def valid_versions(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Converted records of 2xx pages, split into valid versions and dropped ones with rules."""
    records = explode_records(with_page_records(pages), ["request_id", "attempt", "received_at"])
    checked = check_records(records, [*RECORD, "received_at"])
    valid = checked.filter(F.size("violations") == 0).select(*RECORD, "received_at", *TABLE_NAMES)
    dropped = explode_violations(checked.filter(F.size("violations") > 0), [*RECORD])
    return valid, dropped


CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("revenue", MONEY_SUM),
    ]
)


def stream_windowed_revenue(spark: SparkSession, root: str, files_per_batch: int | None = None, folder: str | None = None) -> DataFrame:
    """Hourly revenue of valid records by arrival time.

    Every arriving 2xx page lands its per-hour contribution; the report keeps,
    per request, only the contributions of its highest 2xx attempt, so a
    higher attempt arriving later supersedes the earlier one.
    """
    folder = folder or run_folder(spark, "stream-revenue")
    reqs = requests_of(read_table(spark, root, "feed_requests"), TRANSACTIONS_FEED).select("request_id")
    pages = payload_stream(spark, root, files_per_batch).filter(is_success()).join(reqs, "request_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("request_id", "attempt"), f"{folder}/pages", batch_id)
        valid, _ = valid_versions(batch)
        contrib = valid.groupBy("request_id", "attempt", F.window("received_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("records"), F.sum("total_price").cast(MONEY_SUM).alias("revenue")
        )
        write_batch(contrib, f"{folder}/contributions", batch_id)

    run_until_caught_up(pages, f"{folder}/checkpoint", handle)
    contributions = read_batches(spark, f"{folder}/contributions", CONTRIBUTION_SCHEMA)
    seen = read_batches(spark, f"{folder}/pages", T.StructType(CONTRIBUTION_SCHEMA.fields[:2]))
    chosen = seen.groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    return (
        contributions.join(chosen, ["request_id", "attempt"])
        .groupBy("window_start")
        .agg(F.sum("records").alias("records"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )


def stream_ingest(spark: SparkSession, root: str, folder: str, files_per_batch: int | None = None) -> MergedTable:
    """Keep a table of the latest valid version of every key as pages stream in.

    Each micro-batch commits its own valid versions and rewrites nothing; the
    newest by (received_at, attempt, request_id, record_index) is the key's
    row. A replayed batch changes nothing.  Dropped records and their
    rules go to a quarantine folder per batch.
    """
    state_schema = T.StructType(
        [T.StructField(c, T.LongType() if c == "request_id" else T.IntegerType()) for c in RECORD]
        + [T.StructField("received_at", T.TimestampType())]
        + list(TABLE_SCHEMA.fields)
    )
    versions = MergedTable(spark, f"{folder}/versions", state_schema, VERSION_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, dropped = valid_versions(batch)
        write_batch(dropped, f"{folder}/quarantine", batch_id)
        versions.merge(valid, batch_id)

    stream = payload_stream(spark, root, files_per_batch).filter(is_success())
    run_until_caught_up(stream, f"{folder}/checkpoint", handle)
    return versions


def transaction_stream_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The latest valid version of every key, kept up to date from the landing stream."""
    versions = stream_ingest(spark, root, folder or run_folder(spark, "stream-ingest"))
    return versions.read().select(*TABLE_NAMES)
