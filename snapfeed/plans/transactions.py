"""The transaction snapshot job: pages of one run date become the whole table.

Stages of :func:`load_day`:

1. Count the run date's requests that have no 2xx attempt (reads no bodies).
2. Parse the chosen pages once and land the checked records in the run folder,
   so validation and publication see the same rows and JSON is never parsed twice.
3. Aggregate the landed records into the batch's decision.
4. Only for an accepted batch: write the table rows to a fresh folder and
   repoint the table (see :class:`~snapfeed.sinks.tables.SnapshotTable`).
5. Report record count and NULL keys of the published table.

A rejected batch or a failed write leaves the previous snapshot in place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.operators.quality import QualityCheckFailed, enforce, quality_report
from snapfeed.plans.payloads import failed_requests, stage_checked_records, transaction_requests
from snapfeed.schema import KEY, LENGTH_LIMITS, TABLE_NAMES, TRANSACTION_COLUMNS
from snapfeed.session import discard, run_folder, unique_name, workspace
from snapfeed.sinks.tables import SnapshotTable
from snapfeed.sources.landing import read_table

log = logging.getLogger(__name__)


class BatchRejected(RuntimeError):
    """The batch broke a rule; the table keeps its previous snapshot."""


@dataclass
class LoadOutcome:
    run_date: object
    accepted: bool
    record_count: int
    violation_count: int
    failed_requests: int
    reasons: list[str] = field(default_factory=list)
    report: dict | None = None


def batch_decisions(spark: SparkSession, root: str, staged: DataFrame, run_date=None) -> DataFrame:
    """One row per run date: counts, violation total and whether the batch is accepted."""
    records = staged.filter(~F.col("corrupt_page"))
    dup_records = (
        records.filter(F.col("_key") != "")
        .groupBy("run_date", "_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("run_date")
        .agg(F.sum("n").alias("duplicate_records"))
    )
    per_date = staged.groupBy("run_date").agg(
        F.count_if(F.col("corrupt_page")).alias("corrupt_pages"),
        F.count_if(~F.col("corrupt_page")).alias("records"),
        F.sum(F.when(~F.col("corrupt_page"), F.size("violations")).otherwise(0)).alias("record_violations"),
        F.count_if(~F.col("corrupt_page") & F.col("key_was_null")).alias("null_keys"),
    )
    failed = failed_requests(spark, root, run_date).groupBy("run_date").agg(F.count(F.lit(1)).alias("failed"))
    dates = transaction_requests(spark, root, run_date).select("run_date").distinct()
    zero = F.lit(0).cast("long")
    out = (
        dates.join(per_date, "run_date", "left")
        .join(dup_records, "run_date", "left")
        .join(failed, "run_date", "left")
        .select(
            "run_date",
            F.coalesce("records", zero).alias("records"),
            F.coalesce("null_keys", zero).alias("null_keys"),
            F.coalesce("corrupt_pages", zero).alias("corrupt_pages"),
            F.coalesce("failed", zero).alias("failed_requests"),
            (
                F.coalesce("record_violations", zero)
                + F.coalesce("duplicate_records", zero)
                + F.coalesce("corrupt_pages", zero)
            ).alias("violation_count"),
        )
    )
    return out.withColumn(
        "accepted",
        (F.col("failed_requests") == 0) & (F.col("records") > 0) & (F.col("violation_count") == 0),
    )


def _reasons(v) -> list[str]:
    out = []
    if v["failed_requests"]:
        out.append(f"{v['failed_requests']} requests without a successful response")
    if v["records"] == 0:
        out.append("empty batch")
    if v["violation_count"]:
        out.append(f"{v['violation_count']} violations")
    return out


def transactions_table(spark: SparkSession, root: str, name: str | None = None, folder: str | None = None) -> SnapshotTable:
    """The target table, created over the currently published snapshot if absent.

    ``folder`` keeps its snapshots and publish log. A named table has a fixed
    one by default, so later sessions find what was published.
    """
    folder = folder or (f"{workspace(spark)}/tables/{name}" if name else run_folder(spark, "transactions"))
    table = SnapshotTable(spark, name or unique_name("transactions"), folder)
    table.ensure(initial_location=f"{root.rstrip('/')}/txn_snapshot.parquet")
    return table


def load_day(spark: SparkSession, root: str, run_date, table: SnapshotTable, raise_on_reject: bool = True) -> LoadOutcome:
    """Replace ``table`` with run date ``run_date``'s batch if it passes every check."""
    folder = run_folder(spark, "transaction-load")
    staged = stage_checked_records(spark, root, f"{folder}/records", run_date)
    decision = batch_decisions(spark, root, staged, run_date).first()
    if decision is None:
        failed = failed_requests(spark, root, run_date).count()
        decision = {"records": 0, "violation_count": 0, "failed_requests": failed, "accepted": False}
    outcome = LoadOutcome(
        run_date, bool(decision["accepted"]), 0, int(decision["violation_count"]), int(decision["failed_requests"])
    )
    outcome.reasons = _reasons(decision)
    if outcome.accepted:
        table.replace(staged.filter(~F.col("corrupt_page")).select(*TABLE_NAMES), run_date)
    # A published folder is a copy; the checked records were scratch.
    discard(spark, f"{folder}/records")
    counts = table.counts()
    outcome.record_count = counts["record_count"]
    outcome.report = enforce({"record_count": outcome.record_count, "null_transaction_ids": counts["null_keys"]})
    if not outcome.accepted:
        log.warning("batch of %s rejected: %s", run_date, "; ".join(outcome.reasons))
        if raise_on_reject:
            raise BatchRejected(f"batch of {run_date} rejected: {'; '.join(outcome.reasons)}")
    return outcome


def accepted_batch(spark: SparkSession, root: str, run_date) -> DataFrame | None:
    """The converted rows of ``run_date``'s batch if it passes every check, else None."""
    staged = stage_checked_records(spark, root, run_folder(spark, "transaction-batch"), run_date)
    decision = batch_decisions(spark, root, staged, run_date).first()
    if decision is None or not decision["accepted"]:
        return None
    return staged.filter(~F.col("corrupt_page")).select(*TABLE_NAMES)


def latest_run_date(spark: SparkSession, root: str):
    """The most recent run date with transaction requests."""
    return transaction_requests(spark, root).agg(F.max("run_date")).first()[0]


def transaction_daily_load(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The table after the daily load of ``run_date`` (default: the latest run date)."""
    run_date = run_date or latest_run_date(spark, root)
    table = transactions_table(spark, root)
    try:
        load_day(spark, root, run_date, table)
    except (BatchRejected, QualityCheckFailed) as exc:
        log.error("daily load of %s failed: %s", run_date, exc)
    return table.read()


def load_history(spark: SparkSession, root: str, table: SnapshotTable) -> list[LoadOutcome]:
    """Run the daily load for every run date, oldest first.

    All batches are parsed and checked in one distributed pass, and the rows of
    every accepted batch are written in one job, one folder per run date. All
    days then enter the table's history in date order, and the table ends on the
    last accepted batch.
    """
    folder = run_folder(spark, "transaction-history")
    staged = stage_checked_records(spark, root, f"{folder}/records")
    decisions = sorted(batch_decisions(spark, root, staged).collect(), key=lambda r: r["run_date"])
    accepted = [v["run_date"] for v in decisions if v["accepted"]]
    if accepted:
        (
            staged.filter(~F.col("corrupt_page") & F.col("run_date").isin(accepted))
            .select("run_date", *TABLE_NAMES)
            .hint("rebalance", "run_date")
            .write.partitionBy("run_date")
            .parquet(f"{folder}/tables")
        )
    current = table.counts()["record_count"]
    outcomes, published = [], []
    for v in decisions:
        if v["accepted"]:
            written = f"{folder}/tables/run_date={v['run_date'].isoformat()}"
            published.append((written, v["run_date"], {"record_count": int(v["records"]), "null_keys": int(v["null_keys"])}))
            current = int(v["records"])
        else:
            log.warning("batch of %s rejected: %s", v["run_date"], "; ".join(_reasons(v)))
        outcomes.append(
            LoadOutcome(v["run_date"], bool(v["accepted"]), current, int(v["violation_count"]), int(v["failed_requests"]), _reasons(v))
        )
    if published:
        table.publish_all(published)
    # Published days live in <folder>/tables; the checked records were scratch.
    discard(spark, f"{folder}/records")
    return outcomes


def transaction_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Each run date's outcome of the daily load, applied in date order."""
    table = transactions_table(spark, root)
    outcomes = load_history(spark, root, table)
    rows = [(o.run_date, o.accepted, o.record_count, o.violation_count, o.failed_requests) for o in outcomes]
    return spark.createDataFrame(
        rows, "run_date date, accepted boolean, record_count bigint, violation_count bigint, failed_requests bigint"
    )


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """The snapshots that the daily loads of all run dates published, in order, with their rows and folders."""
    table = transactions_table(spark, root)
    load_history(spark, root, table)
    published = table.history()
    is_current = F.col("publication") == table.counts()["publication"]
    return published.select("publication", "run_date", "record_count", is_current.alias("is_current"), "folder")


def transactions_as_of(spark: SparkSession, root: str, day="2025-07-31") -> DataFrame:
    """The whole table as it stood at the end of ``day``, after the daily loads of all run dates."""
    table = transactions_table(spark, root)
    load_history(spark, root, table)
    return table.as_of(day)


def ensure_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the target over the published snapshot (twice: the second call changes
    nothing) and list its columns in ordinal order."""
    table = transactions_table(spark, root)
    table.ensure()
    if not table.exists():
        raise RuntimeError(f"table {table.name} was not created")
    return table.columns()


def transaction_table_setup(spark: SparkSession, root: str) -> DataFrame:
    """Create the target table if absent, list its declared columns, and count published values that they cannot hold."""
    ensure_table(spark, root)
    misfit = {c.name: F.lit(False) for c in TRANSACTION_COLUMNS}
    misfit |= {name: F.length(name) > limit for name, limit in LENGTH_LIMITS.items()}
    misfit[KEY] = F.col(KEY).isNull() | misfit[KEY]
    counts = read_table(spark, root, "txn_snapshot").agg(*[F.count_if(c).alias(name) for name, c in misfit.items()])
    columns = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c.name).alias("column_name"),
            F.lit(f"varchar({c.max_length})" if c.max_length else c.table_type.simpleString()).alias("data_type"),
            F.lit("NO" if c.name == KEY else "YES").alias("is_nullable"),
            F.col(c.name).alias("misfits"),
        )
        for i, c in enumerate(TRANSACTION_COLUMNS, 1)
    ]
    return counts.select(F.inline(F.array(*columns)))


def transaction_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Record count and NULL keys of the published table; empty fails, NULL keys warn."""
    report = quality_report(read_table(spark, root, "txn_snapshot"))
    enforce(report.first())
    return report


# Reference SQL (DuckDB dialect).
TRANSACTION_TABLE_SETUP_SQL = """
SELECT * FROM (VALUES
  (1, 'transaction_id', 'varchar(20)', 'NO',
    (SELECT count(*) FILTER (WHERE transaction_id IS NULL OR length(transaction_id) > 20) FROM txn_snapshot)),
  (2, 'user_id', 'int', 'YES', 0),
  (3, 'product_id', 'varchar(20)', 'YES', (SELECT count(*) FILTER (WHERE length(product_id) > 20) FROM txn_snapshot)),
  (4, 'product_category', 'varchar(100)', 'YES',
    (SELECT count(*) FILTER (WHERE length(product_category) > 100) FROM txn_snapshot)),
  (5, 'quantity', 'int', 'YES', 0),
  (6, 'price_per_unit', 'decimal(10,2)', 'YES', 0),
  (7, 'payment_method', 'varchar(50)', 'YES',
    (SELECT count(*) FILTER (WHERE length(payment_method) > 50) FROM txn_snapshot)),
  (8, 'transaction_date', 'date', 'YES', 0),
  (9, 'shipping_country', 'varchar(50)', 'YES',
    (SELECT count(*) FILTER (WHERE length(shipping_country) > 50) FROM txn_snapshot)),
  (10, 'is_returned', 'boolean', 'YES', 0),
  (11, 'total_price', 'decimal(10,2)', 'YES', 0)
) AS t(position, column_name, data_type, is_nullable, misfits)
"""

TRANSACTION_QUALITY_CHECK_SQL = """
SELECT count(*) AS record_count, count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_ids
FROM txn_snapshot
"""
