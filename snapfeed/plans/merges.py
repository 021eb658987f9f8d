"""Merging batches into the published table instead of replacing it."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators.merge import diff, differing_columns, newest_per_key, upsert
from snapfeed.operators.validation import check_records
from snapfeed.plans.payloads import RECORD, batch_records, payloads
from snapfeed.plans.staged import checked_lines, file_outcomes
from snapfeed.plans.transactions import (
    batch_decisions,
    latest_run_date,
    stage_checked_records,
    transactions_table,
)
from snapfeed.schema import KEY, MONEY_SUM, TABLE_NAMES, TABLE_SCHEMA, VALUE_COLUMNS
from snapfeed.session import discard, materialize, run_folder
from snapfeed.sinks.merged import MergedTable
from snapfeed.sources.json_pages import parse_records
from snapfeed.sources.landing import read_table, successful_attempts

log = logging.getLogger(__name__)


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The currently published table."""
    return read_table(spark, root, "txn_snapshot")


def snapshot_upsert(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Merge one run date's accepted batch into the table; a rejected batch changes nothing."""
    run_date = run_date or latest_run_date(spark, root)
    table = transactions_table(spark, root)
    records = run_folder(spark, "transaction-upsert")
    staged = stage_checked_records(spark, root, records, run_date)
    decision = batch_decisions(spark, root, staged, run_date).first()
    if decision is not None and decision["accepted"]:
        batch = staged.filter(~F.col("corrupt_page")).select(*TABLE_NAMES)
        table.replace(upsert(table.read(), batch))
        discard(spark, records)
    else:
        log.warning("batch of %s rejected; table unchanged", run_date)
    return table.read()


def snapshot_diff(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Keys inserted, updated, deleted or unchanged between the table and a batch's valid records."""
    run_date = run_date or latest_run_date(spark, root)
    batch = batch_records(spark, root, run_date).filter(F.size("violations") == 0).select(*TABLE_NAMES)
    return diff(snapshot(spark, root).select(*TABLE_NAMES), batch)


#: A merged row, and the batch it came from: the run date, and the file where there is one. Both are null in the first snapshot.
MERGED_SCHEMA = T.StructType([*TABLE_SCHEMA.fields, T.StructField("merged_on", T.DateType()), T.StructField("merged_from", T.StringType())])


def merged_table(spark: SparkSession, root: str, folder: str) -> MergedTable:
    """The accumulated table kept in ``folder``, which starts as the published one."""
    table = MergedTable(spark, f"{folder}/merged", MERGED_SCHEMA, ["merged_on", "merged_from"])
    table.commit(f"{root.rstrip('/')}/txn_snapshot.parquet", "snapshot")
    return table


def merge_batches(spark: SparkSession, root: str, folder: str) -> MergedTable:
    """Merge every accepted batch into the table in ``folder``, oldest run date first, committing each.

    All batches are checked in one pass and the accepted ones written in one
    job, a folder per run date; a commit then only adds an entry to the log. A
    stopped run goes on after its last commit.
    """
    table = merged_table(spark, root, folder)
    scratch = run_folder(spark, "transaction-merge")
    staged = stage_checked_records(spark, root, scratch)
    accepted = sorted(v["run_date"] for v in batch_decisions(spark, root, staged).collect() if v["accepted"])
    days = [day for day in accepted if not table.holds(day)]
    if days:
        written = f"{folder}/batches-{uuid.uuid4().hex}"
        rows = staged.filter(~F.col("corrupt_page") & F.col("run_date").isin(days))
        rows = rows.select("run_date", *TABLE_NAMES, F.col("run_date").alias("merged_on"), F.lit(None).cast("string").alias("merged_from"))
        rows.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(written)
        for day in days:
            table.commit(f"{written}/run_date={day.isoformat()}", day)
    discard(spark, scratch)
    return table


def merge_all_batches(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The table after upserting every accepted batch in run-date order."""
    return merge_batches(spark, root, folder or run_folder(spark, "merged-batches")).read().select(*TABLE_NAMES)


def row_versions(table: MergedTable) -> DataFrame:
    """The rows that changed something, each with ``version`` (from 1 per key) and the key's ``previous`` row.

    A row that equals the key's row before it is no new version.
    """
    in_order = Window.partitionBy(KEY).orderBy("merged_on", "merged_from")
    row = F.struct(*VALUE_COLUMNS)
    changed = table.versions().withColumn("previous", F.lag(row).over(in_order)).filter(~row.eqNullSafe(F.col("previous")))
    return changed.withColumn("version", F.row_number().over(in_order))


def transaction_change_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every version of every transaction, with the run dates between which it was valid."""
    versions = row_versions(merge_batches(spark, root, folder or run_folder(spark, "merged-batches")))
    valid_to = F.lead("merged_on").over(Window.partitionBy(KEY).orderBy("version"))
    return versions.select(*TABLE_NAMES, "version", F.col("merged_on").alias("valid_from"), valid_to.alias("valid_to"))


def batch_withdrawal(spark: SparkSession, root: str, run_date=None, folder: str | None = None) -> DataFrame:
    """The accumulated table without the batch of ``run_date`` (default: the earliest accepted one)."""
    table = merge_batches(spark, root, folder or run_folder(spark, "merged-batches"))
    run_date = run_date or table.versions().agg(F.min("merged_on")).first()[0]
    table.withdraw(run_date)
    return table.read().select(*TABLE_NAMES)


def revenue_restatements(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How each merged batch changes the revenue of sale dates, by new and by corrected transactions."""
    versions = row_versions(merge_batches(spark, root, folder or run_folder(spark, "merged-batches")))
    # Each version adds its own amount to its sale date and takes the previous one from that one's date.
    amount = lambda price, returned: F.when(F.col(returned), 0).otherwise(F.col(price)).cast(MONEY_SUM)
    entry = lambda day, value, new: F.struct(F.col(day).alias("transaction_date"), value.alias("amount"), new.alias("is_new"))
    is_new = F.col("previous").isNull()
    added = entry("transaction_date", amount("total_price", "is_returned"), is_new)
    taken = entry("previous.transaction_date", -amount("previous.total_price", "previous.is_returned"), is_new)
    entries = versions.select("merged_on", F.explode(F.when(is_new, F.array(added)).otherwise(F.array(added, taken))).alias("e"))
    sums = entries.groupBy("merged_on", "e.transaction_date").agg(
        F.sum(F.when(F.col("e.is_new"), F.col("e.amount")).otherwise(0)).cast(MONEY_SUM).alias("from_new"),
        F.sum(F.when(F.col("e.is_new"), 0).otherwise(F.col("e.amount"))).cast(MONEY_SUM).alias("from_changed"),
    )
    after = F.sum(F.col("from_new") + F.col("from_changed")).over(Window.partitionBy("transaction_date").orderBy("merged_on")).cast(MONEY_SUM)
    return (
        sums.withColumn("revenue_after", after)
        .filter("merged_on IS NOT NULL AND (from_new <> 0 OR from_changed <> 0)")
        .withColumn("revenue_before", (F.col("revenue_after") - F.col("from_new") - F.col("from_changed")).cast(MONEY_SUM))
        .select(F.col("merged_on").alias("run_date"), "transaction_date", "revenue_before", "from_new", "from_changed", "revenue_after")
    )


def valid_versions(spark: SparkSession, root: str) -> DataFrame:
    """Records of every 2xx page, converted, without those breaking a single-record rule."""
    recs = parse_records(successful_attempts(payloads(spark, root)), ["request_id", "attempt", "received_at"])
    checked = check_records(recs, [*RECORD, "received_at"])
    return checked.filter(F.size("violations") == 0)


def latest_version_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the most recently received valid version and the number of versions."""
    order = [F.col("received_at"), F.col("attempt"), F.col("request_id"), F.col("record_index")]
    values = ["user_id", "quantity", "price_per_unit", "transaction_date", "is_returned", "total_price", "received_at"]
    return newest_per_key(valid_versions(spark, root), order, values, count_as="versions")


def return_updates(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows not marked returned whose latest received version is returned."""
    latest = latest_version_per_key(spark, root).filter(F.col("is_returned"))
    stored = snapshot(spark, root).filter(~F.col("is_returned")).select(KEY, F.col("total_price").alias("refund_amount"))
    return latest.join(stored, KEY).select(KEY, "refund_amount", "received_at")


def snapshot_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per staged file: valid lines new to the table, identical, or changed; and invalid lines."""
    lines = checked_lines(spark, root).withColumn("_valid", F.size("violations") == 0)
    stored = snapshot(spark, root).select(*TABLE_NAMES)
    joined = lines.alias("l").join(stored.alias("s"), (F.col("l._valid")) & (F.col(f"l.{KEY}") == F.col(f"s.{KEY}")), "left")
    found = F.col(f"s.{KEY}").isNotNull()
    same = F.size(differing_columns("l", "s")) == 0
    valid = F.col("l._valid")
    return joined.groupBy(F.col("l.file_name").alias("file_name")).agg(
        F.count_if(valid & ~found).alias("new_rows"),
        F.count_if(valid & found & same).alias("same_rows"),
        F.count_if(valid & found & ~same).alias("changed_rows"),
        F.count_if(~valid).alias("invalid_rows"),
    )


def merge_staged_files(spark: SparkSession, root: str, folder: str) -> MergedTable:
    """Merge every accepted staged file into the table in ``folder``, in (run date, file name) order, committing each.

    Rejected files are skipped and listed in ``<folder>/rejected_files``. A
    stopped run goes on after its last commit.
    """
    table = merged_table(spark, root, folder)
    scratch = run_folder(spark, "staged-merge")
    checked = materialize(checked_lines(spark, root), f"{scratch}/lines")
    outcomes = materialize(file_outcomes(checked), f"{scratch}/outcomes")
    outcomes.filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{folder}/rejected_files")
    log.warning("staged files rejected and skipped are listed in %s/rejected_files", folder)
    accepted = outcomes.filter("accepted").select("file_name", "run_date", F.sha1("file_name").alias("file_id"))
    files = [r for r in accepted.orderBy("run_date", "file_name").collect() if not table.holds(r.file_name)]
    if files:
        written = f"{folder}/files-{uuid.uuid4().hex}"
        lines = checked.drop("run_date").join(accepted.hint("rebalance"), "file_name")
        lines = lines.select("file_id", *TABLE_NAMES, F.col("run_date").alias("merged_on"), F.col("file_name").alias("merged_from"))
        lines.hint("rebalance", "file_id").write.partitionBy("file_id").parquet(written)
        for r in files:
            table.commit(f"{written}/file_id={r.file_id}", r.file_name)
    discard(spark, scratch)
    return table


def staged_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The table after merging every accepted staged file in (run date, file name) order."""
    return merge_staged_files(spark, root, folder or run_folder(spark, "staged-upsert")).read().select(*TABLE_NAMES)
