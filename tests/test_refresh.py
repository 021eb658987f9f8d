"""A failed or rejected refresh keeps the previous snapshot; a repeated one changes nothing."""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.plans import transactions
from snapfeed.plans.payloads import transaction_requests
from snapfeed.schema import TABLE_NAMES
from snapfeed.session import append_entry, run_folder, unique_name
from snapfeed.sinks.tables import SnapshotTable
from snapfeed.sources.landing import read_table
from tests.conftest import data_root


REPOSITORY = Path(__file__).parent.parent


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def decisions(spark, root):
    staged = transactions.stage_checked_records(spark, root, run_folder(spark, "test-decisions"))
    return {r.run_date: r for r in transactions.batch_decisions(spark, root, staged).collect()}


def test_failed_write_keeps_old_rows(spark, root):
    snapshot = read_table(spark, root, "txn_snapshot")
    table = SnapshotTable(spark, unique_name("t"), run_folder(spark, "test-refresh"))
    table.ensure(initial_location=f"{root}/txn_snapshot.parquet")
    failing = snapshot.limit(100).withColumn(
        "transaction_id", F.when(F.col("user_id") > 0, F.raise_error(F.lit("boom"))).otherwise(F.col("transaction_id"))
    )
    with pytest.raises(Exception):
        table.replace(failing)
    assert same(table.read(), snapshot)


def test_rejected_batch_keeps_snapshot_and_raises(spark, root, decisions):
    rejected = min(d for d, v in decisions.items() if not v.accepted)
    table = transactions.transactions_table(spark, root)
    with pytest.raises(transactions.BatchRejected):
        transactions.load_day(spark, root, rejected, table)
    assert same(table.read(), read_table(spark, root, "txn_snapshot"))


def test_accepted_batch_replaces_whole_table_and_is_idempotent(spark, root, decisions):
    accepted = max(d for d, v in decisions.items() if v.accepted)
    table = transactions.transactions_table(spark, root)
    first = transactions.load_day(spark, root, accepted, table)
    once = table.read().collect()
    second = transactions.load_day(spark, root, accepted, table)
    assert first.accepted and second.accepted
    assert sorted(once) == sorted(table.read().collect())
    assert len(once) == decisions[accepted].records
    assert first.report == {"record_count": len(once), "null_transaction_ids": 0}
    keys = [r.transaction_id for r in once]
    assert len(keys) == len(set(keys))


def test_history_ends_on_last_accepted_batch(spark, root, decisions):
    history = transactions.transaction_load_history(spark, root).orderBy("run_date").collect()
    assert [r.run_date for r in history] == sorted(decisions)
    last = max(d for d, v in decisions.items() if v.accepted)
    assert history[-1].record_count == decisions[last].records
    dates = transaction_requests(spark, root).select("run_date").distinct().count()
    assert len(history) == dates
    for r in history:
        assert r.accepted == decisions[r.run_date].accepted


def test_ensure_table_lists_declared_columns(spark, root):
    rows = transactions.ensure_table(spark, root).collect()
    assert [(r.column_name, r.data_type) for r in rows] == [
        ("transaction_id", "varchar(20)"),
        ("user_id", "int"),
        ("product_id", "varchar(20)"),
        ("product_category", "varchar(100)"),
        ("quantity", "int"),
        ("price_per_unit", "decimal(10,2)"),
        ("payment_method", "varchar(50)"),
        ("transaction_date", "date"),
        ("shipping_country", "varchar(50)"),
        ("is_returned", "boolean"),
        ("total_price", "decimal(10,2)"),
    ]


def test_published_rows_outlive_the_catalog(spark, root, decisions):
    accepted = max(d for d, v in decisions.items() if v.accepted)
    rejected = min(d for d, v in decisions.items() if not v.accepted)
    name, folder = unique_name("kept"), run_folder(spark, "test-kept")
    transactions.load_day(spark, root, accepted, transactions.transactions_table(spark, root, name, folder))
    spark.sql(f"DROP TABLE {name}")  # a new session's in-memory catalog does not know the table either
    table = transactions.transactions_table(spark, root, name, folder)
    transactions.load_day(spark, root, rejected, table, raise_on_reject=False)
    assert table.read().count() == decisions[accepted].records


def test_table_reads_the_last_logged_snapshot(spark):
    folder = run_folder(spark, "test-log")
    table = SnapshotTable(spark, unique_name("logged"), folder, T.StructType([T.StructField("n", T.LongType())]))
    table.ensure()
    table.replace(spark.range(1).select(F.col("id").alias("n")))
    # Stopped after the log entry, before the catalog step.
    append_entry(spark, f"{folder}/published", 2, {"publication": 2, "folder": table.stage(spark.range(5).select(F.col("id").alias("n")))})
    assert table.read().count() == 1
    table.ensure()
    assert table.read().count() == 5


def test_history_and_past_days(spark, root, decisions):
    accepted = sorted(d for d, v in decisions.items() if v.accepted)
    snapshot = read_table(spark, root, "txn_snapshot")
    rows = sorted(transactions.snapshot_history(spark, root).collect())
    counts = [snapshot.count(), *(decisions[d].records for d in accepted)]
    want = [(i, d, n, d == accepted[-1]) for i, (d, n) in enumerate(zip([None, *accepted], counts), 1)]
    assert [tuple(r)[:4] for r in rows] == want
    assert len({r.folder for r in rows}) == len(rows)
    assert [spark.read.parquet(r.folder).count() for r in rows[:5]] == counts[:5]
    before = accepted[0] - dt.timedelta(days=1)
    assert same(transactions.transactions_as_of(spark, root, before), snapshot.select(*TABLE_NAMES))
    assert transactions.transactions_as_of(spark, root, accepted[1]).count() == decisions[accepted[1]].records


def test_another_process_reads_the_history(spark, tmp_path):
    table = SnapshotTable(spark, unique_name("past"), str(tmp_path), T.StructType([T.StructField("n", T.LongType())]))
    table.ensure()
    for n, day in enumerate(["2025-06-01", "2025-06-03", "2025-06-09"], 1):
        table.replace(spark.range(n).select(F.col("id").alias("n")), day)
    program = f"""
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from snapfeed.sinks.tables import SnapshotTable
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
table = SnapshotTable(spark, "past", {str(tmp_path)!r}, T.StructType([T.StructField("n", T.LongType())]))
print([table.as_of(d).count() for d in ("2025-06-02", "2025-06-03", "2026-01-01")], table.history().count())
"""
    environment = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, timeout=300, env=environment, cwd=REPOSITORY)
    assert done.stdout.strip() == "[1, 2, 3] 3", done.stderr[-2000:]
    with pytest.raises(LookupError):
        table.as_of("2025-05-31")
