"""Streaming jobs end where the batch jobs do, and a rerun on the same checkpoint adds nothing."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapfeed.plans import merges, payloads
from snapfeed.session import run_folder
from snapfeed.streaming import payload_stream
from snapfeed.streaming.common import read_batches, run_until_caught_up, write_batch
from snapfeed.schema import PAYLOAD_SCHEMA
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedupe_equals_batch_and_restart_emits_nothing(spark, root):
    folder = run_folder(spark, "test-stream")
    stream = payload_stream.payload_stream(spark, root)
    for _ in range(2):
        run_until_caught_up(stream, f"{folder}/ck", lambda b, i: write_batch(b, f"{folder}/out", i))
    out = read_batches(spark, f"{folder}/out", PAYLOAD_SCHEMA)
    assert same(out, payloads.payload_deliveries_dedup(spark, root).drop("copies"))


def test_ingest_equals_latest_valid_version(spark, root):
    folder = run_folder(spark, "test-ingest")
    table = payload_stream.stream_ingest(spark, root, folder)
    first = table.read().select("transaction_id", "user_id", "quantity", "price_per_unit", "transaction_date", "is_returned", "total_price")
    latest = merges.latest_version_per_key(spark, root).drop("versions", "received_at")
    assert same(first, latest)
    again = payload_stream.stream_ingest(spark, root, folder)
    assert again.read().count() == first.count()


def test_daily_counts_and_alerts(spark, root):
    counts = {r.run_date: r for r in payload_stream.stream_daily_record_counts(spark, root).collect()}
    recs = payloads.parse_transaction_records(spark, root)
    reqs = spark.read.parquet(f"{root}/feed_requests.parquet").select("request_id", "run_date")
    per_date = {r.run_date: r["count"] for r in recs.join(reqs, "request_id").groupBy("run_date").count().collect()}
    for d, n in per_date.items():
        assert counts[d].records == n
    alerts = payload_stream.stream_violation_alerts(spark, root)
    assert alerts.filter(F.col("rule") == "duplicate_key").count() == 0
    assert alerts.filter(F.col("violations") <= 0).count() == 0


def test_late_payloads_rule(spark, root):
    late = payload_stream.stream_late_payloads(spark, root).collect()
    import datetime as dt

    for r in late:
        closes = dt.datetime.combine(r.run_date, dt.time()) + dt.timedelta(days=2)
        assert r.late == (r.received_at >= closes)
    assert len(late) == payloads.payload_deliveries_dedup(spark, root).count()


def arrival_files(spark, root, table, folder, files=6):
    """Copy a landing table as several files in arrival order, copies of rows included."""
    from pyspark.sql import Window

    df = spark.read.parquet(f"{root}/{table}.parquet")
    order = F.ntile(files).over(Window.orderBy("received_at", "request_id", "attempt"))
    df.withColumn("_f", order).repartition(files, "_f").sortWithinPartitions("received_at").drop("_f").write.parquet(
        f"{folder}/{table}.parquet"
    )


def test_alerts_revenue_and_counts_against_python(spark, root):
    from decimal import Decimal

    from tests import brute_force as bf

    reqs = {r.request_id: r for r in spark.read.parquet(f"{root}/feed_requests.parquet").collect()}
    pages = {}
    for p in spark.read.parquet(f"{root}/txn_payloads.parquet").collect():
        if p.status is not None and 200 <= p.status <= 299:
            pages[(p.request_id, p.attempt)] = p
    alerts, counts = Counter(), {}
    for (rid, attempt), p in pages.items():
        recs = bf.page_records(p.body)
        d = reqs[rid].run_date if rid in reqs else None
        c = counts.setdefault(d, [0, 0, 0])
        c[1] += 1
        if recs is None:
            alerts[(rid, attempt, "corrupt_payload")] += 1
            c[2] += 1
            continue
        c[0] += len(recs)
        for rec in recs:
            for _, rule in bf.record_rules(rec):
                alerts[(rid, attempt, rule)] += 1
    got = {(r.request_id, r.attempt, r.rule): r.violations for r in payload_stream.stream_violation_alerts(spark, root).collect()}
    assert got == dict(alerts)
    got_counts = {r.run_date: [r.records, r.pages, r.corrupt_pages] for r in payload_stream.stream_daily_record_counts(spark, root).collect()}
    assert got_counts == {d: v for d, v in counts.items() if d is not None}
    best = {}
    for (rid, attempt), p in pages.items():
        if rid in reqs and reqs[rid].feed == "transactions" and attempt >= best.get(rid, (0, None))[0]:
            best[rid] = (attempt, p)
    revenue = {}
    for rid, (_, p) in best.items():
        for rec in bf.page_records(p.body) or []:
            if bf.record_rules(rec):
                continue
            hour = p.received_at.replace(minute=0, second=0, microsecond=0)
            w = revenue.setdefault(hour, [0, Decimal("0.00")])
            w[0] += 1
            w[1] += bf.money(bf.round_half_up(rec["price_per_unit"] * rec["quantity"]))
    got_rev = {r.window_start: [r.records, r.revenue] for r in payload_stream.stream_windowed_revenue(spark, root).collect()}
    assert got_rev == revenue
