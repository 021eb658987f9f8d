"""Reports and sketches checked against plain Python on the landing rows."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest

from snapfeed.plans import merges, payloads, reports, staged
from snapfeed.sources.landing import read_table
from tests import brute_force as bf
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_approx_distinct_users_by_day_error_bound(spark, root):
    valid = [r for r in staged.conform_transactions(spark, root).collect() if r.valid]
    users = defaultdict(set)
    lines = Counter()
    for r in valid:
        users[r.transaction_date].add(r.user_id)
        lines[r.transaction_date] += 1
    got = {r.transaction_date: r for r in reports.approx_distinct_users_by_day(spark, root).collect()}
    assert set(got) == set(users)
    for d, r in got.items():
        exact = len(users[d])
        assert r.lines == lines[d]
        if exact < 100:
            assert r.distinct_users == exact
        else:
            assert abs(r.distinct_users - exact) <= 0.05 * exact


def test_approx_price_quantiles_rank_bound(spark, root):
    groups = defaultdict(list)
    for r in read_table(spark, root, "txn_snapshot").collect():
        groups[r.shipping_country].append(float(r.total_price))
    for r in reports.approx_price_quantiles(spark, root).collect():
        values = sorted(groups[r.shipping_country])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitter_users_bounds(spark, root):
    users = [bf.strip(r.user_id) for r in read_table(spark, root, "txn_staged").select("user_id").collect()]
    users = [u for u in users if u]
    n = len(users)
    counts = Counter(users)
    got = {r.user_id: r for r in reports.heavy_hitter_users(spark, root).collect()}
    for u, c in counts.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.005 * n:
            assert u not in got
    for u, r in got.items():
        assert abs(r.est_lines - counts[u]) <= 0.001 * n
        assert abs(r.share - r.est_lines / n) < 1e-12


def test_schema_drift_fields(spark, root):
    known = set(bf.FIELDS)
    records, pages = Counter(), defaultdict(set)
    seen = set()
    for p in read_table(spark, root, "txn_payloads").collect():
        if p.status is None or not 200 <= p.status <= 299 or (p.request_id, p.attempt) in seen:
            continue
        seen.add((p.request_id, p.attempt))
        if bf.page_records(p.body) is None:
            continue
        value = json.loads(p.body)
        for rec in value if isinstance(value, list) else [value]:
            for k in set(rec) - known:
                records[k] += 1
                pages[k].add((p.request_id, p.attempt))
    got = {r.field_name: r for r in payloads.schema_drift_fields(spark, root).collect()}
    assert set(got) == set(records)
    for k, r in got.items():
        assert (r.records, r.pages) == (records[k], len(pages[k]))
        assert r.case_variant == (k.lower() in {f.lower() for f in known})


def test_late_transactions_and_line_total(spark, root):
    run_dates = {r.request_id: r.run_date for r in read_table(spark, root, "feed_requests").collect()}
    recs = payloads.parse_transaction_records(spark, root).collect()
    want = set()
    for r in recs:
        d = bf.to_date(r.transaction_date)
        if d is not None and r.request_id in run_dates and (run_dates[r.request_id] - d).days > 7:
            want.add((r.request_id, r.attempt, r.record_index, (run_dates[r.request_id] - d).days))
    got = {(r.request_id, r.attempt, r.record_index, r.days_late) for r in payloads.late_transactions(spark, root).collect()}
    assert got == want
    totals = {(r.request_id, r.attempt, r.record_index): r.total_price for r in payloads.line_total(spark, root).collect()}
    for r in recs:
        expect = None if r.price_per_unit is None or r.quantity is None else bf.round_half_up(r.price_per_unit * r.quantity)
        assert totals[(r.request_id, r.attempt, r.record_index)] == expect


def test_file_outcomes_and_violation_summary(spark, root):
    raw = [r.asDict() for r in read_table(spark, root, "txn_staged").collect()]
    violations = bf.staged_violations(raw)
    lines = {(r["file_name"], r["row_no"]) for r in raw}
    per_file = Counter(f for f, _ in lines)
    got = {r.file_name: r for r in staged.staged_file_outcomes(spark, root).collect()}
    assert set(got) == set(per_file)
    for f, r in got.items():
        v = [x for x in violations if x[0] == f]
        assert r.record_count == per_file[f] and r.violations == len(v)
        assert r.bad_lines == len({x[1] for x in v})
        assert r.accepted == (len(v) == 0)
        assert r.run_date == dt.date.fromisoformat(f.split("/")[1])
    summary = Counter((dt.date.fromisoformat(f.split("/")[1]), c, rule) for f, _, c, rule in violations)
    got_summary = {(r.run_date, r.column_name, r.rule): r.violations for r in staged.violation_summary(spark, root).collect()}
    assert got_summary == dict(summary)


def test_snapshot_reconcile(spark, root):
    stored = {r.transaction_id: r for r in read_table(spark, root, "txn_snapshot").collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    values = ["user_id", "product_id", "product_category", "quantity", "price_per_unit", "payment_method",
              "transaction_date", "shipping_country", "is_returned", "total_price"]
    for r in staged.conform_transactions(spark, root).collect():
        w = want[r.file_name]
        if not r.valid:
            w[3] += 1
        elif r.transaction_id not in stored:
            w[0] += 1
        elif all(r[c] == stored[r.transaction_id][c] for c in values):
            w[1] += 1
        else:
            w[2] += 1
    got = {r.file_name: [r.new_rows, r.same_rows, r.changed_rows, r.invalid_rows] for r in merges.snapshot_reconcile(spark, root).collect()}
    assert got == dict(want)
