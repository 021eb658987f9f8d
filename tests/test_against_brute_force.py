"""Jobs without reference SQL, checked against plain-Python versions of their rules."""

import os

import pytest
from pyspark.sql import functions as F

from snapfeed.plans import payloads, staged
from snapfeed.sources.landing import read_table
from tests import brute_force as bf
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staged_violations(spark, scale):
    root = os.path.join(data_root(), scale)
    lines = [r.asDict() for r in read_table(spark, root, "txn_staged").collect()]
    want = bf.staged_violations(lines)
    got = {(r.file_name, r.row_no, r.column_name, r.rule) for r in staged.staged_violations(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_transactions_valid_flag(spark, scale):
    root = os.path.join(data_root(), scale)
    bad = {(f, n) for f, n, _, _ in bf.staged_violations([r.asDict() for r in read_table(spark, root, "txn_staged").collect()])}
    rows = staged.conform_transactions(spark, root).collect()
    assert {(r.file_name, r.row_no) for r in rows if not r.valid} == bad


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_parse_transaction_records(spark, scale):
    root = os.path.join(data_root(), scale)
    pages = read_table(spark, root, "txn_payloads").filter(F.col("status").between(200, 299)).collect()
    want, corrupt = set(), set()
    for p in {(p.request_id, p.attempt): p for p in pages}.values():
        recs = bf.page_records(p.body)
        if recs is None:
            corrupt.add((p.request_id, p.attempt))
            continue
        for i, r in enumerate(recs):
            want.add((p.request_id, p.attempt, i, *[r[f] for f in bf.FIELDS]))
    got = {
        (r.request_id, r.attempt, r.record_index, *[r[f] for f in bf.FIELDS])
        for r in payloads.parse_transaction_records(spark, root).collect()
    }
    assert got == want
    assert {(r.request_id, r.attempt) for r in payloads.corrupt_payloads(spark, root).collect()} == corrupt


def test_conform_money_matches_decimal_rounding(spark):
    root = os.path.join(data_root(), "sf0.01")
    lines = {(r.file_name, r.row_no): r for r in read_table(spark, root, "txn_staged").collect()}
    for r in staged.conform_money(spark, root).collect():
        line = lines[(r.file_name, r.row_no)]
        price, qty = bf.to_double(line.price_per_unit), bf.to_int(line.quantity)
        assert r.price_per_unit == bf.money(price)
        assert r.total_price == bf.money(bf.round_half_up(price * qty))
        assert r.price_out_of_range == (r.price_per_unit is None)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_quality_report_by_date(spark, scale):
    root = os.path.join(data_root(), scale)
    reqs = {r.request_id: r.run_date for r in read_table(spark, root, "feed_requests").collect() if r.feed == "transactions"}
    best = {}
    for p in read_table(spark, root, "txn_payloads").collect():
        if p.request_id in reqs and p.status is not None and 200 <= p.status <= 299:
            if p.attempt >= best.get(p.request_id, (0, None))[0]:
                best[p.request_id] = (p.attempt, p.body)
    want = {d: [0, 0] for d in reqs.values()}
    for rid, (_, body) in best.items():
        for rec in bf.page_records(body) or []:
            want[reqs[rid]][0] += 1
            want[reqs[rid]][1] += rec["transaction_id"] is None
    got = {r.run_date: [r.record_count, r.null_transaction_ids] for r in payloads.quality_report_by_date(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_transaction_violations(spark, scale):
    root = os.path.join(data_root(), scale)
    reqs = {r.request_id: r.run_date for r in read_table(spark, root, "feed_requests").collect() if r.feed == "transactions"}
    want = bf.batch_violations(reqs, read_table(spark, root, "txn_payloads").collect())
    got = {
        (r.request_id, r.attempt, r.record_index, r.column_name, r.rule)
        for r in payloads.transaction_violations(spark, root).collect()
    }
    assert got == want
