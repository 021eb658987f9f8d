"""The audit of sent totals, on pages made up for the test."""

import datetime as dt
import json
from decimal import Decimal

from snapfeed.plans.payloads import source_total_audit
from snapfeed.session import run_folder


def test_sent_totals_are_compared_with_recomputed_ones(spark):
    day, now = dt.date(2025, 6, 1), dt.datetime(2025, 6, 1)
    good = {"transaction_id": "k", "user_id": 1, "product_id": "p", "quantity": 3, "price_per_unit": 0.5, "payment_method": "card", "transaction_date": "2025-06-01"}
    first = [good | {"total_price": 1.5}, good | {"total_price": 2.005}, good, good | {"total_price": "1.5"}, good | {"total_price": 9.0, "quantity": None}]
    pages = [(1, 1, 200, json.dumps(first), None, now)] * 2 + [(2, 1, 200, json.dumps([good | {"total_price": -1.0}]), None, now)]
    root = run_folder(spark, "test-source-totals")
    spark.createDataFrame(pages, "request_id long, attempt int, status int, body string, error string, received_at timestamp").write.parquet(f"{root}/txn_payloads.parquet")
    spark.createDataFrame([(1, "transactions", day, "u", now, 5)], "request_id long, feed string, run_date date, url string, requested_at timestamp, timeout_s int").write.parquet(f"{root}/feed_requests.parquet")
    got = {r.run_date: tuple(r)[1:] for r in source_total_audit(spark, root).collect()}
    assert got == {day: (4, 2, 1, 1, Decimal("0.51")), None: (1, 0, 0, 1, Decimal("-2.50"))}
