"""The parallel fetcher: retries, statuses, timeouts and key hygiene, with an injected transport."""

import datetime as dt
import socket
import time

from snapfeed.plans.fetches import BATCH_BYTES, fetch_pending, landed_attempts, small_batches
from snapfeed.session import run_folder
from snapfeed.sources.http import GROUP_ROWS, _in_groups, fetch

# Made-up credential for the test; it must never show up in the landed rows.
SECRET = "k-123-made-up"


def transport(url, timeout):
    if "/ok" in url:
        return 200, '[{"transaction_id":"T1"}]'
    if "/slow" in url:
        raise socket.timeout(f"read timed out for {url}")
    return 404, "missing"


def test_fetch_lands_one_row_per_attempt(spark):
    requests = spark.createDataFrame(
        [(1, "https://feed.invalid/ok", 30), (2, "https://feed.invalid/slow", 30), (3, "https://feed.invalid/gone", None)],
        "request_id long, url string, timeout_s int",
    )
    rows = fetch(requests, transport=transport, api_key=SECRET).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, []).append(r)
    assert [(r.attempt, r.status, r.error) for r in by_request[1]] == [(1, 200, None)]
    assert by_request[1][0].body == '[{"transaction_id":"T1"}]'
    assert [r.attempt for r in by_request[2]] == [1, 2, 3]
    assert all(r.status is None and "timed out" in r.error for r in by_request[2])
    assert [(r.status, r.error) for r in by_request[3]] == [(404, "HTTP 404")] * 3
    assert all(SECRET not in (r.error or "") and SECRET not in (r.body or "") for r in rows)


def test_attempts_without_bodies_are_handed_over_in_groups():
    failed = ([(i, 1, 500, None)] for i in range(3 * GROUP_ROWS + 1))
    assert [len(group) for group in _in_groups(failed, ["request_id", "attempt", "status", "body"])] == [GROUP_ROWS] * 3 + [1]


def test_file_urls_need_opt_in(spark, tmp_path):
    page = tmp_path / "p.json"
    page.write_text("[]")
    requests = spark.createDataFrame([(1, f"file://{page}", None)], "request_id long, url string, timeout_s int")
    refused = fetch(requests, max_attempts=1).collect()
    assert refused[0].status is None and "not allowed" in refused[0].error
    allowed = fetch(requests, allow_file=True).collect()
    assert [(r.status, r.body) for r in allowed] == [(200, "[]")]


def test_key_is_removed_in_its_encoded_form_too(spark):
    key = "a+b/c= d"  # made up for the test
    requests = spark.createDataFrame([(1, "https://feed.invalid/slow", 30)], "request_id long, url string, timeout_s int")
    error = fetch(requests, transport=transport, api_key=key, max_attempts=1).collect()[0].error
    assert error.endswith("api_key=***")


def test_pending_requests_go_on_from_landed_attempts(spark):
    day = dt.date(2025, 8, 2)
    requests = spark.createDataFrame(
        [(1, "transactions", day, "https://feed.invalid/ok", 30), (2, "roster", day, "https://feed.invalid/slow", None)],
        "request_id long, feed string, run_date date, url string, timeout_s int",
    )
    folder = run_folder(spark, "test-fetches")
    first = fetch_pending(requests, folder, transport, max_attempts=1)
    assert sorted((r.request_id, r.attempt) for r in first.collect()) == [(1, 1), (2, 1)]
    for _ in range(2):  # the second run has nothing left to fetch
        rows = fetch_pending(requests, folder, transport).collect()
        assert sorted((r.request_id, r.attempt, r.status) for r in rows if r.status) == [(1, 1, 200)]
        assert sorted(r.attempt for r in rows if r.request_id == 2) == [1, 2, 3]
        assert {r.run_date for r in rows} == {day}


def slow_transport(url, timeout):
    time.sleep(0.3)
    return 200, "[]"


def test_requests_of_one_task_run_at_once(spark):
    requests = spark.range(100).selectExpr("id AS request_id", "'https://feed.invalid/' || id AS url", "30 AS timeout_s").coalesce(1)
    fetch(requests.limit(1), slow_transport).collect()
    start = time.monotonic()
    rows = fetch(requests, slow_transport, at_once=50).collect()
    assert time.monotonic() - start < 10  # one after another they would take 30 s
    assert sorted((r.request_id, r.attempt, r.status) for r in rows) == [(i, 1, 200) for i in range(100)]


def rows_at_once(spark, rows):
    sizes = rows.mapInPandas(lambda batches: (b.head(1).assign(id=len(b)) for b in batches), "id long")
    return max(r.id for r in sizes.collect())


def test_requests_reach_python_in_small_batches(spark):
    setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with small_batches(spark, 50):
        assert rows_at_once(spark, spark.range(0, 1000, 1, 1)) == 50
    assert rows_at_once(spark, spark.range(0, 1000, 1, 1)) == 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting


def test_long_requests_reach_python_in_smaller_batches(spark):
    long = spark.range(0, 200, 1, 1).selectExpr("id", "repeat('x', 50000) AS url")
    with small_batches(spark):
        assert rows_at_once(spark, long) <= BATCH_BYTES / 50_000 + 1


def test_attempts_of_a_new_folder_need_no_python_on_executors(spark, capsys):
    landed = landed_attempts(spark, run_folder(spark, "test-nothing-landed"))
    landed.explain()
    assert "LocalTableScan" in capsys.readouterr().out
    assert landed.collect() == []
