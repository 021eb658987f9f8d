"""The daily run: both feeds from URL to result, resumed after a stop, each failing alone."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snapfeed.plans import daily
from snapfeed.schema import TABLE_SCHEMA
from snapfeed.session import run_folder, unique_name
from snapfeed.sinks.tables import SnapshotTable

DAYS = [dt.date(2025, 8, d) for d in (1, 2, 3, 4)]
DEFAULTS = [(0, "Station", "Ann"), (1, "Station", "Bo")]  # made-up members


def record(key):
    return {
        "transaction_id": key, "user_id": 1, "product_id": "P", "product_category": "c", "quantity": 2,
        "price_per_unit": 1.5, "payment_method": "card", "transaction_date": "2025-08-01", "shipping_country": "NO",
        "is_returned": False, "total_price": 0.0,
    }


# Made-up responses: the second page of 2 August never comes, the roster of 2 August is unusable.
PAGES = {
    "/t1": [record("A"), record("B")],
    "/t2": [record("C")],
    "/t4": [record("D"), record("E"), record("F")],
    "/r1": {"number": 1, "people": [{"craft": "Ship", "name": "Cy"}]},
    "/r2": {"number": 1},
    "/r3": {"number": 0, "people": []},
}


def transport(url, timeout):
    name = "/" + url.rsplit("/", 1)[1]
    return (200, json.dumps(PAGES[name])) if name in PAGES else (503, "busy")


@pytest.fixture
def setting(spark):
    rows = [(1, "transactions", 0, "t1"), (2, "transactions", 1, "t2"), (3, "transactions", 1, "gone"), (4, "transactions", 3, "t4")]
    rows += [(5, "roster", 0, "r1"), (6, "roster", 1, "r2"), (7, "roster", 2, "r3")]
    requests = spark.createDataFrame(
        [(i, feed, DAYS[d], f"https://feed.invalid/{name}", 30) for i, feed, d, name in rows],
        "request_id long, feed string, run_date date, url string, timeout_s int",
    )
    table = SnapshotTable(spark, unique_name("daily"), run_folder(spark, "test-daily-table"), TABLE_SCHEMA)
    table.ensure()
    return requests, run_folder(spark, "test-daily"), table, spark.createDataFrame(DEFAULTS, "member_index int, craft string, name string")


WANT = [(DAYS[0], 2, 0, True, 2, 0, 1), (DAYS[1], 5, 1, False, 2, 1, 2), (DAYS[2], 1, 0, False, 2, 0, 0), (DAYS[3], 1, 0, True, 3, 0, 0)]


def test_days_are_reported_and_results_kept(spark, setting):
    requests, folder, table, defaults = setting
    first = requests.filter(F.col("run_date") < DAYS[2])
    assert sorted(map(tuple, daily.run_days(first, folder, table, defaults, transport, pause=0).collect())) == WANT[:2]
    for _ in range(2):  # later days join in; a finished run changes nothing
        assert sorted(map(tuple, daily.run_days(requests, folder, table, defaults, transport, pause=0).collect())) == WANT
    assert sorted(r.transaction_id for r in table.read().collect()) == ["D", "E", "F"]
    assert [r.publication for r in table.history().orderBy("publication").collect()] == [1, 2]
    lines = daily.greeting_lines(spark, folder).collect()
    assert sorted((r.run_date, r.request_id, r.name) for r in lines) == [(DAYS[0], 5, "Cy"), (DAYS[1], 6, "Ann"), (DAYS[1], 6, "Bo")]


def test_a_failing_feed_stops_neither_the_other_nor_a_later_run(spark, setting, monkeypatch):
    requests, folder, table, defaults = setting

    def broken(*args):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(daily, "load_transactions", broken)
        with pytest.raises(daily.FeedsFailed):
            daily.run_days(requests, folder, table, defaults, transport, pause=0)
    assert {r.feed for r in daily.ledger(spark, folder).collect()} == {"start", "roster"}
    with monkeypatch.context() as patch:
        patch.setattr(daily, "load_history", broken)  # days are then loaded one by one
        assert sorted(map(tuple, daily.run_days(requests, folder, table, defaults, transport, pause=0).collect())) == WANT
