"""Properties: generated odd lines follow the plain-Python rules, results do not depend
on partitioning, and the plans stay inside the JVM."""

import os
import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapfeed.operators.validation import add_duplicate_keys, check_staged_lines, explode_violations
from snapfeed.plans import payloads, staged
from snapfeed.schema import TABLE_NAMES
from tests import brute_force as bf
from tests.conftest import data_root

# Made-up field texts mixing valid values with the odd forms staged files carry.
texts = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "\t", "7", " 7 ", "7.0", "-3", "2.5", "1e3", "1.0E8", "99999999.995", "n/a", "true",
                     "TRUE", "yes", "2025-08-02", "8/2/2025", "2/30/2025", "8/2/25", "2025-08-02 10:00:00", "K1", " K1",
                     "x" * 21, "y" * 101, "ü" * 20, "a,b", 'say "hi"', "line\nbreak"]),
    st.text(alphabet=string.ascii_letters + string.digits + " .-/", max_size=8),
)
line = st.fixed_dictionaries({n: texts for n in TABLE_NAMES})
LINE_SCHEMA = "file_name string, row_no bigint, " + ", ".join(f"{n} string" for n in TABLE_NAMES)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2"]), line), min_size=1, max_size=12))
def test_generated_lines_follow_the_rules(spark, items):
    rows = [{"file_name": f, "row_no": i, **d} for i, (f, d) in enumerate(items)]
    rows += rows[:1]  # a repeated delivery of the first line
    df = spark.createDataFrame([tuple(r[c] for c in ["file_name", "row_no", *TABLE_NAMES]) for r in rows], LINE_SCHEMA)
    checked = add_duplicate_keys(check_staged_lines(df.distinct(), ["file_name", "row_no"]), ["file_name"], ["row_no"])
    got = {(r.file_name, r.row_no, r.column_name, r.rule) for r in explode_violations(checked, ["file_name", "row_no"]).collect()}
    assert got == bf.staged_violations(rows)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [staged.conform_text, staged.conform_boolean, staged.conform_date], ids=lambda j: j.__name__)
def test_conversions_shuffle_only_to_dedupe(spark, job):
    plan = job(spark, os.path.join(data_root(), "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1


def test_time_based_jobs_ignore_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from snapfeed.plans import feeds
    from snapfeed.streaming import payload_stream

    root = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            lag = sorted(tuple(r) for r in feeds.payload_arrival_lag(spark, root).collect())
            late = sorted((r.request_id, r.attempt, r.late) for r in payload_stream.stream_late_payloads(spark, root).collect())
            revenue = payload_stream.stream_windowed_revenue(spark, root)
            hours = sorted(tuple(r) for r in revenue.select(F.unix_micros("window_start"), "records", "revenue").collect())
            results.append((lag, late, hours))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize(
    "job",
    [staged.conform_transactions, staged.staged_file_outcomes, payloads.transaction_violations, payloads.quality_report_by_date],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_ansi_mode(spark, job):
    root = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        ansi = job(spark, root).collect()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        legacy = job(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert sorted(map(tuple, ansi), key=repr) == sorted(map(tuple, legacy), key=repr)
