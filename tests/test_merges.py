"""Merge jobs checked against upserts applied one batch at a time in plain Python."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.plans import merges, payloads, staged, transactions
from snapfeed.schema import KEY, TABLE_NAMES
from snapfeed.session import run_folder
from snapfeed.sinks.merged import MergedTable
from snapfeed.sources.landing import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def as_dict(rows):
    return {r[KEY]: tuple(r[c] for c in TABLE_NAMES) for r in rows}


def test_merge_all_batches_equals_sequential_upserts(spark, root):
    staged_recs = transactions.stage_checked_records(spark, root, run_folder(spark, "test-merge"))
    decisions = sorted(transactions.batch_decisions(spark, root, staged_recs).collect(), key=lambda r: r.run_date)
    table = as_dict(read_table(spark, root, "txn_snapshot").collect())
    for v in decisions:
        if v.accepted:
            batch = staged_recs.filter((F.col("run_date") == v.run_date) & ~F.col("corrupt_page")).collect()
            table.update(as_dict(batch))
    assert as_dict(merges.merge_all_batches(spark, root).collect()) == table


def test_staged_upsert_equals_sequential_file_merges(spark, root):
    checked = staged.checked_lines(spark, root)
    outcomes = sorted(
        (r for r in staged.file_outcomes(checked).collect() if r.accepted), key=lambda r: (r.run_date, r.file_name)
    )
    table = as_dict(read_table(spark, root, "txn_snapshot").collect())
    for o in outcomes:
        table.update(as_dict(checked.filter(F.col("file_name") == o.file_name).collect()))
    assert as_dict(merges.staged_upsert(spark, root).collect()) == table


def test_latest_version_and_return_updates(spark, root):
    recs = merges.valid_versions(spark, root).collect()
    best = {}
    for r in recs:
        order = (r.received_at, r.attempt, r.request_id, r.record_index)
        if r[KEY] not in best or order > best[r[KEY]][0]:
            best[r[KEY]] = (order, r)
    counts = {}
    for r in recs:
        counts[r[KEY]] = counts.get(r[KEY], 0) + 1
    got = {r[KEY]: r for r in merges.latest_version_per_key(spark, root).collect()}
    assert set(got) == set(best)
    for k, r in got.items():
        assert r.total_price == best[k][1].total_price and r.received_at == best[k][1].received_at
        assert r.versions == counts[k]
    stored = {r[KEY]: r for r in read_table(spark, root, "txn_snapshot").collect()}
    want = {k for k, (_, r) in best.items() if r.is_returned and k in stored and not stored[k].is_returned}
    assert {r[KEY] for r in merges.return_updates(spark, root).collect()} == want


def test_snapshot_diff_kinds(spark, root):
    day = transactions.latest_run_date(spark, root)
    batch = as_dict(payloads.batch_records(spark, root, day).filter(F.size("violations") == 0).collect())
    snap = as_dict(read_table(spark, root, "txn_snapshot").collect())
    got = {r[KEY]: (r.change_kind, list(r.changed_columns)) for r in merges.snapshot_diff(spark, root, day).collect()}
    for k in set(batch) | set(snap):
        if k not in snap:
            assert got[k] == ("inserted", [])
        elif k not in batch:
            assert got[k] == ("deleted", [])
        else:
            diff = [c for c, a, b in zip(TABLE_NAMES, snap[k], batch[k]) if a != b]
            assert got[k] == ("updated" if diff else "unchanged", diff)
    assert len(got) == len(set(batch) | set(snap))


@pytest.fixture(scope="module")
def accepted_batches(spark, root):
    """The table's first rows, and those of each accepted run date, as plain dictionaries."""
    staged_recs = transactions.stage_checked_records(spark, root, run_folder(spark, "test-batches"))
    days = sorted(v.run_date for v in transactions.batch_decisions(spark, root, staged_recs).collect() if v.accepted)
    rows = staged_recs.filter(F.col("run_date").isin(days) & ~F.col("corrupt_page")).collect()
    batches = {day: as_dict([r for r in rows if r.run_date == day]) for day in days}
    return as_dict(read_table(spark, root, "txn_snapshot").collect()), batches


def test_change_history_follows_every_batch(spark, root, accepted_batches):
    snapshot, batches = accepted_batches
    versions = {key: [(row, None)] for key, row in snapshot.items()}
    for day, batch in batches.items():
        for key, row in batch.items():
            if key not in versions or versions[key][-1][0] != row:
                versions.setdefault(key, []).append((row, day))
    want = {
        (key, i + 1): (row, day, own[i + 1][1] if i + 1 < len(own) else None)
        for key, own in versions.items()
        for i, (row, day) in enumerate(own)
    }
    got = merges.transaction_change_history(spark, root).collect()
    assert {(r[KEY], r.version): (tuple(r[c] for c in TABLE_NAMES), r.valid_from, r.valid_to) for r in got} == want
    assert len(got) == len(want)


def test_withdrawn_batch_leaves_the_others(spark, root, accepted_batches):
    snapshot, batches = accepted_batches
    first, second, *_ = batches
    folder = run_folder(spark, "test-withdrawal")
    for day, gone in ((first, {first}), (second, {first, second}), (first, {first, second})):
        table = dict(snapshot)
        for d, batch in batches.items():
            table.update({} if d in gone else batch)
        assert as_dict(merges.batch_withdrawal(spark, root, day, folder).collect()) == table


def test_restatements_explain_each_change_of_revenue(spark, root, accepted_batches):
    table, batches = dict(accepted_batches[0]), accepted_batches[1]
    day_of, returned, price = (TABLE_NAMES.index(c) for c in ("transaction_date", "is_returned", "total_price"))

    def revenue():
        sums = {}
        for row in table.values():
            sums[row[day_of]] = sums.get(row[day_of], 0) + (0 if row[returned] else row[price])
        return sums

    want = {}
    for run_date, batch in batches.items():
        before, new = revenue(), {}
        for key, row in batch.items():
            if key not in table and not row[returned]:
                new[row[day_of]] = new.get(row[day_of], 0) + row[price]
        table.update(batch)
        after = revenue()
        for day in after.keys() | before.keys():
            a, b, n = before.get(day, 0), after.get(day, 0), new.get(day, 0)
            if n or b - a - n:
                want[run_date, day] = (a, n, b - a - n, b)
    got = merges.revenue_restatements(spark, root).collect()
    assert {(r.run_date, r.transaction_date): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_merges_commit_each_batch_and_resume(spark, root, accepted_batches):
    folder = run_folder(spark, "test-merge-stop")
    table = merges.merged_table(spark, root, folder)
    stop_before = list(accepted_batches[1])[2]
    commit, done = type(table).commit, []

    def stopping(self, written, label):
        if label == stop_before:
            raise KeyboardInterrupt
        done.append(label)
        commit(self, written, label)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(table), "commit", stopping)
        with pytest.raises(KeyboardInterrupt):
            merges.merge_batches(spark, root, folder)
    expected = dict(accepted_batches[0])
    for day in done[1:]:
        expected.update(accepted_batches[1][day])
    assert len(done) == 3 and as_dict(merges.merged_table(spark, root, folder).read().collect()) == expected
    resumed = merges.merge_all_batches(spark, root, folder)
    assert as_dict(resumed.collect()) == as_dict(merges.merge_all_batches(spark, root).collect())


def test_merged_table_folds_small_commits_only(spark, tmp_path):
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("id", "at", "value")])
    table = MergedTable(spark, str(tmp_path), schema, ["at"], key="id", most_folders=4)
    table.merge(spark.range(20_000).selectExpr("id", "0L AS at", "id AS value"), "first")
    first = table.commits().first().folder
    want = {i: i for i in range(20_000)}
    for at in range(1, 9):
        table.merge(spark.range(5).selectExpr(f"id + {at} AS id", f"{at}L AS at", f"{-at}L AS value"), at)
        table.merge(spark.range(9).selectExpr("id", "99L AS at", "0L AS value"), at)  # the same label again changes nothing
        want |= {i + at: -at for i in range(5)}
        assert first in table._folders and len(table._folders) <= 4
    again = MergedTable(spark, str(tmp_path), schema, ["at"], key="id")
    assert {r.id: r.value for r in again.read().collect()} == want
    assert again.versions().count() == 20_000 + 8 * 5
    assert MergedTable(spark, str(tmp_path / "none"), schema, ["at"], key="id").read().count() == 0


def test_many_commits_rewrite_each_row_only_a_few_times(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("at", T.LongType())])
    table = MergedTable(spark, str(tmp_path), schema, ["at"], key="id", most_folders=8)
    table.merge(spark.range(100_000).selectExpr("uuid() AS id", "0L AS at").coalesce(1), "large")
    rewritten, write = [], table._write
    table._write = lambda rows: rewritten.append(rows.count()) or write(rows)
    for i in range(1, 41):
        batch = str(tmp_path / f"batch-{i}")
        spark.range(1000).selectExpr("uuid() AS id", f"{i}L AS at").coalesce(1).write.parquet(batch)
        table.commit(batch, i)
    assert table.read().count() == 140_000
    assert sum(rewritten) < 80_000
