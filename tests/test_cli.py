"""The command line: an accepted day exits 0, a rejected day exits 1 and leaves the table."""

import os

from snapfeed.__main__ import main
from snapfeed.plans import transactions
from snapfeed.session import run_folder
from tests.conftest import data_root


def test_daily_load_exit_codes(spark):
    root = os.path.join(data_root(), "sf0.01")
    staged = transactions.stage_checked_records(spark, root, run_folder(spark, "test-cli"))
    decisions = {r.run_date: r for r in transactions.batch_decisions(spark, root, staged).collect()}
    accepted = max(d for d, v in decisions.items() if v.accepted)
    rejected = max(d for d, v in decisions.items() if not v.accepted)
    table = "transactions_cli_test"
    assert main(["daily-load", "--root", root, "--table", table, "--run-date", accepted.isoformat()]) == 0
    assert spark.table(table).count() == decisions[accepted].records
    assert main(["daily-load", "--root", root, "--table", table, "--run-date", rejected.isoformat()]) == 1
    assert spark.table(table).count() == decisions[accepted].records
