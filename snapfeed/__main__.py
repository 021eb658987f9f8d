"""Command line for the daily jobs.

    python -m snapfeed daily-run --root <landing folder> --table transactions --out <folder kept between runs>
    python -m snapfeed daily-load --root <landing folder> --table transactions [--run-date 2025-08-02]
    python -m snapfeed load-history --root <landing folder> --table transactions
    python -m snapfeed staged-load --root <landing folder> --table transactions --file <staged file name>
    python -m snapfeed roster-fanout --root <landing folder> --out <folder>
    python -m snapfeed export-csv --root <landing folder> --run-date 2025-08-02 --out <folder>

The session comes from the environment (spark-submit settings); every job
writes only under ``spark.checkpoint.dir`` and the folders it is given.
A rejected batch exits with status 1 and leaves the table unchanged.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from snapfeed.operators.quality import QualityCheckFailed
from snapfeed.plans import daily, exports, roster, transactions
from snapfeed.sources.landing import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapfeed")
    parser.add_argument("job", choices=["daily-run", "daily-load", "load-history", "staged-load", "roster-fanout", "export-csv"])
    parser.add_argument("--root", required=True, help="folder holding the landing tables as <name>.parquet")
    parser.add_argument("--table", default="transactions", help="catalog name of the published table")
    parser.add_argument("--folder", help="folder of the table's snapshots, kept between runs (default: tables/<table> under spark.checkpoint.dir)")
    parser.add_argument("--run-date", type=dt.date.fromisoformat)
    parser.add_argument("--file", help="staged file name to load")
    parser.add_argument("--out", help="output folder")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"snapfeed {args.job}").getOrCreate()
    try:
        if args.job == "daily-run":
            table = transactions.transactions_table(spark, args.root, name=args.table, folder=args.folder)
            requests, defaults = (read_table(spark, args.root, name) for name in ("feed_requests", "roster_defaults"))
            daily.run_days(requests, args.out, table, defaults).orderBy("run_date").show(1000, truncate=False)
        elif args.job == "daily-load":
            table = transactions.transactions_table(spark, args.root, name=args.table, folder=args.folder)
            run_date = args.run_date or transactions.latest_run_date(spark, args.root)
            print(transactions.load_day(spark, args.root, run_date, table).report)
        elif args.job == "load-history":
            table = transactions.transactions_table(spark, args.root, name=args.table, folder=args.folder)
            for outcome in transactions.load_history(spark, args.root, table):
                print(outcome.run_date, "accepted" if outcome.accepted else "rejected", outcome.record_count)
        elif args.job == "staged-load":
            table = transactions.transactions_table(spark, args.root, name=args.table, folder=args.folder)
            print(exports.load_staged_file(spark, args.root, args.file, table))
        elif args.job == "roster-fanout":
            roster.roster_fanout(spark, args.root).write.mode("overwrite").parquet(args.out)
        elif args.job == "export-csv":
            exports.extract_to_csv(spark, args.root, args.run_date, args.out)
    except (transactions.BatchRejected, QualityCheckFailed, exports.RequestsFailed, daily.FeedsFailed) as exc:
        logging.error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
