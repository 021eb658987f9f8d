"""Round trips: table rows packed as JSON pages parse back to the same rows."""

import os

from pyspark.sql import functions as F

from snapfeed.operators.validation import check_records
from snapfeed.schema import RAW_SCHEMA, TABLE_NAMES
from snapfeed.sources.json_pages import parse_records
from snapfeed.sources.landing import read_table
from tests.conftest import data_root


def test_json_pages_round_trip(spark):
    root = os.path.join(data_root(), "sf0.01")
    snapshot = read_table(spark, root, "txn_snapshot")
    raw = snapshot.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if f.name in ("price_per_unit", "total_price")
            else F.col(f.name).cast("string").alias(f.name) if f.name == "transaction_date"
            else F.col(f.name)
            for f in RAW_SCHEMA.fields
        ]
    )
    pages = raw.groupBy(F.col("user_id").alias("request_id")).agg(
        F.to_json(F.collect_list(F.struct(*[f.name for f in RAW_SCHEMA.fields]))).alias("body")
    )
    records = parse_records(pages, ["request_id"])
    assert records.count() == snapshot.count()
    back = check_records(records, ["request_id"])
    assert back.filter(F.size("violations") > 0).count() == 0
    got = back.select(*TABLE_NAMES)
    assert got.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(got).count() == 0
