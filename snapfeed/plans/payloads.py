"""Jobs over landed transaction pages (``txn_payloads``) and their requests.

The batch of a run date is, per transaction request of that date, the body of
its highest attempt with a 2xx status.  A page is parsed permissively into
records of the raw schema; a corrupt page yields no records and is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.functions import line_total as line_total_expr
from snapfeed.functions import parse_date
from snapfeed.operators.validation import add_duplicate_keys, check_records, explode_violations
from snapfeed.functions import table_text
from snapfeed.schema import KEY, KEY_SCHEMA, RAW_SCHEMA
from snapfeed.session import run_folder, small_tasks
from snapfeed.sources.json_pages import (
    CORRUPT_PAYLOAD,
    corrupt_pages,
    parse_records,
    record_texts,
    with_page_records,
)
from snapfeed.sources.landing import (
    TRANSACTIONS_FEED,
    latest_successful,
    read_table,
    requests_of,
    successful_attempts,
)

PAGE = ["request_id", "attempt"]
RECORD = ["request_id", "attempt", "record_index"]


def payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed transaction responses."""
    return read_table(spark, root, "txn_payloads")


def transaction_requests(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Transaction requests (of one run date, or of all) with their run date."""
    return requests_of(read_table(spark, root, "feed_requests"), TRANSACTIONS_FEED, run_date).select(
        "request_id", "run_date"
    )


def batch_pages(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Chosen page of every transaction request (of one run date, or of all)."""
    reqs = transaction_requests(spark, root, run_date)
    if run_date is not None:
        return latest_successful(payloads(spark, root).join(reqs, "request_id"))
    # Nearly every page belongs to some day, so copies and old attempts go before the join.
    return latest_successful(payloads(spark, root)).join(reqs.groupBy("request_id").agg(F.max("run_date").alias("run_date")), "request_id")


def failed_requests(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Transaction requests without any 2xx attempt (reads no bodies)."""
    ok = payloads(spark, root).filter(F.col("status").between(200, 299)).select("request_id")
    return transaction_requests(spark, root, run_date).join(ok, "request_id", "left_anti")


def batch_keys(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """(run_date, request_id, attempt, record_index, stripped key) of every batch record.

    Parsed with a key-only schema: page acceptance does not depend on the
    fields read, and skipping the other fields makes this pass cheap.
    """
    recs = parse_records(batch_pages(spark, root, run_date), ["run_date", *PAGE], KEY_SCHEMA)
    return recs.select("run_date", *RECORD, table_text(KEY).alias("_key"))


def batch_records(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Converted records of the batch with all record violations, duplicates included."""
    keep = ["run_date", *RECORD]
    recs = parse_records(batch_pages(spark, root, run_date), ["run_date", *PAGE])
    keys = batch_keys(spark, root, run_date)
    return add_duplicate_keys(check_records(recs, keep), scope=["run_date"], row_id=RECORD, keys=keys)


def stage_checked_records(spark: SparkSession, root: str, folder: str, run_date=None) -> DataFrame:
    """Parse the batch pages once and write one row per record or corrupt page.

    Columns: run_date, request_id, attempt, record_index (NULL on a corrupt
    page), corrupt_page, key_was_null, the 11 table columns, ``_key`` and the
    single-record ``violations``.  Written partitioned by run_date.
    """
    pages = with_page_records(batch_pages(spark, root, run_date))
    rows = (
        pages.select(
            "run_date",
            "request_id",
            "attempt",
            F.col("records").isNull().alias("corrupt_page"),
            F.posexplode_outer("records").alias("record_index", "_rec"),
        )
        .filter(F.col("corrupt_page") | F.col("record_index").isNotNull())
        .select(
            "run_date",
            "request_id",
            "attempt",
            F.col("record_index").cast("int").alias("record_index"),
            "corrupt_page",
            *[F.col("_rec." + f.name).alias(f.name) for f in RAW_SCHEMA.fields],
        )
        .withColumn("key_was_null", F.col("transaction_id").isNull())
    )
    checked = check_records(rows, ["run_date", *RECORD, "corrupt_page", "key_was_null"])
    if run_date is None:
        # Many days at once: rebalance lets AQE size the write tasks per run date,
        # so there is no swarm of tiny files and no task holding a whole large day.
        checked = checked.hint("rebalance", "run_date")
    with small_tasks(spark):
        checked.write.partitionBy("run_date").parquet(folder)
    return spark.read.schema(checked.schema).parquet(folder)


def payload_deliveries_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per response attempt with the number of times it was delivered."""
    cols = ["request_id", "attempt", "status", "body", "error", "received_at"]
    return payloads(spark, root).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def parse_transaction_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of every distinct 2xx page, one row per record."""
    return parse_records(successful_attempts(payloads(spark, root)), PAGE)


def corrupt_payloads(spark: SparkSession, root: str) -> DataFrame:
    """2xx pages whose body cannot be read as records."""
    return corrupt_pages(successful_attempts(payloads(spark, root)), PAGE, KEY_SCHEMA)


def line_total(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed record's total recomputed from unit price and quantity."""
    return parse_transaction_records(spark, root).select(
        *RECORD, "price_per_unit", "quantity", line_total_expr("price_per_unit", "quantity").alias("total_price")
    )


def schema_drift_fields(spark: SparkSession, root: str) -> DataFrame:
    """Field names in accepted records that the declared schema does not know."""
    known = [f.name for f in RAW_SCHEMA.fields]
    pages = with_page_records(successful_attempts(payloads(spark, root))).filter(F.col("records").isNotNull())
    fields = (
        pages.select(*PAGE, F.posexplode(record_texts("body")).alias("record_index", "_text"))
        .select(*PAGE, "record_index", F.explode(F.array_distinct(F.json_object_keys("_text"))).alias("field_name"))
        .filter(~F.col("field_name").isin(known))
    )
    lowered = [k.lower() for k in known]
    return fields.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(*PAGE).alias("pages"),
    ).withColumn("case_variant", F.lower("field_name").isin(lowered))


def late_transactions(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Records dated more than ``days`` days before the run date of their page."""
    reqs = read_table(spark, root, "feed_requests").select("request_id", "run_date")
    recs = parse_transaction_records(spark, root).join(reqs, "request_id")
    return (
        recs.select(*RECORD, "transaction_id", "run_date", parse_date("transaction_date").alias("transaction_date"))
        .filter(F.col("transaction_date").isNotNull())
        .withColumn("days_late", F.datediff("run_date", "transaction_date"))
        .filter(F.col("days_late") > F.lit(days))
    )


def source_total_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, how the totals sent by the source differ from the recomputed ones that replace them.

    Covers the records that pass all checks of their own. Pages without a
    request are counted under a NULL run date.
    """
    reqs = read_table(spark, root, "feed_requests").groupBy("request_id").agg(F.max("run_date").alias("run_date"))
    recs = parse_transaction_records(spark, root).withColumn("sent", F.round("total_price", 2).try_cast("decimal(20,2)"))
    valid = check_records(recs, ["request_id", "sent"]).filter(F.size("violations") == 0)
    differs = F.col("sent") != F.col("total_price")
    return (
        valid.join(reqs, "request_id", "left")
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("sent").isNull()).alias("missing"),
            F.count_if(~differs).alias("equal"),
            F.count_if(differs).alias("different"),
            F.coalesce(F.sum(F.when(differs, F.col("sent") - F.col("total_price"))), F.lit(0)).cast("decimal(20,2)").alias("difference"),
        )
    )


def quality_report_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, the record count and NULL-key count its batch would report."""
    dates = transaction_requests(spark, root).select("run_date").distinct()
    recs = parse_records(batch_pages(spark, root), ["run_date", *PAGE], KEY_SCHEMA)
    counts = recs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_transaction_ids"),
    )
    return (
        dates.join(counts, "run_date", "left")
        .select(
            "run_date",
            F.coalesce("record_count", F.lit(0)).alias("record_count"),
            F.coalesce("null_transaction_ids", F.lit(0)).alias("null_transaction_ids"),
        )
        .withColumn("empty_batch", F.col("record_count") == 0)
    )


def transaction_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of every run date's batch, corrupt pages included."""
    keep = ["run_date", *RECORD]
    staged = stage_checked_records(spark, root, f"{run_folder(spark, 'transaction-violations')}/records")
    checked = add_duplicate_keys(staged.filter(~F.col("corrupt_page")), scope=["run_date"], row_id=RECORD)
    records = explode_violations(checked, keep)
    corrupt = staged.filter("corrupt_page").select(
        "run_date",
        *PAGE,
        F.lit(None).cast("int").alias("record_index"),
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(CORRUPT_PAYLOAD).alias("rule"),
    )
    return records.unionByName(corrupt)


# Reference SQL (DuckDB dialect).
PAYLOAD_DELIVERIES_DEDUP_SQL = """
SELECT request_id, attempt, status, body, error, received_at, count(*) AS copies
FROM txn_payloads GROUP BY ALL
"""
