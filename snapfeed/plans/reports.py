"""Business reports over the published table and the staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.functions.conversions import is_blank, strip_outer
from snapfeed.operators.sketches import approx_distinct, approx_quantiles
from snapfeed.plans.staged import checked_lines
from snapfeed.schema import KEY, MONEY_SUM
from snapfeed.sources.landing import read_table

LANDING_TABLES = ["feed_requests", "txn_payloads", "roster_payloads", "txn_staged", "txn_snapshot", "roster_defaults"]


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The currently published table."""
    return read_table(spark, root, "txn_snapshot")


def money_sum(c) -> F.Column:
    """Sum of money as DECIMAL(20,2)."""
    return F.sum(c).cast(MONEY_SUM)


def daily_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sales per sale date and country, with returned amounts split out."""
    returned = F.when(F.col("is_returned"), F.col("total_price")).otherwise(F.lit(0))
    return (
        snapshot(spark, root)
        .groupBy("transaction_date", "shipping_country")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast("long").alias("units"),
            money_sum("total_price").alias("gross"),
            money_sum(returned).alias("returned"),
        )
        .withColumn("net", (F.col("gross") - F.col("returned")).cast(MONEY_SUM))
    )


def category_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Return rate and revenue per product category."""
    return (
        snapshot(spark, root)
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if("is_returned").alias("returns"),
            money_sum("total_price").alias("revenue"),
        )
        .withColumn("return_rate", F.col("returns") / F.col("transactions"))
        .select("product_category", "transactions", "returns", "return_rate", "revenue")
    )


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share per month and method; the month window runs over the small aggregate only."""
    per = (
        snapshot(spark, root)
        .groupBy(F.trunc("transaction_date", "month").alias("sale_month"), "payment_method")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("total_price").alias("revenue"))
    )
    month_total = F.sum("transactions").over(Window.partitionBy("sale_month"))
    return per.withColumn("share", F.col("transactions") / month_total)


def top_products_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n products with the most revenue; a per-task top-n merged once."""
    top = (
        snapshot(spark, root)
        .groupBy("product_id")
        .agg(money_sum("total_price").alias("revenue"), F.sum("quantity").cast("long").alias("units"))
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("revenue_rank"), "product_id", "revenue", "units")


def user_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per account; the distinct-day count aggregates (user, day) pairs first, so a huge account is split."""
    spend = F.when(~F.col("is_returned"), F.col("total_price")).otherwise(F.lit(0))
    return snapshot(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum(spend).alias("spend"),
        F.count_if("is_returned").alias("returns"),
        F.countDistinct("transaction_date").alias("active_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def approx_distinct_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per sale date among valid staged lines."""
    valid = checked_lines(spark, root).filter(F.size("violations") == 0)
    return valid.groupBy("transaction_date").agg(
        approx_distinct("user_id").alias("distinct_users"), F.count(F.lit(1)).alias("lines")
    )


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of line totals per country."""
    q = approx_quantiles("total_price", [0.5, 0.9, 0.99])
    return (
        snapshot(spark, root)
        .groupBy("shipping_country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("shipping_country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_hitter_users(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all staged lines (copies counted).

    Counts per account are combined map-side, so the largest account costs one
    partial row per task; the total is a scalar computed first.
    """
    users = read_table(spark, root, "txn_staged").select(strip_outer("user_id").alias("user_id")).filter(
        ~is_blank("user_id")
    )
    n = users.count()
    counts = users.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    return counts.filter(F.col("est_lines") >= F.lit(share * n)).withColumn(
        "share", F.col("est_lines") / F.lit(float(n) if n else 1.0)
    )


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n rows in key order (a top-n, not a sort of the table)."""
    return snapshot(spark, root).orderBy(KEY).limit(n)


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows of each landing table, one grouped pass per table."""
    parts = []
    for name in LANDING_TABLES:
        df = read_table(spark, root, name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and spend of each first-purchase month's accounts, month by month after it.

    Rows are reduced to one per account and month first, so a huge account costs no more than any other.
    """
    sales = read_table(spark, root, "txn_snapshot")
    kept = F.when(~F.col("is_returned"), F.col("total_price")).otherwise(0).cast(MONEY_SUM)
    months = sales.groupBy("user_id", F.trunc("transaction_date", "month").alias("month")).agg(F.sum(kept).alias("spend"))
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.join(cohorts, "user_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("buyers"), F.sum("spend").cast(MONEY_SUM).alias("spend")
    )
    sizes = active.filter("months_since = 0").select("cohort_month", F.col("buyers").alias("accounts"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "buyers", (F.col("buyers") / F.col("accounts")).alias("retention"), "spend"
    )


# Reference SQL (DuckDB dialect) stating what the reports above return.
DAILY_REVENUE_BY_COUNTRY_SQL = """
SELECT transaction_date, shipping_country, count(*) AS transactions, sum(quantity)::BIGINT AS units,
       sum(total_price)::DECIMAL(20,2) AS gross,
       coalesce(sum(total_price) FILTER (WHERE is_returned), 0)::DECIMAL(20,2) AS returned,
       (sum(total_price) - coalesce(sum(total_price) FILTER (WHERE is_returned), 0))::DECIMAL(20,2) AS net
FROM txn_snapshot GROUP BY transaction_date, shipping_country
"""

CATEGORY_RETURN_RATE_SQL = """
SELECT product_category, count(*) AS transactions, count(*) FILTER (WHERE is_returned) AS returns,
       (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) AS return_rate,
       sum(total_price)::DECIMAL(20,2) AS revenue
FROM txn_snapshot GROUP BY product_category
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT sale_month, payment_method, transactions, revenue,
       transactions::DOUBLE / sum(transactions) OVER (PARTITION BY sale_month) AS share
FROM (SELECT date_trunc('month', transaction_date)::DATE AS sale_month, payment_method,
             count(*) AS transactions, sum(total_price)::DECIMAL(20,2) AS revenue
      FROM txn_snapshot GROUP BY 1, 2)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC, product_id))::INT AS revenue_rank, product_id, revenue, units
FROM (SELECT product_id, sum(total_price)::DECIMAL(20,2) AS revenue, sum(quantity)::BIGINT AS units
      FROM txn_snapshot GROUP BY product_id)
ORDER BY revenue DESC, product_id LIMIT 10
"""

USER_SPEND_SQL = """
SELECT user_id, count(*) AS transactions,
       coalesce(sum(total_price) FILTER (WHERE NOT is_returned), 0)::DECIMAL(20,2) AS spend,
       count(*) FILTER (WHERE is_returned) AS returns, count(DISTINCT transaction_date) AS active_days,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM txn_snapshot GROUP BY user_id
"""

PREVIEW_SQL = "SELECT * FROM txn_snapshot ORDER BY transaction_id LIMIT 5"

ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in LANDING_TABLES
)

BUYER_COHORT_RETENTION_SQL = """
WITH s AS (SELECT *, date_trunc('month', transaction_date)::DATE AS month,
             date_trunc('month', min(transaction_date) OVER (PARTITION BY user_id))::DATE AS cohort_month FROM txn_snapshot),
     a AS (SELECT cohort_month, count(DISTINCT user_id) AS accounts FROM s GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(DISTINCT user_id) AS buyers,
  count(DISTINCT user_id) / any_value(accounts) AS retention,
  coalesce(sum(total_price) FILTER (WHERE NOT is_returned), 0)::DECIMAL(20, 2) AS spend
FROM s JOIN a USING (cohort_month) GROUP BY cohort_month, month
"""
