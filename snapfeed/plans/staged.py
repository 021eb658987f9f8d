"""Jobs over staged CSV lines (``txn_staged``): conversion, violations, outcomes.

A staged file is one load batch.  Repeated copies of a line are identical, so
lines are the distinct rows; duplicate keys are counted within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.functions import (
    date_status,
    is_blank,
    line_total,
    parse_date,
    parse_decimal_number,
    parse_flag,
    parse_integer,
    strip_outer,
    table_text,
    to_money,
)
from snapfeed.operators.validation import (
    add_duplicate_keys,
    check_staged_lines,
    explode_violations,
)
from snapfeed.schema import KEY, LENGTH_LIMITS, TABLE_NAMES, TEXT_COLUMNS
from snapfeed.sources.landing import read_table

LINE = ["file_name", "row_no"]
# Staged files live at staging/<run date>/part-....csv
RUN_DATE_IN_PATH = r"staging/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def run_date_of(file_name: str = "file_name"):
    """The run date in a staged file's path."""
    return F.try_to_date(F.regexp_extract(F.col(file_name), RUN_DATE_IN_PATH, 1), "yyyy-MM-dd")


def staged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of all staged files."""
    return read_table(spark, root, "txn_staged").distinct()


def line_keys(staged: DataFrame) -> DataFrame:
    """Distinct (file_name, row_no, stripped key): copies of a line share their key."""
    return staged.select(*LINE, table_text(KEY).alias("_key")).distinct()


def checked_lines(spark: SparkSession, root: str) -> DataFrame:
    """Converted lines with all violations, duplicate keys included."""
    raw = read_table(spark, root, "txn_staged")
    checked = check_staged_lines(raw.distinct(), LINE)
    return add_duplicate_keys(checked, scope=["file_name"], row_id=["row_no"], keys=line_keys(raw))


def conform_text(spark: SparkSession, root: str) -> DataFrame:
    """The five text fields as the table stores them: stripped, NULL as ''."""
    return staged_lines(spark, root).select(*LINE, *[table_text(c).alias(c) for c in TEXT_COLUMNS])


def conform_boolean(spark: SparkSession, root: str) -> DataFrame:
    """The returned flag: true only for 'true' in any case."""
    return staged_lines(spark, root).select(*LINE, parse_flag("is_returned").alias("is_returned"))


def conform_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Integer and double fields, counting missing and unparsable values per line."""
    ints = ["user_id", "quantity"]
    doubles = ["price_per_unit", "total_price"]
    parsed = {c: parse_integer(c) for c in ints} | {c: parse_decimal_number(c) for c in doubles}
    n_required = sum(is_blank(c).cast("int") for c in ints + doubles)
    n_bad = sum((~is_blank(c) & parsed[c].isNull()).cast("int") for c in ints + doubles)
    return staged_lines(spark, root).select(
        *LINE,
        *[parsed[c].alias(c) for c in ints + doubles],
        n_required.alias("n_required"),
        n_bad.alias("n_bad_number"),
    )


def conform_money(spark: SparkSession, root: str) -> DataFrame:
    """Price and recomputed total as DECIMAL(10,2), flagging values that do not fit."""
    price = parse_decimal_number("price_per_unit")
    quantity = parse_integer("quantity")
    return (
        staged_lines(spark, root)
        .select(*LINE, price.alias("_p"), quantity.alias("_q"))
        .filter(F.col("_p").isNotNull() & F.col("_q").isNotNull())
        .select(
            *LINE,
            to_money("_p").alias("price_per_unit"),
            to_money(line_total("_p", "_q")).alias("total_price"),
            to_money("_p").isNull().alias("price_out_of_range"),
            to_money(line_total("_p", "_q")).isNull().alias("total_out_of_range"),
        )
    )


def conform_date(spark: SparkSession, root: str) -> DataFrame:
    """Sale date from ISO or month-first text, with status ok / required / bad_date."""
    return staged_lines(spark, root).select(
        *LINE,
        parse_date("transaction_date").alias("transaction_date"),
        date_status("transaction_date").alias("status"),
    )


def conform_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every line in the table's types, with ``valid`` false when any rule is broken."""
    return checked_lines(spark, root).select(
        *LINE, *TABLE_NAMES, (F.size("violations") == 0).alias("valid")
    )


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stripped text values longer than the table's declared limits."""
    items = [
        F.when(
            F.char_length(strip_outer(c)) > F.lit(limit),
            F.struct(
                F.lit(c).alias("column_name"),
                F.char_length(strip_outer(c)).alias("length"),
                F.lit(limit).alias("max_length"),
            ),
        )
        for c, limit in LENGTH_LIMITS.items()
    ]
    return (
        staged_lines(spark, root)
        .select(*LINE, F.explode(F.filter(F.array(*items), lambda v: v.isNotNull())).alias("_v"))
        .select(*LINE, "_v.column_name", "_v.length", "_v.max_length")
    )


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose key is missing, or shared with another line of the same file."""
    keyed = line_keys(read_table(spark, root, "txn_staged"))
    counted = add_duplicate_keys(
        keyed.withColumn("violations", F.array().cast("array<struct<column_name:string,rule:string>>")),
        scope=["file_name"],
        row_id=["row_no"],
    )
    return counted.select(
        *LINE,
        F.nullif(F.col("_key"), F.lit("")).alias("transaction_id"),
        F.when(F.col("_key") == F.lit(""), F.lit("missing_key"))
        .when(F.col("key_lines").isNotNull(), F.lit("duplicate_key"))
        .alias("rule"),
        F.col("key_lines"),
    ).filter(F.col("rule").isNotNull())


def null_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines (copies counted), NULL keys and empty keys."""
    key = F.col(KEY)
    return (
        read_table(spark, root, "txn_staged")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(key.isNull()).alias("null_keys"),
            F.count_if(key.isNotNull() & (strip_outer(key) == F.lit(""))).alias("empty_keys"),
        )
    )


def staged_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of every staged line: one row per line, column and rule."""
    return explode_violations(checked_lines(spark, root), LINE)


def file_outcomes(checked: DataFrame) -> DataFrame:
    """Per staged file: run date, lines, violations, bad lines and acceptance."""
    return checked.groupBy("file_name").agg(
        F.first(run_date_of()).alias("run_date"),
        F.count(F.lit(1)).alias("record_count"),
        F.sum(F.size("violations")).cast("long").alias("violations"),
        F.count_if(F.size("violations") > 0).alias("bad_lines"),
    ).withColumn("accepted", (F.col("violations") == 0) & (F.col("record_count") > 0))


def staged_file_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each staged file would load, with its line and violation counts."""
    return file_outcomes(checked_lines(spark, root)).select(
        "file_name", "run_date", "record_count", "violations", "bad_lines", "accepted"
    )


def violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations per run date, column and rule, for the daily quality report.

    A line has at most one row per (column, rule), so the line count of a
    group equals its violation count.
    """
    return (
        explode_violations(checked_lines(spark, root), LINE)
        .groupBy(run_date_of().alias("run_date"), "column_name", "rule")
        .agg(
            F.count(F.lit(1)).alias("violations"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("file_name").alias("files"),
        )
    )


def reasons(violations: str = "violations"):
    """Sorted distinct 'column:rule' strings of a violations array."""
    return F.array_sort(
        F.array_distinct(F.transform(F.col(violations), lambda v: F.concat_ws(":", v["column_name"], v["rule"])))
    )


# Reference SQL (DuckDB dialect).  WS is the set of outer white-space characters.
_WS = "(' ' || chr(9) || chr(13) || chr(10))"

CONFORM_TEXT_SQL = f"""
SELECT DISTINCT file_name, row_no,
  coalesce(trim(transaction_id, {_WS}), '') AS transaction_id,
  coalesce(trim(product_id, {_WS}), '') AS product_id,
  coalesce(trim(product_category, {_WS}), '') AS product_category,
  coalesce(trim(payment_method, {_WS}), '') AS payment_method,
  coalesce(trim(shipping_country, {_WS}), '') AS shipping_country
FROM txn_staged
"""

CONFORM_BOOLEAN_SQL = f"""
SELECT DISTINCT file_name, row_no, coalesce(lower(trim(is_returned, {_WS})) = 'true', false) AS is_returned
FROM txn_staged
"""

CONFORM_DATE_SQL = f"""
WITH s AS (SELECT DISTINCT file_name, row_no, trim(transaction_date, {_WS}) AS d FROM txn_staged),
p AS (
  SELECT file_name, row_no, d,
    CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(d, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(d, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(d, '%m/%d/%Y')::DATE
    END AS transaction_date
  FROM s)
SELECT file_name, row_no, transaction_date,
  CASE WHEN d IS NULL OR d = '' THEN 'required' WHEN transaction_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM p
"""

CONFORM_NUMERIC_SQL = f"""
WITH s AS (
  SELECT DISTINCT file_name, row_no, trim(user_id, {_WS}) AS u, trim(quantity, {_WS}) AS q,
         trim(price_per_unit, {_WS}) AS p, trim(total_price, {_WS}) AS t
  FROM txn_staged),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS ui,
    CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS qi,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS pd,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS td
  FROM s)
SELECT file_name, row_no, ui AS user_id, qi AS quantity, pd AS price_per_unit, td AS total_price,
  ((coalesce(u, '') = '')::INT + (coalesce(q, '') = '')::INT + (coalesce(p, '') = '')::INT
   + (coalesce(t, '') = '')::INT) AS n_required,
  ((coalesce(u, '') <> '' AND ui IS NULL)::INT + (coalesce(q, '') <> '' AND qi IS NULL)::INT
   + (coalesce(p, '') <> '' AND pd IS NULL)::INT + (coalesce(t, '') <> '' AND td IS NULL)::INT) AS n_bad_number
FROM v
"""

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT file_name, row_no, '{c}' AS column_name, length(trim({c}, {_WS}))::INT AS length, "
    f"{n} AS max_length FROM txn_staged WHERE length(trim({c}, {_WS})) > {n}"
    for c, n in LENGTH_LIMITS.items()
)

KEY_VIOLATIONS_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, row_no, trim(transaction_id, {_WS}) AS k FROM txn_staged),
c AS (SELECT *, count(*) FILTER (WHERE coalesce(k, '') <> '') OVER (PARTITION BY file_name, k) AS n FROM l)
SELECT file_name, row_no, nullif(k, '') AS transaction_id,
  CASE WHEN coalesce(k, '') = '' THEN 'missing_key' ELSE 'duplicate_key' END AS rule,
  CASE WHEN coalesce(k, '') = '' THEN NULL ELSE n END AS key_lines
FROM c WHERE coalesce(k, '') = '' OR n > 1
"""

NULL_KEY_COUNT_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE transaction_id IS NULL) AS null_keys,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND trim(transaction_id, {_WS}) = '') AS empty_keys
FROM txn_staged GROUP BY file_name
"""
