"""Conversion of feed rows to the table's types, with every rule violation listed.

Two inputs share the same rules: staged CSV lines (all fields text) and records
parsed from JSON pages (fields already typed by the JSON reader).  For each row
the result carries the converted table columns and ``violations``, an array of
``(column_name, rule)`` structs, empty for a valid row.  Rules:

``missing_key``    key NULL or empty after stripping
``duplicate_key``  the same non-empty key on two or more rows of one batch
``required``       user_id, quantity, price_per_unit or transaction_date missing
``bad_number``     a numeric text that does not parse (staged text only)
``bad_date``       date text that is neither yyyy-MM-dd nor M/d/yyyy of a real day
``too_long``       stripped text longer than the column's declared limit
``out_of_range``   rounded price or recomputed total of magnitude 10^8 or more
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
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
from snapfeed.schema import KEY, LENGTH_LIMITS, TABLE_NAMES

MISSING_KEY = "missing_key"
DUPLICATE_KEY = "duplicate_key"
REQUIRED = "required"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"

Check = tuple[Column, str, str]


VIOLATION_TYPE = "array<struct<column_name:string,rule:string>>"


def _no_violations() -> Column:
    return F.array().cast(VIOLATION_TYPE)


def violation_array(checks: Iterable[Check]) -> Column:
    """Array of (column_name, rule) structs for the checks whose condition holds.

    Built as a ``concat`` of one-element-or-empty arrays, which stays inside
    generated code (a lambda ``filter`` would be interpreted row by row).
    """
    items = [
        F.when(
            F.coalesce(cond, F.lit(False)),
            F.array(F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"))),
        ).otherwise(_no_violations())
        for cond, col, rule in checks
    ]
    return F.concat(*items)


def _length_checks(source: dict[str, Column]) -> list[Check]:
    return [
        (F.char_length(strip_outer(source[name])) > F.lit(limit), name, TOO_LONG)
        for name, limit in LENGTH_LIMITS.items()
    ]


def _range_checks(price_d: Column, price_m: Column, total_d: Column, total_m: Column) -> list[Check]:
    return [
        (price_d.isNotNull() & price_m.isNull(), "price_per_unit", OUT_OF_RANGE),
        (total_d.isNotNull() & total_m.isNull(), "total_price", OUT_OF_RANGE),
    ]


def check_staged_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Convert staged text lines and list the violations that need no other line.

    Output: ``keep`` columns, the 11 table columns, ``_key`` (stripped key, ''
    when missing) and ``violations``.  :func:`add_duplicate_keys` adds the
    batch-wide duplicate rule.
    """
    parsed = lines.select(
        *keep,
        *[strip_outer(n).alias(n) for n in TABLE_NAMES],
        parse_integer("user_id").alias("_user_id"),
        parse_integer("quantity").alias("_quantity"),
        parse_decimal_number("price_per_unit").alias("_price"),
    )
    c = {n: F.col(n) for n in TABLE_NAMES}
    user_id = F.col("_user_id")
    quantity = F.col("_quantity")
    price_d = F.col("_price")
    total_d = line_total(price_d, quantity)
    checks: list[Check] = [(is_blank(c[KEY]), KEY, MISSING_KEY)]
    for name in ("user_id", "quantity", "price_per_unit", "transaction_date"):
        checks.append((is_blank(c[name]), name, REQUIRED))
    checks += [
        (~is_blank(c["user_id"]) & user_id.isNull(), "user_id", BAD_NUMBER),
        (~is_blank(c["quantity"]) & quantity.isNull(), "quantity", BAD_NUMBER),
        (~is_blank(c["price_per_unit"]) & price_d.isNull(), "price_per_unit", BAD_NUMBER),
        (date_status(c["transaction_date"]) == F.lit(BAD_DATE), "transaction_date", BAD_DATE),
    ]
    checks += _length_checks(c)
    checks += _range_checks(price_d, to_money(price_d), total_d, to_money(total_d))
    return parsed.select(
        *keep,
        table_text(c[KEY]).alias(KEY),
        user_id.alias("user_id"),
        table_text(c["product_id"]).alias("product_id"),
        table_text(c["product_category"]).alias("product_category"),
        quantity.alias("quantity"),
        to_money(price_d).alias("price_per_unit"),
        table_text(c["payment_method"]).alias("payment_method"),
        parse_date(c["transaction_date"]).alias("transaction_date"),
        table_text(c["shipping_country"]).alias("shipping_country"),
        parse_flag(c["is_returned"]).alias("is_returned"),
        to_money(total_d).alias("total_price"),
        table_text(c[KEY]).alias("_key"),
        violation_array(checks).alias("violations"),
    )


def check_records(records: DataFrame, keep: list[str]) -> DataFrame:
    """Convert records parsed from JSON pages and list their single-record violations.

    A field of the wrong JSON type was already read as NULL, so it shows up as
    ``required``; ``is_returned`` is true only for JSON ``true``.
    """
    c = {n: F.col(n) for n in TABLE_NAMES}
    price_d = c["price_per_unit"]
    total_d = line_total(price_d, c["quantity"])
    checks: list[Check] = [(is_blank(c[KEY]), KEY, MISSING_KEY)]
    checks += [(c[n].isNull(), n, REQUIRED) for n in ("user_id", "quantity", "price_per_unit")]
    status = date_status(c["transaction_date"])
    checks += [
        (status == F.lit(REQUIRED), "transaction_date", REQUIRED),
        (status == F.lit(BAD_DATE), "transaction_date", BAD_DATE),
    ]
    checks += _length_checks(c)
    checks += _range_checks(price_d, to_money(price_d), total_d, to_money(total_d))
    return records.select(
        *keep,
        table_text(c[KEY]).alias(KEY),
        c["user_id"],
        table_text(c["product_id"]).alias("product_id"),
        table_text(c["product_category"]).alias("product_category"),
        c["quantity"],
        to_money(price_d).alias("price_per_unit"),
        table_text(c["payment_method"]).alias("payment_method"),
        parse_date(c["transaction_date"]).alias("transaction_date"),
        table_text(c["shipping_country"]).alias("shipping_country"),
        F.coalesce(c["is_returned"], F.lit(False)).alias("is_returned"),
        to_money(total_d).alias("total_price"),
        table_text(c[KEY]).alias("_key"),
        violation_array(checks).alias("violations"),
    )


def add_duplicate_keys(
    checked: DataFrame, scope: list[str], row_id: list[str], keys: DataFrame | None = None
) -> DataFrame:
    """Add ``key_lines`` and the ``duplicate_key`` rule for keys shared within ``scope``.

    Counts come from a grouped aggregate (combined map-side, so a hot key costs
    one partial row per task) and are joined back.  Rows with a missing key get
    a unique join value built from ``row_id`` so they spread over all tasks
    instead of meeting in one.  The few repeated keys are rebalanced after the
    count: Spark then judges them by their own size and may broadcast them, or
    split a hot key in the join.

    ``keys`` may supply the distinct (scope, row_id, _key) rows from a narrower
    source, so the count need not recompute ``checked``.
    """
    counts = (
        (keys if keys is not None else checked)
        .filter(F.col("_key") != F.lit(""))
        .groupBy(*scope, "_key")
        .agg(F.count(F.lit(1)).alias("key_lines"))
        .filter(F.col("key_lines") > 1)
        .withColumnRenamed("_key", "_join_key")
        .hint("rebalance")
    )
    salt = F.concat_ws("\u0000", F.lit(""), *[F.col(c).cast("string") for c in row_id])
    join_key = F.when(F.col("_key") != F.lit(""), F.col("_key")).otherwise(salt)
    joined = checked.withColumn("_join_key", join_key).join(counts, on=[*scope, "_join_key"], how="left")
    dup = F.when(
        F.col("key_lines").isNotNull(),
        F.array(F.struct(F.lit(KEY).alias("column_name"), F.lit(DUPLICATE_KEY).alias("rule"))),
    ).otherwise(_no_violations())
    return joined.drop("_join_key").withColumn("violations", F.concat(F.col("violations"), dup))


def explode_violations(checked: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row, column_name, rule); the key is NULL when it was missing."""
    return checked.select(
        *keep,
        F.nullif(F.col("_key"), F.lit("")).alias("transaction_id"),
        F.explode("violations").alias("_v"),
    ).select(*keep, "transaction_id", F.col("_v.column_name").alias("column_name"), F.col("_v.rule").alias("rule"))
