"""Literal edge cases of the column conversions."""

from decimal import Decimal

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapfeed.functions import (
    date_status,
    line_total,
    parse_date,
    parse_decimal_number,
    parse_flag,
    parse_integer,
    table_text,
    to_money,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


MONEY_CASES = [
    (19.99, 3, Decimal("19.99"), Decimal("59.97")),
    (1.005, 1, Decimal("1.01"), Decimal("1.01")),
    (1.005, 3, Decimal("1.01"), Decimal("3.01")),
    (0.145, 3, Decimal("0.15"), Decimal("0.43")),
    (0.125, 1, Decimal("0.13"), Decimal("0.13")),
    (2.5, -2, Decimal("2.50"), Decimal("-5.00")),
    (5.0, 0, Decimal("5.00"), Decimal("0.00")),
    (99999999.99, 2, Decimal("99999999.99"), None),
    (99999999.99, 1, Decimal("99999999.99"), Decimal("99999999.99")),
    (1e8, 1, None, None),
]


def test_money_rounds_half_away_from_zero_from_the_unrounded_price(spark):
    df = spark.createDataFrame([(p, q) for p, q, _, _ in MONEY_CASES], "p double, q int")
    got = df.select(to_money("p").alias("price"), to_money(line_total("p", "q")).alias("total")).collect()
    assert [(r.price, r.total) for r in got] == [(p, t) for _, _, p, t in MONEY_CASES]


def test_line_total_stays_double_and_propagates_null(spark):
    df = spark.createDataFrame([(0.145, 3), (None, 3), (2.0, None)], "p double, q int")
    assert [r[0] for r in df.select(line_total("p", "q")).collect()] == [0.43, None, None]


def test_integers_accept_only_plain_digits(spark):
    values = ["7", " 7 ", "\t-12\n", "+3", "1.0", "2.5", "1e3", "", None, "2147483648", "7a"]
    assert one_column(spark, values, parse_integer) == [7, 7, -12, 3, None, None, None, None, None, None, None]


def test_doubles_accept_decimal_and_exponent_text_only(spark):
    values = ["1.0E7", "4.5", ".5", "-3", "n/a", "$4", "NaN", "Infinity", "1d", "0x10", ""]
    assert one_column(spark, values, parse_decimal_number) == [1e7, 4.5, 0.5, -3.0] + [None] * 7


def test_flag_is_true_only_for_the_word_true(spark):
    values = ["true", "True", "TRUE", " true ", "false", "yes", "1", "t", "", None]
    assert one_column(spark, values, parse_flag) == [True] * 4 + [False] * 6


@pytest.mark.parametrize(
    "text,date,status",
    [
        ("2025-08-02", dt.date(2025, 8, 2), "ok"),
        ("8/2/2025", dt.date(2025, 8, 2), "ok"),
        ("08/02/2025", dt.date(2025, 8, 2), "ok"),
        (" 8/2/2025\t", dt.date(2025, 8, 2), "ok"),
        ("2024-02-29", dt.date(2024, 2, 29), "ok"),
        ("2/30/2025", None, "bad_date"),
        ("8/2/25", None, "bad_date"),
        ("2025", None, "bad_date"),
        ("2025-08-02 10:00:00", None, "bad_date"),
        ("2025-8-2", None, "bad_date"),
        ("", None, "required"),
        (None, None, "required"),
    ],
)
def test_dates(spark, text, date, status):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(parse_date("v").alias("d"), date_status("v").alias("s")).first()
    assert (row.d, row.s) == (date, status)


def test_text_strips_outer_space_tabs_and_line_breaks_only(spark):
    values = ["  a b ", "\tx\r\n", "Ünïcode ", "", None, "in\tner"]
    got = one_column(spark, values, table_text)
    assert got == ["a b", "x", "Ünïcode", "", "", "in\tner"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    twice = [r[0] for r in df.select(table_text(table_text("v"))).collect()]
    assert twice == got
