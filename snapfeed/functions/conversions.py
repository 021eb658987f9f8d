"""Conversions from feed values to the transaction table's types.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Each one returns NULL instead of raising, so that a batch can
report every bad value rather than stop at the first one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfeed.schema import MONEY

# Characters removed from both ends of feed text: space, tab, CR and LF.
OUTER_WHITESPACE = " \t\r\n"
# Plain integer text: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal number text with an optional exponent ('1.0E7', '.5', '-3').
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Accepted date forms: ISO (yyyy-MM-dd) and month-first (M/d/yyyy).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_FIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(OUTER_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty once stripped."""
    s = strip_outer(c)
    return s.isNull() | (s == F.lit(""))


def table_text(c: Column | str) -> Column:
    """Text as the table stores it: stripped, with NULL turned into ''."""
    return F.coalesce(strip_outer(c), F.lit(""))


def parse_integer(c: Column | str) -> Column:
    """32-bit integer from plain integer text; NULL for anything else or overflow."""
    s = strip_outer(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_decimal_number(c: Column | str) -> Column:
    """Double from decimal text with optional exponent; rejects 'NaN', '1d', hex."""
    s = strip_outer(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def to_money(c: Column | str) -> Column:
    """Round a double half away from zero to cents as DECIMAL(10,2).

    Spark rounds a double from its shortest decimal form, so 1.005 gives 1.01.
    A rounded magnitude of 10^8 or more does not fit and gives NULL.
    """
    return F.round(_col(c), 2).try_cast(MONEY)


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity in double precision, rounded half away from zero to cents."""
    return F.round(_col(price) * _col(quantity), 2)


def parse_date(c: Column | str) -> Column:
    """Date from ISO or month-first text naming a real calendar day, else NULL."""
    s = strip_outer(c)
    return (
        F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(MONTH_FIRST_DATE_PATTERN), F.try_to_date(s, "M/d/yyyy"))
    )


def date_status(c: Column | str) -> Column:
    """'required' for missing text, 'bad_date' for text that is no date, else 'ok'."""
    return (
        F.when(is_blank(c), F.lit("required"))
        .when(parse_date(c).isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )


def parse_flag(c: Column | str) -> Column:
    """True only for the word 'true' in any case; everything else, NULL included, is false."""
    return F.coalesce(F.lower(strip_outer(c)) == F.lit("true"), F.lit(False))
