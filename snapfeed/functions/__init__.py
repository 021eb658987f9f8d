"""Column expressions: conversions from feed text to table types."""

from snapfeed.functions.conversions import (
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

__all__ = [
    "date_status",
    "is_blank",
    "line_total",
    "parse_date",
    "parse_decimal_number",
    "parse_flag",
    "parse_integer",
    "strip_outer",
    "table_text",
    "to_money",
]
