"""Column specifications for the transaction table and the landing payloads.

A single :class:`Column` list states, once, each target column's name, type,
length limit and whether a missing value fails a load.  DDL, conversion and
validation are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    table_type: T.DataType
    raw_type: T.DataType
    max_length: int | None = None
    required: bool = False


MONEY = T.DecimalType(10, 2)
# Wide decimal used for sums of money so that totals never overflow.
MONEY_SUM = T.DecimalType(20, 2)

# Target table columns in table order, with the declared VARCHAR limits and the
# four fields whose absence rejects a batch.
TRANSACTION_COLUMNS: tuple[Column, ...] = (
    Column("transaction_id", T.StringType(), T.StringType(), 20, True),
    Column("user_id", T.IntegerType(), T.IntegerType(), None, True),
    Column("product_id", T.StringType(), T.StringType(), 20),
    Column("product_category", T.StringType(), T.StringType(), 100),
    Column("quantity", T.IntegerType(), T.IntegerType(), None, True),
    Column("price_per_unit", MONEY, T.DoubleType(), None, True),
    Column("payment_method", T.StringType(), T.StringType(), 50),
    Column("transaction_date", T.DateType(), T.StringType(), None, True),
    Column("shipping_country", T.StringType(), T.StringType(), 50),
    Column("is_returned", T.BooleanType(), T.BooleanType()),
    Column("total_price", MONEY, T.DoubleType()),
)

KEY = "transaction_id"
TABLE_NAMES = [c.name for c in TRANSACTION_COLUMNS]
TEXT_COLUMNS = [c.name for c in TRANSACTION_COLUMNS if c.max_length is not None]
LENGTH_LIMITS = {c.name: c.max_length for c in TRANSACTION_COLUMNS if c.max_length is not None}
REQUIRED_COLUMNS = [c.name for c in TRANSACTION_COLUMNS if c.required and c.name != KEY]
# The ten non-key columns compared when two versions of a row are matched.
VALUE_COLUMNS = [n for n in TABLE_NAMES if n != KEY]

TABLE_SCHEMA = T.StructType([T.StructField(c.name, c.table_type, True) for c in TRANSACTION_COLUMNS])
RAW_SCHEMA = T.StructType([T.StructField(c.name, c.raw_type, True) for c in TRANSACTION_COLUMNS])
# Only the key: enough to count records and find duplicate keys without converting every field.
KEY_SCHEMA = T.StructType([T.StructField(KEY, T.StringType(), True)])


PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_ddl(schema: T.StructType = TABLE_SCHEMA) -> str:
    """Column list for ``CREATE TABLE``, with VARCHAR limits kept as comments."""
    parts = []
    for field in schema.fields:
        limit = LENGTH_LIMITS.get(field.name)
        comment = f" COMMENT 'max {limit} characters'" if limit else ""
        parts.append(f"`{field.name}` {field.dataType.simpleString()}{comment}")
    return ", ".join(parts)
