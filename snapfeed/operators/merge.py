"""Keyed merges of table versions: upserts, latest versions and diffs.

Newest-wins selection is a grouped ``max`` over a struct whose leading fields
are the ordering, so it aggregates map-side: a key with many versions costs
one partial row per task, never one task holding all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.schema import KEY, TABLE_NAMES, VALUE_COLUMNS


def newest_per_key(df: DataFrame, order: list[Column], values: list[str], key: str = KEY, count_as: str | None = None) -> DataFrame:
    """One row per key: the ``values`` of the row that is greatest in ``order``."""
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, *[F.col(v) for v in values])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col("_best." + v).alias(v) for v in values], *([count_as] if count_as else []))


def upsert(current: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``batch`` replace or add to ``current`` by key; other rows are kept."""
    kept = current.join(batch.select(key), key, "left_anti")
    return kept.select(*TABLE_NAMES).unionByName(batch.select(*TABLE_NAMES))


def differing_columns(left: str, right: str, columns: list[str] = VALUE_COLUMNS) -> Column:
    """Names of the columns, in table order, whose values differ (NULL-safe)."""
    items = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in columns]
    return F.filter(F.array(*items), lambda v: v.isNotNull())


def diff(before: DataFrame, after: DataFrame, key: str = KEY) -> DataFrame:
    """Classify each key as inserted, deleted, updated or unchanged."""
    joined = before.alias("b").join(after.alias("a"), F.col(f"b.{key}") == F.col(f"a.{key}"), "full_outer")
    changed = differing_columns("b", "a")
    kind = (
        F.when(F.col(f"b.{key}").isNull(), F.lit("inserted"))
        .when(F.col(f"a.{key}").isNull(), F.lit("deleted"))
        .when(F.size(changed) > 0, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        F.coalesce(F.col(f"b.{key}"), F.col(f"a.{key}")).alias(key),
        kind.alias("change_kind"),
        F.when(F.col(f"b.{key}").isNotNull() & F.col(f"a.{key}").isNotNull(), changed).otherwise(empty).alias(
            "changed_columns"
        ),
    )
