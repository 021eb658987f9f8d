"""Approximate aggregates with stated error bounds, all mergeable map-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets give about 0.8% relative standard error; small
# sets stay in the sketch's exact list mode.
DISTINCT_LG_K = 14
# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str) -> Column:
    """Estimated distinct count from an HLL sketch (exact for small sets)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, DISTINCT_LG_K)).cast("double")


def approx_quantiles(c: Column | str, qs: list[float]) -> Column:
    """Approximate quantiles as doubles; each is a value of the group."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col.cast("double"), qs, QUANTILE_ACCURACY)
