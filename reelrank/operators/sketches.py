"""Approximate summaries for very large rating tables, with stated error bounds.

- Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
  summary): with accuracy ``a`` the rank error is at most ``n / a``.
- Distinct counts use ``approx_count_distinct`` (HyperLogLog++).
- Heavy hitters are counted exactly; partial counts make that cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 1000  # rank error at most n / 1000
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count estimate


def approx_quantiles(df: DataFrame, column: str, probs: list[float]) -> DataFrame:
    """One row: ``q`` (array of estimates at ``probs``), ``n``, ``min``, ``max``."""
    c = F.col(column)
    return df.agg(
        F.percentile_approx(c, [float(p) for p in probs], QUANTILE_ACCURACY).alias("q"),
        F.count(c).alias("n"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def heavy_hitters(df: DataFrame, key: str, top: int) -> DataFrame:
    """The ``top`` most frequent non-null ``key`` values with ``count_estimate``.

    Counts are exact: each task sums its own rows first, so a key is sent once
    per task however often it occurs.  Returns ``position, <key>,
    count_estimate`` ordered by count descending, then key ascending.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count_estimate"))
    best = counts.orderBy(F.desc("count_estimate"), F.asc(key)).limit(top)
    order = Window.orderBy(F.desc("count_estimate"), F.asc(key))
    return best.select(F.row_number().over(order).alias("position"), key, "count_estimate")
