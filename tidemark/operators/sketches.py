"""Approximate aggregates in bounded memory.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``);
* heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, relative_sd: float = 0.01):
    """HyperLogLog++ distinct-count estimate as a double."""
    return F.approx_count_distinct(col, rsd=relative_sd).cast("double")


def approx_quantiles(col: str, probabilities: list[float], accuracy: int = 100_000):
    """Greenwald-Khanna quantile estimates (an array, one per probability)."""
    return F.percentile_approx(col, probabilities, accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float, max_error: float) -> DataFrame:
    """Keys of ``df`` holding at least ``min_share`` of all rows.

    Returns ``(key, est_rows, est_share)``.  Every key at or above
    ``min_share`` is listed, no key below ``min_share - 2 * max_error`` is,
    and ``est_rows`` is within ``max_error * N`` of the true count.  NULL keys
    count towards N but are never listed.  The sketch errs by at most 3.5 rows
    in as many as it tracks, which sets its size.
    """
    tracked = math.ceil(3.5 / max_error)
    listed = min(math.ceil(1 / max(min_share - 2 * max_error, max_error)) + 1, tracked)
    top = F.call_function("approx_top_k", F.col(key), F.lit(listed), F.lit(tracked))
    counted = df.agg(F.count(F.lit(1)).cast("double").alias("_total"), top.alias("_top"))
    rows = counted.select("_total", F.explode("_top").alias("_entry")).select(
        F.col("_entry.item").alias(key), F.col("_entry.count").cast("double").alias("est_rows"), "_total")
    return (rows.where(F.col(key).isNotNull() & (F.col("est_rows") >= (min_share - max_error) * F.col("_total")))
                .select(key, "est_rows", (F.col("est_rows") / F.col("_total")).alias("est_share")))
