"""Skew-safe aggregation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count_by(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Count distinct non-NULL ``value`` per ``keys`` (column names) in two steps.

    Spark plans ``count(DISTINCT v)`` by shuffling on the group keys alone, so
    a group holding a third of all values lands in one task.  Here the first
    aggregation is keyed on ``keys + value`` (spread evenly) and the second
    counts with a map-side partial aggregate, so no task sees more than its
    share.  Groups whose values are all NULL are absent.
    """
    pairs = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
