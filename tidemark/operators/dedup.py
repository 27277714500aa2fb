"""Keep one whole row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, for each value of ``keys``, the first row under ``order``.

    NULL keys form one group.  The row is kept whole.  ``order`` should end in
    enough tie-breakers that only identical rows can tie, so the survivor does
    not depend on partitioning.  Spark plans ``row_number() == 1`` with a
    window group limit on both sides of the shuffle, so a key repeated
    millions of times shrinks to one row per map partition before it moves.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_keep_rank", rank).where(F.col("_keep_rank") == 1).drop("_keep_rank")
