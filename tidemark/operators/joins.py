"""Join helpers for a fact table with hot keys.

``bounded_broadcast`` broadcasts a lookup table only after checking its row
count; above the bound the join falls back to a shuffle join planned by Spark.

``selective_join`` joins a large side to the few keys that were found to matter:
the large side is not shuffled unless the keys exceed the same bound.

``skew_safe_join`` joins a large side whose keys may be heavily repeated (a
shared guest account can hold a third of all orders) to a side with few rows
per key.  Keys of the large side with more than ``rows_per_task`` rows are hot:
their rows are spread over several salt buckets by a hash of the row, and the
matching rows of the other side are copied once per bucket.  Cold keys keep a
single bucket, so the copy is limited to the hot keys.  The hot-key table has
at most ``rows(large) / rows_per_task`` rows; it is computed once, checkpointed
to the shared folder (both sides use it) and broadcast after the same row
check as any lookup.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_ROWS_PER_TASK = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The count is one small job over the lookup table.  A larger table is
    returned unhinted and joined by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, keys: list[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Keys of ``df`` holding more than ``rows_per_task`` rows, with the
    number of salt buckets each needs.  NULL keys are never hot."""
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (df.where(not_null).groupBy(*keys).count()
              .where(F.col("count") > rows_per_task)
              .select(*keys, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias("_salts")))


def skew_safe_join(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                   rows_per_task: int = DEFAULT_ROWS_PER_TASK, count_from: DataFrame | None = None,
                   shuffle: bool = False) -> DataFrame:
    """Equi-join ``large`` to ``small`` on ``keys`` (plain equality, NULL never
    matches), splitting hot keys of ``large`` across salt buckets.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``:
    joins in which every ``large`` row meets all ``small`` rows of its key in
    exactly one bucket.  The result equals the plain join.

    ``count_from`` may name a cheaper frame whose per-key row counts are at
    least those of ``large`` (such as the rows ``large`` was aggregated from);
    hot keys are then counted there, so an expensive ``large`` is built once.
    Salting a key that turns out not to be hot is harmless.

    With ``shuffle``, ``small`` never passes through the driver.  Otherwise Spark
    may broadcast it by its estimated size, which for a table of ids is that of
    its compressed files: in memory such a table can be ten times as large.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    shared_dir(large.sparkSession)
    complete = reduce(and_, [F.col(k).isNotNull() for k in keys])
    unmatched, large = large.where(~complete), large.where(complete)
    source = large if count_from is None else count_from
    hot = bounded_broadcast(hot_keys(source, keys, rows_per_task).checkpoint(eager=True))
    salt_of_row = F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.col("_salts"))
    large_salted = (large.join(hot, keys, "left")
                    .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                                .otherwise(salt_of_row).cast("int"))
                    .drop("_salts"))
    buckets = F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_salts") - 1))
    small_salted = (small.join(hot, keys, "left")
                    .withColumn("_salt", F.explode(buckets))
                    .drop("_salts"))
    if shuffle:
        small_salted = small_salted.hint("merge")
    joined = large_salted.join(small_salted, keys + ["_salt"], how).drop("_salt")
    if how in ("inner", "left_semi"):
        return joined
    # Rows with a NULL key match nothing, so they skip the shuffle that would gather them in one task.
    return joined.unionByName(unmatched, allowMissingColumns=True)


def selective_join(large: DataFrame, few: DataFrame, keys: list[str], how: str = "inner",
                   max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``large`` to ``few``, which is computed once and has one row per key.

    ``how`` is ``inner`` or ``left_semi``.
    """
    shared_dir(large.sparkSession)
    few = few.checkpoint(eager=True)
    if few.limit(max_rows + 1).count() <= max_rows:
        return large.join(F.broadcast(few), keys, how)
    return skew_safe_join(large, few, keys, how)
