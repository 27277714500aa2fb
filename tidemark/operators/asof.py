"""As-of lookup: for each fact row, the latest lookup row at or before
its time, among lookup rows with the same key.

Spark has no as-of join.  Partitioning by key and sorting by time would put a
hot key (a third of all orders may be in one currency) into one task, so the
lookup side is expanded instead: for every key and every calendar day of the
lookup span, the candidate times are the latest lookup time before that
day plus the lookup times on that day.  That table has one row per key and
day, so its size is set by the lookup span and not by the fact volume, and
it is broadcast after a size check.  Each fact row then finds its candidates
with an equi-join on (key, day) and picks the latest one not after its own
time with an array expression - no shuffle of the fact side at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast


def asof_candidates(lookup: DataFrame, key: str, time: str) -> DataFrame:
    """Per (key, day) the candidate lookup times: the latest before the
    day and those on the day.  Days run from the key's first lookup day to
    one past the last lookup day overall, so later facts find the final
    lookup time of their key."""
    times = lookup.where(F.col(time).isNotNull()).select(key, time).distinct()
    per_day = (times.groupBy(key, F.to_date(time).alias("_day"))
                    .agg(F.collect_list(time).alias("_same_day"), F.max(time).alias("_day_max")))
    # Every key's calendar runs to one day past the last lookup day of any
    # key, the day that later facts are clamped to.
    end = F.date_add(per_day.select(F.max("_day")).scalar(), 1)
    span = per_day.groupBy(key).agg(F.min("_day").alias("_lo"))
    calendar = span.select(key, F.explode(F.sequence("_lo", end)).alias("_day"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    dense = calendar.alias("c").join(
            per_day.alias("d"),
            F.col(f"c.{key}").eqNullSafe(F.col(f"d.{key}")) & (F.col("c._day") == F.col("d._day")), "left"
        ).select(F.col(f"c.{key}").alias(key), F.col("c._day").alias("_day"), "_same_day", "_day_max")
    with_prev = dense.withColumn("_prev", F.last("_day_max", ignorenulls=True).over(earlier))
    candidates = F.concat(F.when(F.col("_prev").isNull(), F.array()).otherwise(F.array("_prev")),
                          F.coalesce("_same_day", F.array()))
    return with_prev.select(key, "_day", candidates.alias("_candidates")).where(F.size("_candidates") > 0)


def asof_join(facts: DataFrame, lookup: DataFrame, fact_key: str, fact_time: str,
              lookup_key: str, lookup_time: str, matched_time: str = "matched_time") -> DataFrame:
    """Left as-of join, keys compared with NULL equal to NULL.

    Adds ``matched_time`` (the latest lookup time <= the fact time, NULL if
    none) and then every lookup column (prefixed ``_lookup_``) of the rows at
    that time: a fact row repeats once per lookup row sharing the matched time.
    """
    cands = asof_candidates(lookup, lookup_key, lookup_time).withColumnRenamed(lookup_key, "_cand_key")
    last_day = F.date_add(lookup.select(F.max(F.to_date(lookup_time))).scalar(), 1)
    fact_day = F.least(F.to_date(F.col(fact_time)), last_day)
    keyed = facts.withColumn("_fact_day", fact_day)
    with_cands = keyed.join(
        bounded_broadcast(cands),
        F.col(fact_key).eqNullSafe(F.col("_cand_key")) & (F.col("_fact_day") == F.col("_day")), "left")
    picked = (with_cands
              .withColumn(matched_time, F.array_max(F.filter("_candidates", lambda t: t <= F.col(fact_time))))
              .drop("_cand_key", "_day", "_candidates", "_fact_day"))
    lookup_rows = lookup.select(*[F.col(c).alias(f"_lookup_{c}") for c in lookup.columns])
    joined = picked.join(
        bounded_broadcast(lookup_rows),
        F.col(fact_key).eqNullSafe(F.col(f"_lookup_{lookup_key}"))
        & (F.col(matched_time) == F.col(f"_lookup_{lookup_time}")), "left")
    return joined.drop(f"_lookup_{lookup_key}", f"_lookup_{lookup_time}")
