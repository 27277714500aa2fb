"""Lifetime value that follows its orders when they change.

Orders come again with a new status, amount or customer.  Two tables are kept:
``changes`` with every version of an order that was preferred when its batch
came and what it is worth, and ``totals`` with one row per customer.  A batch is
reduced to the orders whose preferred version it changes.  Each of them adds its
new worth and takes back what the old version had added, so a batch costs what
it changes and no total is ever summed anew.  Changes are only added, never
rewritten: an order's greatest version there is the one that counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exact_sum, round_half_up, utc_day
from tidemark.operators.joins import selective_join
from tidemark.plans.maintenance import ingested_between
from tidemark.plans.orders import attach_rates, clean_orders_sql, convert_currency, positive_amount
from tidemark.plans.revenue import NOT_A_SALE
from tidemark.sources.sinks import is_complete, merge_into, read_bucketed, replace_table, table_exists

# Of an order's versions the greatest is preferred, compared column by column.
PREFERENCE = ["ingested_at", "status", "total_amount", "order_date", "currency", "customer_id"]


def preferred_versions(orders: DataFrame) -> DataFrame:
    """The preferred version of every order with an id.

    A maximum combines before the shuffle, so an order that is delivered very
    often moves one row per task.
    """
    return (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
                  .agg(F.max(F.struct(*PREFERENCE)).alias("version")))


def _is_sale() -> Column:
    return (F.coalesce(positive_amount(), F.lit(False)) & F.col("customer_id").isNotNull()
            & ~F.coalesce(F.col("status").rlike(NOT_A_SALE), F.lit(False)))


def priced(versions: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``value``: the worth in USD of every version, NULL unless it is a sale.
    A repeated rate repeats the value, as in the order fact."""
    rows = convert_currency(attach_rates(versions.select("*", "version.*"), rates))
    return (rows.groupBy(*versions.columns)
                .agg(exact_sum(F.when(_is_sale(), F.col("usd_amount"))).alias("value")))


def _changed_totals(changes: DataFrame) -> DataFrame:
    """What the changed orders add to and take from their customers."""
    added = changes.select("version.customer_id", F.lit(1).alias("orders"), "value")
    taken = changes.select(F.col("old_customer_id").alias("customer_id"), F.lit(-1).alias("orders"),
                           (-F.col("old_value")).alias("value"))
    return _summed(added.unionByName(taken).where(F.col("value").isNotNull()))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.sum("orders").alias("orders"), exact_sum("value").alias("value"))


def earlier_versions(log: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, old_version, old_customer_id, old_value`` of the ``orders`` that
    are in the log of changes.

    Few orders come again in a later batch.  They are found by their ids alone,
    so the log's other columns are not shuffled.
    """
    again = log.select("order_id").join(orders.select("order_id"), "order_id", "left_semi").distinct()
    return (selective_join(log, again, ["order_id"], "left_semi")
               .groupBy("order_id").agg(F.max(F.struct("version", "value")).alias("old"))
               .select("order_id", F.col("old.version").alias("old_version"),
                       F.col("old.version.customer_id").alias("old_customer_id"), F.col("old.value").alias("old_value")))


def apply_order_changes(spark: SparkSession, orders: DataFrame, rates: DataFrame, root: str, batch: str,
                        buckets: int = 16) -> None:
    """Bring the tables under ``root`` up to date with a batch of raw orders.

    The changes are stored under the name of the batch before the totals are
    touched.  A run that stopped midway goes on from them, and a batch that is
    loaded again changes nothing.
    """
    totals, log, name = f"{root}/totals", f"{root}/changes", f"of {batch}"
    changes = f"{log}/batch={name}"
    if not is_complete(spark, changes):
        new = preferred_versions(orders)
        if table_exists(spark, totals):
            old = earlier_versions(spark.read.parquet(log).where(F.col("batch") != name), orders)
            later = F.col("old_version").isNull() | (F.col("version") > F.col("old_version"))
            new = new.join(old, "order_id", "left").where(later).drop("old_version")
        else:
            new = (new.withColumn("old_customer_id", F.lit(None).cast("long"))
                      .withColumn("old_value", F.lit(None).cast("decimal(38,4)")))
        replace_table(priced(new, rates), changes)

    def add(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if current is None else _summed(current.unionByName(updates))
        return rows.where("orders > 0")

    updates = _changed_totals(spark.read.parquet(changes)).persist()
    merge_into(spark, totals, updates, ["customer_id"], add, f"{root}/staging/totals/{batch}", buckets, removes=True)
    updates.unpersist()


def load_order_changes(spark: SparkSession, orders: DataFrame, rates: DataFrame, root: str,
                       days_per_batch: int = 365, buckets: int = 16) -> None:
    """Apply ``orders`` in batches of consecutive days of arrival."""
    start, last = orders.agg(F.min(utc_day("ingested_at")), F.max(utc_day("ingested_at"))).first()
    if last is None:
        apply_order_changes(spark, orders, rates, root, "none", buckets)
        return
    while start <= last:
        end = min(start + dt.timedelta(days=days_per_batch - 1), last)
        apply_order_changes(spark, ingested_between(orders, start, end), rates, root, f"{start}_{end}", buckets)
        start = end + dt.timedelta(days=1)


def read_lifetime_values(spark: SparkSession, root: str) -> DataFrame:
    """``customer_id, orders, value_usd`` of every customer with an order that counts."""
    return read_bucketed(spark, f"{root}/totals").select("customer_id", "orders",
                                                         round_half_up("value", 2).alias("value_usd"))


# Reference SQL (DuckDB): the same totals from all orders at once.
_PREFERRED = """(SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, status DESC NULLS LAST,
    total_amount DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST, customer_id DESC NULLS LAST) AS place
  FROM raw_orders WHERE order_id IS NOT NULL) WHERE place = 1)"""

LIFETIME_VALUES_SQL = f"""
SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
       CAST(ROUND(SUM(CAST(usd_amount AS DECIMAL(38,4))), 2) AS DOUBLE) AS value_usd
FROM ({clean_orders_sql(_PREFERRED)})
WHERE customer_id IS NOT NULL
  AND NOT COALESCE(regexp_full_match(status, '(?i) *(CANCELLED|REFUNDED|SYSTEM_ERROR) *'), false)
GROUP BY customer_id
"""
