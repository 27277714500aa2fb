"""Order fact that keeps only the latest delivered version of each order.

Orders are delivered again when their status changes.  Per non-NULL order
id the winning version has the latest ``ingested_at``, then the greatest
status (NULL lowest), then the greatest amount (NULL lowest).  The stored
fact holds the winning version's converted rows (one per matching rate), plus
two hidden columns: the raw order date, so the version can be compared again,
and a validity flag.  When the winning version is invalid the order's rows
are replaced by one hidden tombstone row, so the order leaves the fact and a
late older version can never bring it back.  Keeping the winner is
associative and idempotent, so the fact does not depend on the order or
batching of merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_timestamp
from tidemark.operators import keep_first
from tidemark.plans.orders import ORDER_COLUMNS, clean_orders, positive_amount
from tidemark.sources.sinks import merge_into, read_bucketed

VERSION_COLUMNS = ORDER_COLUMNS + ["ingested_at"]
_HIDDEN = ["_raw_order_date", "_valid"]


def version_order(df: DataFrame) -> list[Column]:
    """Order that puts the winning version of an order first."""
    order = [F.col("ingested_at").desc_nulls_last(), F.col("status").desc_nulls_last(),
             F.col("total_amount").desc_nulls_last()]
    # Further columns only separate versions that agree on all of the above.
    order += [F.col(c).asc_nulls_last() for c in ("customer_id", "order_date", "currency")
              if c in df.columns]
    return order


def latest_versions(orders: DataFrame) -> DataFrame:
    """The winning version of every non-NULL order id."""
    rows = orders.where(F.col("order_id").isNotNull())
    return keep_first(rows, ["order_id"], version_order(rows))


def _fact_rows(winners: DataFrame, rates: DataFrame) -> DataFrame:
    """Converted rows of valid winners and a tombstone for each invalid one."""
    kept = winners.withColumn("_raw_order_date", F.col("order_date"))
    valid = clean_orders(kept, rates).withColumn("_valid", F.lit(True))
    tombstones = (kept.where(~F.coalesce(positive_amount(), F.lit(False)))
                      .withColumn("order_date", parse_timestamp("order_date"))
                      .withColumn("usd_amount", F.lit(None).cast("double"))
                      .withColumn("_valid", F.lit(False)))
    return valid.unionByName(tombstones)


def upsert_order_versions(spark: SparkSession, fact_path: str, batch: DataFrame, rates: DataFrame,
                          staging_dir: str, buckets: int = 64) -> None:
    """Merge a batch of raw order records into the stored fact in place."""
    def combine(current, updates):
        records = updates.select(*VERSION_COLUMNS)
        if current is not None:
            stored = (current.select(*[F.col("_raw_order_date").alias(c) if c == "order_date" else F.col(c)
                                       for c in VERSION_COLUMNS]).distinct())
            records = stored.unionByName(records)
        return _fact_rows(latest_versions(records), rates)

    merge_into(spark, fact_path, batch.where(F.col("order_id").isNotNull()), ["order_id"],
               combine, staging_dir, buckets)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact as readers see it: valid rows, no hidden columns."""
    return read_bucketed(spark, fact_path).where(F.col("_valid")).drop(*_HIDDEN)
