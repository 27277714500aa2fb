"""Alerts for orders that stay pending too long, while orders stream in.

Between micro-batches only the orders that still wait are kept, each as the raw
row that began its wait, together with the rows of the latest instant, which
the next batch may add to.  The two latest states are stored in turn, so a
batch that is repeated after a failure starts from the state it started from
before and writes the same alerts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import MICROS_PER_DAY
from tidemark.sources.sinks import replace_table
from tidemark.sources.tables import ORDERS
from tidemark.streaming.jobs import DELIVERY, read_stream, run

PENDING = r"^ *(?i:PENDING) *\z"


def pending_waits(orders: DataFrame) -> DataFrame:
    """Every wait of every order: the row that began it, and ``ended_at``.

    A wait lasts from a pending row that is the first or follows another status
    to the next row with another status.  Of rows with equal ``ingested_at`` the
    one with the greatest status counts, then amount, date, currency and customer.
    """
    greatest = F.max(F.struct("status", "total_amount", "order_date", "currency", "customer_id")).alias("row")
    by_time = Window.partitionBy("order_id").orderBy("ingested_at")
    return (orders.where(F.col("order_id").isNotNull()).groupBy("order_id", "ingested_at").agg(greatest)
                  .select("order_id", "ingested_at", "row.*")
                  .withColumn("pending", F.coalesce(F.col("status").rlike(PENDING), F.lit(False)))
                  .withColumn("before", F.lag("pending", 1, False).over(by_time)).where("pending != before")
                  .withColumn("ended_at", F.lead("ingested_at").over(by_time)).where("pending")
                  .select(*DELIVERY, "ended_at"))


def overdue_pending_orders(spark: SparkSession, orders_folder: str, orders_glob: str | None, alerts_path: str,
                           waiting_path: str, checkpoint: str, days: int = 14, files_per_batch: int | None = None) -> None:
    """Write one alert for each wait of more than ``days`` days, once it is due.

    An alert is due when an order has arrived after that time.  The stream is
    expected in the order of ``ingested_at``.  An order that comes later than its
    time can end or begin a wait, but raises no alert for a time already passed.
    """
    stream = read_stream(spark, orders_folder, ORDERS, "raw_orders", orders_glob, files_per_batch)
    arrived = F.unix_micros("ingested_at")
    overdue = arrived + days * MICROS_PER_DAY

    def store(batch: DataFrame, batch_id: int) -> None:
        rows, passed = batch.select(*DELIVERY), None
        if batch_id:
            earlier = batch.sparkSession.read.parquet(f"{waiting_path}/{(batch_id - 1) % 2}")
            passed = earlier.agg(F.max(arrived)).first()[0]
            rows = earlier.unionByName(rows)
        rows = rows.persist()
        latest = rows.agg(F.max(arrived)).first()[0] or 0
        waits = pending_waits(rows.where(arrived < latest)).persist()
        due = waits.where((overdue < latest) & (overdue >= (passed or 0))
                          & (F.col("ended_at").isNull() | (F.unix_micros("ended_at") > overdue)))
        replace_table(due.select("order_id", "customer_id", F.col("ingested_at").alias("pending_since"),
                                 F.timestamp_micros(overdue).alias("overdue_at")), f"{alerts_path}/batch={batch_id}")
        replace_table(waits.where("ended_at is null").drop("ended_at").unionByName(rows.where(arrived == latest)),
                      f"{waiting_path}/{batch_id % 2}")
        waits.unpersist()
        rows.unpersist()

    # A file without rows keeps the table readable while no order has come.
    (spark.createDataFrame([], "order_id long, customer_id long, pending_since timestamp, overdue_at timestamp")
          .write.mode("overwrite").parquet(f"{alerts_path}/batch=-1"))
    run(stream.writeStream.foreachBatch(store), checkpoint)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.parquet(alerts_path).drop("batch")


# Reference SQL (DuckDB): all waits of more than 14 days in the whole feed.
OVERDUE_PENDING_ORDERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, ingested_at ORDER BY status DESC NULLS LAST,
    total_amount DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST, customer_id DESC NULLS LAST) AS place
  FROM raw_orders WHERE order_id IS NOT NULL),
states AS (SELECT order_id, customer_id, ingested_at,
                  COALESCE(regexp_full_match(status, '(?i) *PENDING *'), false) AS pending FROM ranked WHERE place = 1),
begun AS (SELECT *, lag(pending, 1, false) OVER (PARTITION BY order_id ORDER BY ingested_at) AS before FROM states),
waits AS (SELECT order_id, customer_id, ingested_at AS since, ingested_at + INTERVAL 336 HOURS AS due,
                 (SELECT MIN(s.ingested_at) FROM states s
                  WHERE s.order_id = b.order_id AND s.ingested_at > b.ingested_at AND NOT s.pending) AS ended
          FROM begun b WHERE pending AND NOT before)
SELECT order_id, customer_id, since AS pending_since, due AS overdue_at FROM waits
WHERE (ended IS NULL OR ended > due) AND due < (SELECT MAX(ingested_at) FROM raw_orders)
"""
