"""Reports over the raw order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import epoch_micros_ltz, epoch_micros_ntz, month_label, parse_timestamp, utc_day
from tidemark.functions.dates import MICROS_PER_DAY, iso_parse_sql


def status_by_month(orders: DataFrame) -> DataFrame:
    """Raw order rows per order month and stored status text."""
    return (orders.groupBy(month_label(parse_timestamp("order_date")).alias("order_month"), "status")
                  .agg(F.count(F.lit(1)).alias("order_count")))


def customer_order_share(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customer ids with the most raw order rows and their share.

    Counts per id use map-side partial aggregation; the top ``k`` is taken
    per partition and merged; the denominator is a scalar subquery.
    """
    total = orders.select(F.count(F.lit(1))).scalar()
    order = [F.col("order_rows").desc(), F.col("customer_id").asc()]
    top = (orders.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_rows"))
                 .orderBy(*order).limit(k))
    share = F.round(F.col("order_rows").cast("decimal(20,0)") / total.cast("decimal(20,0)"), 6)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "order_rows", share.cast("double").alias("share"))


def late_orders_report(orders: DataFrame, days: int = 3) -> DataFrame:
    """Orders ingested more than ``days`` whole days after they were placed."""
    parsed = orders.withColumn("order_date", parse_timestamp("order_date"))
    elapsed = epoch_micros_ltz("ingested_at") - epoch_micros_ntz("order_date")
    days_late = (elapsed / F.lit(MICROS_PER_DAY)).cast("long")
    return (parsed.where(F.col("order_date").isNotNull())
                  .select("order_id", "customer_id", "order_date", "ingested_at",
                          days_late.alias("days_late"))
                  .where(F.col("days_late") > days))


# Reference SQL (DuckDB) over the raw views.
STATUS_BY_MONTH_SQL = f"""
SELECT strftime({iso_parse_sql('order_date')}, '%Y-%m') AS order_month, status, COUNT(*) AS order_count
FROM raw_orders GROUP BY 1, 2
"""

CUSTOMER_ORDER_SHARE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_rows DESC, customer_id) AS INTEGER) AS rank, customer_id, order_rows,
       CAST(ROUND(CAST(order_rows AS DECIMAL(20,0)) / (SELECT COUNT(*) FROM raw_orders), 6) AS DOUBLE) AS share
FROM (SELECT customer_id, COUNT(*) AS order_rows FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1)
ORDER BY order_rows DESC, customer_id LIMIT 20
"""

LATE_ORDERS_REPORT_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_id, {iso_parse_sql('order_date')} AS order_date, ingested_at,
         CAST(trunc((epoch_us(ingested_at) - epoch_us({iso_parse_sql('order_date')})) / 86400000000.0) AS BIGINT)
           AS days_late
  FROM raw_orders) t
WHERE order_date IS NOT NULL AND days_late > 3
"""


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """Status changes between consecutive deliveries of one order, per month.

    The deliveries of each non-NULL order id are taken in arrival order (ties by
    status, amount and the other columns; NULLs last).  Every delivery whose
    status differs from the delivery before it (NULL counting as a value) is one
    transition, counted in the UTC month of its arrival.  Identical rows are
    neighbours and make no transition.  An order is delivered a few times, so
    one window per order id needs a single shuffle.
    """
    order = ["ingested_at", "status", "total_amount", "customer_id", "order_date", "currency"]
    arrival = Window.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    paired = (orders.where(F.col("order_id").isNotNull())
                    .select("ingested_at", "status", F.row_number().over(arrival).alias("_delivery"),
                            F.lag("status").over(arrival).alias("_prev_status")))
    changed = (F.col("_delivery") > 1) & ~F.col("_prev_status").eqNullSafe(F.col("status"))
    return (paired.where(changed)
                  .groupBy(F.date_format(utc_day("ingested_at"), "yyyy-MM").alias("change_month"),
                           F.col("_prev_status").alias("from_status"), F.col("status").alias("to_status"))
                  .agg(F.count(F.lit(1)).alias("transitions")))


def rate_gap_days(rates: DataFrame) -> DataFrame:
    """Weekdays without a usable rate, per currency, inside the span from the
    currency's first to its last usable rate day.

    A usable rate has a currency, a parseable date and a rate that is neither
    NULL nor NaN.  The calendar has one row per currency and day, so it grows
    with the rate span and not with the order volume.
    """
    rate = F.col("rate_to_usd")
    usable = (rates.where(F.col("currency").isNotNull() & rate.isNotNull() & ~F.isnan(rate))
                   .select("currency", F.to_date(parse_timestamp("date")).alias("day"))
                   .where(F.col("day").isNotNull()).distinct())
    calendar = (usable.groupBy("currency").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
                      .select("currency", F.explode(F.sequence("_lo", "_hi")).alias("gap_day"))
                      .where(~F.dayofweek("gap_day").isin(1, 7)))
    return calendar.join(usable.withColumnRenamed("day", "gap_day"), ["currency", "gap_day"], "left_anti")


ORDER_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount, currency, status, ingested_at
           FROM raw_orders WHERE order_id IS NOT NULL),
p AS (SELECT *, lag(status) OVER w AS prev_status, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, status NULLS LAST, total_amount NULLS LAST,
                   customer_id NULLS LAST, order_date NULLS LAST, currency NULLS LAST))
SELECT strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m') AS change_month, prev_status AS from_status,
       status AS to_status, COUNT(*) AS transitions
FROM p WHERE rn > 1 AND prev_status IS DISTINCT FROM status GROUP BY 1, 2, 3
"""

RATE_GAP_DAYS_SQL = f"""
WITH u AS (SELECT DISTINCT currency, CAST({iso_parse_sql('date')} AS DATE) AS day FROM exchange_rates
           WHERE currency IS NOT NULL AND rate_to_usd IS NOT NULL AND NOT isnan(rate_to_usd)
             AND {iso_parse_sql('date')} IS NOT NULL),
c AS (SELECT currency, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS gap_day
      FROM u GROUP BY currency)
SELECT currency, gap_day FROM c
WHERE dayofweek(gap_day) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM u WHERE u.currency = c.currency AND u.day = c.gap_day)
"""
