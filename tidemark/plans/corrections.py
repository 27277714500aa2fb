"""Corrections of stored tables: exchange rates that arrived late, and
deliveries that should never have arrived.

Both rewrite only the partitions they concern, from the raw feeds, so a run
that stopped midway is mended by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exact_sum, month_label, parse_timestamp, round_half_up, utc_day
from tidemark.functions.dates import iso_parse_sql
from tidemark.operators import bounded_broadcast
from tidemark.plans.customers import clean_customers, clean_customers_sql
from tidemark.plans.maintenance import ingested_between, rebuild_fact_months
from tidemark.plans.orders import clean_orders, clean_orders_sql, keep_positive
from tidemark.sources.sinks import empty_partitions, merge_into, overwrite_partitions, read_bucketed, replace_table

# ----------------------------------------------------------- late rates


def split_rates(rates: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """The rates for days before ``day``, undated ones included, and the others."""
    late = F.coalesce(parse_timestamp("date") >= F.lit(day).cast("timestamp_ntz"), F.lit(False))
    return rates.where(~late), rates.where(late)


def apply_late_rates(spark: SparkSession, orders: DataFrame, earlier: DataFrame, late: DataFrame, fact_path: str) -> DataFrame:
    """Reprice the stored fact (one partition a month) with ``late`` rates.

    A rate only concerns orders of its own day, so only the months of the late
    rates are rebuilt.  Returns orders and revenue before and after, for each
    month and currency with orders that match a late rate.
    """
    rates = earlier.unionByName(late)
    day = parse_timestamp("date")
    months = [row[0] for row in late.select(month_label(day)).distinct().collect()]      # one for each calendar month
    rebuild_fact_months(orders, rates, fact_path, months)
    keys = bounded_broadcast(late.select(F.col("currency").alias("_currency"), day.alias("_day")).distinct())
    affected = keep_positive(orders).join(
        keys, F.col("currency").eqNullSafe(F.col("_currency")) & (parse_timestamp("order_date") == F.col("_day")), "left_semi")

    def by_month(rows: DataFrame, date: Column, **values: Column) -> DataFrame:
        return rows.select(month_label(date).alias("order_month"), "currency", *[v.alias(n) for n, v in values.items()])

    usd, none = F.col("usd_amount"), F.lit(None).cast("double")
    parts = [by_month(affected, parse_timestamp("order_date"), n=F.lit(1), old=none, new=none),
             by_month(clean_orders(affected, earlier), F.col("order_date"), n=F.lit(0), old=usd, new=none),
             by_month(clean_orders(affected, rates), F.col("order_date"), n=F.lit(0), old=none, new=usd)]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("order_month", "currency")
                    .agg(F.sum("n").alias("affected_orders"), round_half_up(exact_sum("old"), 2).alias("old_usd"),
                         round_half_up(exact_sum("new"), 2).alias("new_usd")))


# --------------------------------------------------- withdrawn deliveries

ARRIVAL = "arrival_month"


def _with_arrival(fact: DataFrame) -> DataFrame:
    return fact.withColumn(ARRIVAL, F.date_format(utc_day("ingested_at"), "yyyyMM").cast("int"))


def store_by_arrival(customers: DataFrame, orders: DataFrame, rates: DataFrame, dim_path: str, fact_path: str) -> None:
    """Store the dimension in buckets by customer and the fact by month of arrival."""
    merge_into(customers.sparkSession, dim_path, customers, ["customer_id"], lambda _, rows: clean_customers(rows),
               f"{dim_path}/first")
    replace_table(_with_arrival(clean_orders(orders, rates)), fact_path, [ARRIVAL])


def _of_customers(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows whose customer is among ``ids`` (``left_semi``) or not (``left_anti``); NULL is a customer."""
    named = ids.select(F.col("customer_id").alias("_id"))
    return rows.join(named, F.col("customer_id").eqNullSafe(F.col("_id")), how)


def withdraw_delivery(spark: SparkSession, customers: DataFrame, orders: DataFrame, rates: DataFrame, dim_path: str,
                      fact_path: str, staging_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bring the tables of :func:`store_by_arrival` to the state they would have
    without the records that arrived from ``start`` to before ``end``.

    Customers with a withdrawn record are built anew from their other records,
    so an older one can return.  The fact is rebuilt for the months of the
    delivery.  Returns the customers whose dimension row changed or who lost
    fact rows.
    """
    arrived = F.col("ingested_at")
    inside = F.coalesce((arrived >= F.lit(start)) & (arrived < F.lit(end)), F.lit(False))
    lost = (spark.read.parquet(fact_path).where(inside).groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("n"), exact_sum("usd_amount").alias("usd"))).checkpoint()
    ids = customers.where(inside).select("customer_id").distinct().checkpoint()
    before = _of_customers(read_bucketed(spark, dim_path), ids, "left_semi").checkpoint()

    def rebuild(current: DataFrame | None, changed: DataFrame) -> DataFrame:
        return _of_customers(current, changed, "left_anti").unionByName(
            clean_customers(_of_customers(customers.where(~inside), changed, "left_semi")))

    merge_into(spark, dim_path, ids, ["customer_id"], rebuild, staging_dir, removes=True)
    _rebuild_arrivals(orders, inside, rates, fact_path)

    after = _of_customers(read_bucketed(spark, dim_path), ids, "left_semi")
    columns = F.struct(*before.columns)
    versions = (before.select("customer_id", columns.alias("old"))
                      .unionByName(after.select("customer_id", columns.alias("new")), allowMissingColumns=True)
                      .groupBy("customer_id").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    change = (F.when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "reverted"))
    changes = versions.select("customer_id", change.alias("change")).where("change is not null")
    return (changes.unionByName(lost, allowMissingColumns=True).groupBy("customer_id")
                   .agg(F.coalesce(F.max("change"), F.lit("none")).alias("dimension_change"),
                        F.coalesce(F.sum("n"), F.lit(0)).alias("fact_rows_removed"),
                        F.coalesce(round_half_up(F.sum("usd"), 2), F.lit(0.0)).alias("usd_removed")))


def _rebuild_arrivals(orders: DataFrame, withdrawn: Column, rates: DataFrame, fact_path: str) -> None:
    """Rewrite the fact for the months in which ``withdrawn`` orders arrived."""
    days = orders.where(withdrawn).agg(F.trunc(F.min(utc_day("ingested_at")), "month"),
                                       F.last_day(F.max(utc_day("ingested_at")))).first()
    if days[0] is None:
        return
    rows = _with_arrival(ingested_between(orders, *days))
    old, left = [{row[0] for row in which.select(ARRIVAL).distinct().collect()}           # calendar months
                 for which in (rows, rows.where(~withdrawn))]
    fact = clean_orders(rows.where(~withdrawn), rates)
    overwrite_partitions(fact, fact_path, [ARRIVAL])
    empty_partitions(fact, fact_path, ARRIVAL, old - left)


def read_fact_by_arrival(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact without its partition column."""
    return spark.read.parquet(fact_path).drop(ARRIVAL)


# Reference SQL (DuckDB), for rates from 2024-07-01 on.
_LATE = f"COALESCE({iso_parse_sql('date')} >= TIMESTAMP '2024-07-01', false)"

LATE_RATES_SQL = f"""
WITH late AS (SELECT DISTINCT currency, {iso_parse_sql('date')} AS day FROM exchange_rates WHERE {_LATE}),
new AS ({clean_orders_sql()}),
old AS (WITH exchange_rates AS (SELECT * FROM main.exchange_rates WHERE NOT {_LATE}) {clean_orders_sql()}),
raw AS (SELECT currency, {iso_parse_sql('order_date')} AS order_date FROM raw_orders
        WHERE total_amount > 0 AND NOT isnan(total_amount)),
parts AS (SELECT currency, order_date, 1 AS n, NULL AS old_usd, NULL AS new_usd FROM raw
          UNION ALL SELECT currency, order_date, 0, usd_amount, NULL FROM old
          UNION ALL SELECT currency, order_date, 0, NULL, usd_amount FROM new)
SELECT strftime(order_date, '%Y-%m') AS order_month, currency, SUM(n) AS affected_orders,
       CAST(ROUND(SUM(CAST(old_usd AS DECIMAL(38,4))), 2) AS DOUBLE) AS old_usd,
       CAST(ROUND(SUM(CAST(new_usd AS DECIMAL(38,4))), 2) AS DOUBLE) AS new_usd
FROM parts WHERE EXISTS (SELECT 1 FROM late WHERE late.day = order_date AND late.currency IS NOT DISTINCT FROM parts.currency)
GROUP BY ALL
"""

# Reference SQL (DuckDB), for what arrived in the first seven days of March 2024.
_INSIDE = ("(ingested_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2024-03-08 00:00:00+00')")

DIMENSION_WITHOUT_DELIVERY_SQL = clean_customers_sql(f"(SELECT * FROM raw_customers WHERE NOT {_INSIDE})")

FACT_WITHOUT_DELIVERY_SQL = clean_orders_sql(f"(SELECT * FROM raw_orders WHERE NOT {_INSIDE})")

WITHDRAWN_DELIVERY_SQL = f"""
WITH before AS ({clean_customers_sql()}), after AS ({DIMENSION_WITHOUT_DELIVERY_SQL}),
lost AS ({clean_orders_sql(f"(SELECT * FROM raw_orders WHERE {_INSIDE})")}),
changed AS (SELECT customer_id FROM (SELECT * FROM before EXCEPT SELECT * FROM after)),
parts AS (
  SELECT customer_id, CASE WHEN EXISTS (SELECT 1 FROM after a WHERE a.customer_id IS NOT DISTINCT FROM c.customer_id)
                           THEN 'reverted' ELSE 'removed' END AS change, 0 AS n, NULL AS usd FROM changed c
  UNION ALL SELECT customer_id, NULL, 1, usd_amount FROM lost)
SELECT customer_id, COALESCE(MAX(change), 'none') AS dimension_change, SUM(n) AS fact_rows_removed,
       COALESCE(CAST(ROUND(SUM(CAST(usd AS DECIMAL(38,4))), 2) AS DOUBLE), 0) AS usd_removed
FROM parts GROUP BY customer_id
"""
