"""Revenue and activity reports over the order fact alone.

All groupings are on low-cardinality keys (day, month, currency) or on the
customer id with map-side partial aggregation, so a hot customer or a hot
currency never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import day_of, days_between, exact_sum, month_label, parse_timestamp, round_half_up
from tidemark.operators import distinct_count_by
from tidemark.plans.orders import CLEAN_ORDERS_SQL, attach_rates, convert_currency, keep_positive, usable_rate


def daily_revenue_usd(fact: DataFrame) -> DataFrame:
    """Fact rows and USD revenue per order day (NULL dates one group)."""
    return (fact.groupBy(day_of("order_date").alias("order_day"))
                .agg(F.count(F.lit(1)).alias("fact_rows"),
                     round_half_up(exact_sum("usd_amount"), 2).alias("revenue_usd")))


def monthly_revenue_by_currency(fact: DataFrame) -> DataFrame:
    """Rows, local amount and USD revenue per order month and stored currency."""
    return (fact.groupBy(month_label("order_date").alias("order_month"), "currency")
                .agg(F.count(F.lit(1)).alias("fact_rows"),
                     round_half_up(exact_sum("total_amount", 10), 2).alias("amount_local"),
                     round_half_up(exact_sum("usd_amount"), 2).alias("revenue_usd")))


NOT_A_SALE = r"^ *(?i:CANCELLED|REFUNDED|SYSTEM_ERROR) *\z"
_USD = r"^ *(?i:USD) *\z"


def revenue_soundness_by_month(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Fact rows and revenue per order month and finding.

    Every fact row gets the first finding that applies: ``superseded`` (a later
    delivery of the same order id exists, valid or not), ``repeated_rate`` (a
    further rate repeated the row), ``not_a_sale`` (cancelled, refunded or a
    system error), ``default_rate`` (not in USD and yet unconverted) or
    ``sound``.  An order id has few deliveries; rows without one supersede
    nothing and are spread by their other columns.  Of several rates a usable
    one comes first, then the lowest.
    """
    order = ["ingested_at", "status", "total_amount", "order_date", "currency", "customer_id"]
    spread = F.when(F.col("order_id").isNull(), F.xxhash64(*order))
    latest_first = Window.partitionBy("order_id", spread).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = orders.withColumn("_superseded", (F.row_number().over(latest_first) > 1) & F.col("order_id").isNotNull())
    rate = F.col("rate_to_usd")
    preferred = (Window.partitionBy("currency", parse_timestamp("date"))
                       .orderBy(F.coalesce(usable_rate(rate), F.lit(False)).desc(), rate.asc()))
    numbered = rates.withColumn("_number", F.row_number().over(preferred))
    first, further = [numbered.where(which).drop("_number") for which in ("_number = 1", "_number > 1")]
    valid = keep_positive(ranked)
    matched = (attach_rates(valid, first).withColumn("_repeated", F.lit(False))
               .unionByName(attach_rates(valid, further).where("_matched").withColumn("_repeated", F.lit(True))))
    in_usd = F.coalesce(F.col("currency").rlike(_USD), F.lit(False))
    finding = (F.when(F.col("_superseded"), "superseded").when(F.col("_repeated"), "repeated_rate")
                .when(F.col("status").rlike(NOT_A_SALE), "not_a_sale")
                .when(F.col("_defaulted") & ~in_usd, "default_rate").otherwise("sound"))
    return (convert_currency(matched.withColumn("finding", finding))
            .groupBy(month_label("order_date").alias("order_month"), "finding")
            .agg(F.count(F.lit(1)).alias("order_rows"), round_half_up(exact_sum("usd_amount"), 2).alias("usd_amount")))


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Distinct ordering customers and fact rows per order month.

    Aggregates per (month, customer) first, so each month's distinct count
    is a plain count over pre-reduced rows.
    """
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                        .groupBy(month_label("order_date").alias("order_month"), "customer_id")
                        .agg(F.count(F.lit(1)).alias("_rows")))
    return per_customer.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_rows").cast("long").alias("fact_rows"))


def first_last_order_per_customer(fact: DataFrame) -> DataFrame:
    """First and latest dated order per customer, with distinct order count."""
    dated = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    span = dated.groupBy("customer_id").agg(F.min("order_date").alias("first_order_at"),
                                            F.max("order_date").alias("last_order_at"))
    counts = distinct_count_by(dated, ["customer_id"], "order_id", "dated_orders")
    return (span.join(counts, "customer_id", "left")
                .select("customer_id", "first_order_at", "last_order_at",
                        F.coalesce("dated_orders", F.lit(0)).alias("dated_orders"),
                        days_between("first_order_at", "last_order_at").alias("span_days")))


def rolling_30d_revenue(fact: DataFrame, days: int = 30) -> DataFrame:
    """USD revenue of each day and of the ``days`` days ending on it.

    Every calendar day from the first to the last order day appears.  The
    day table has one row per calendar day, so its size is set by the time
    span and not by the data volume; the trailing window runs over it.
    """
    daily = (fact.where(F.col("order_date").isNotNull())
                 .groupBy(day_of("order_date").alias("day"))
                 .agg(exact_sum("usd_amount").alias("_day")))
    calendar = (daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
                     .where(F.col("_lo").isNotNull())
                     .select(F.explode(F.sequence("_lo", "_hi")).alias("day")))
    filled = calendar.join(daily, "day", "left").withColumn(
        "_day", F.coalesce("_day", F.lit(0).cast("decimal(38,4)")))
    trailing = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.select("day", round_half_up("_day", 2).alias("day_revenue_usd"),
                         round_half_up(F.sum("_day").over(trailing), 2).alias("revenue_30d_usd"))


# Reference SQL (DuckDB) over the raw views; fact is the cleaning SQL.
_FACT = f"WITH fact AS ({CLEAN_ORDERS_SQL})\n"

DAILY_REVENUE_USD_SQL = _FACT + """
SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS fact_rows,
       CAST(ROUND(SUM(CAST(usd_amount AS DECIMAL(38,4))), 2) AS DOUBLE) AS revenue_usd
FROM fact GROUP BY 1
"""

MONTHLY_REVENUE_BY_CURRENCY_SQL = _FACT + """
SELECT strftime(order_date, '%Y-%m') AS order_month, currency, COUNT(*) AS fact_rows,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS amount_local,
       CAST(ROUND(SUM(CAST(usd_amount AS DECIMAL(38,4))), 2) AS DOUBLE) AS revenue_usd
FROM fact GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _FACT + """
SELECT strftime(order_date, '%Y-%m') AS order_month, COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(*) AS fact_rows
FROM fact WHERE customer_id IS NOT NULL GROUP BY 1
"""

FIRST_LAST_ORDER_PER_CUSTOMER_SQL = _FACT + """
SELECT customer_id, MIN(order_date) AS first_order_at, MAX(order_date) AS last_order_at,
       COUNT(DISTINCT order_id) AS dated_orders,
       CAST(trunc((epoch_us(MAX(order_date)) - epoch_us(MIN(order_date))) / 86400000000.0) AS BIGINT) AS span_days
FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
"""

ROLLING_30D_REVENUE_SQL = _FACT + """
, daily AS (SELECT CAST(order_date AS DATE) AS day, SUM(CAST(usd_amount AS DECIMAL(38,4))) AS rev
            FROM fact WHERE order_date IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily)
SELECT d.day, CAST(ROUND(COALESCE(x.rev, 0), 2) AS DOUBLE) AS day_revenue_usd,
       CAST(ROUND((SELECT SUM(rev) FROM daily y WHERE y.day BETWEEN d.day - 29 AND d.day), 2) AS DOUBLE)
         AS revenue_30d_usd
FROM days d LEFT JOIN daily x ON x.day = d.day
"""
