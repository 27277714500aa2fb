"""How likely customers are to order again, and how long they take."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import day_of, days_between, parse_timestamp
from tidemark.functions.dates import iso_parse_sql
from tidemark.plans.orders import keep_positive

FEATURES = {
    "orders": "log1p(past_orders)",
    "recency": "log1p(days_since_last)",
    "rate": "log1p(past_orders * 90D / (days_since_first + 30))",
}


def _moment(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def order_habits(orders: DataFrame, time: dt.datetime, horizon_days: int) -> DataFrame:
    """Each customer with an order before ``time``: how many, how long ago, and
    whether one follows within the horizon."""
    now, end = _moment(time), _moment(time + dt.timedelta(days=horizon_days))
    date = F.col("order_date")
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.min(F.when(date < now, date)).alias("_first"), F.max(F.when(date < now, date)).alias("_last"),
        F.coalesce(F.bool_or((date >= now) & (date < end)), F.lit(False)).alias("_again"))
    return (per_order.groupBy("customer_id")
                     .agg(F.count("_first").alias("past_orders"), F.bool_or("_again").alias("ordered_again"),
                          days_between(F.min("_first"), now).alias("days_since_first"),
                          days_between(F.max("_last"), now).alias("days_since_last"))
                     .where("past_orders > 0"))


def repurchase_forecast(fact: DataFrame, time: dt.datetime, horizon_days: int = 90) -> DataFrame:
    """Probability of a further order within ``horizon_days`` of ``time``.

    A logistic model learns from the situation one horizon earlier, whose
    outcome is known at ``time``, so no later row changes a probability.
    Without any customer to learn from, every probability is 0.5.
    """
    orders = (fact.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull()
                         & F.col("order_date").isNotNull())
                  .select("customer_id", "order_id", "order_date"))
    earlier = order_habits(orders, time - dt.timedelta(days=horizon_days), horizon_days)
    lessons = earlier.select(F.col("ordered_again").cast("double").alias("label"),
                             *[F.expr(value).alias(name) for name, value in FEATURES.items()])
    score = F.lit(0.0)
    if lessons.limit(1).count():
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(lessons)
        model = LogisticRegression(regParam=1e-4).fit(rows)
        score = F.lit(float(model.intercept))
        for weight, value in zip(model.coefficients, FEATURES.values()):
            score = score + F.lit(float(weight)) * F.expr(value)
    return order_habits(orders, time, horizon_days).select(
        "customer_id", "past_orders", "ordered_again", (1 / (1 + F.exp(-score))).alias("repurchase_probability"))


def repurchase_survival(orders: DataFrame) -> DataFrame:
    """Share of customers who have not ordered again after so many days, by first year.

    A customer without a second order counts as waiting up to the latest order
    day of all customers and then leaves the count, so recent customers do not
    lower the estimate (Kaplan-Meier).  Of each customer only the first two
    orders move across the network.
    """
    known = (keep_positive(orders).withColumn("day", day_of(parse_timestamp("order_date")))
             .where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & F.col("day").isNotNull())
             .groupBy("customer_id", "order_id").agg(F.min("day").alias("day")))
    in_time = Window.partitionBy("customer_id").orderBy("day", "order_id")
    first_two = (known.withColumn("place", F.row_number().over(in_time)).where("place <= 2")
                      .groupBy("customer_id").agg(F.min("day").alias("first"), F.max("day").alias("second"),
                                                  (F.count(F.lit(1)) == 2).alias("again"))).checkpoint()
    latest = known.agg(F.max("day")).first()[0]
    end = F.when(F.col("again"), F.col("second")).otherwise(F.lit(latest).cast("date"))
    counts = (first_two.groupBy(F.date_format("first", "yyyy").alias("cohort"),
                                F.datediff(end, "first").cast("long").alias("days"))
                       .agg(F.count_if("again").alias("repurchased"), F.count_if(~F.col("again")).alias("censored")))
    by_days = Window.partitionBy("cohort").orderBy("days")          # at most one row for each day
    at_risk = F.sum(F.col("repurchased") + F.col("censored")).over(
        by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (counts.withColumn("at_risk", at_risk)
                  .withColumn("not_yet_share", F.product(1 - F.col("repurchased") / F.col("at_risk")).over(by_days))
                  .select("cohort", "days", "at_risk", "repurchased", "censored", "not_yet_share"))


REPURCHASE_SURVIVAL_SQL = f"""
WITH known AS (
  SELECT customer_id, order_id, min(CAST({iso_parse_sql('order_date')} AS DATE)) AS day FROM raw_orders
  WHERE total_amount > 0 AND NOT isnan(total_amount) AND customer_id IS NOT NULL AND order_id IS NOT NULL
    AND {iso_parse_sql('order_date')} IS NOT NULL GROUP BY 1, 2),
placed AS (SELECT *, lead(day) OVER w AS following, row_number() OVER w AS place FROM known
           WINDOW w AS (PARTITION BY customer_id ORDER BY day, order_id)),
waits AS (SELECT strftime(day, '%Y') AS cohort, following IS NOT NULL AS again,
                 coalesce(following, (SELECT max(day) FROM known)) - day AS days FROM placed WHERE place = 1),
counts AS (SELECT cohort, days, count(*) FILTER (again) AS repurchased, count(*) FILTER (NOT again) AS censored
           FROM waits GROUP BY 1, 2),
risks AS (SELECT *, sum(repurchased + censored) OVER (PARTITION BY cohort ORDER BY days DESC) AS at_risk FROM counts)
SELECT cohort, days, at_risk, repurchased, censored,
       product(1 - repurchased / at_risk) OVER (PARTITION BY cohort ORDER BY days) AS not_yet_share
FROM risks
"""
