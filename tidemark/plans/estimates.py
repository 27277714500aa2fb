"""Approximate reports: bounded-memory estimates where exact answers would
need a full distinct set or a full sort per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import month_label, parse_timestamp
from tidemark.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def approx_distinct_customers_by_month(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order month (raw orders)."""
    return (orders.where(F.col("customer_id").isNotNull())
                  .groupBy(month_label(parse_timestamp("order_date")).alias("order_month"))
                  .agg(approx_distinct("customer_id", relative_sd).alias("approx_customers")))


def approx_order_amount_quantiles(fact: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of USD value per currency."""
    q = approx_quantiles("usd_amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy("currency")
                .agg(F.count(F.lit(1)).alias("fact_rows"), q.alias("_q"))
                .select("currency", "fact_rows", F.col("_q")[0].alias("p50_usd"),
                        F.col("_q")[1].alias("p90_usd"), F.col("_q")[2].alias("p99_usd")))


def approx_heavy_customers(orders: DataFrame, min_share: float = 0.01,
                           max_error: float = 0.001) -> DataFrame:
    """Customers holding at least ``min_share`` of raw order rows, with
    estimated counts within ``max_error`` of all rows."""
    return heavy_hitters(orders, "customer_id", min_share, max_error)
