"""The ETL: raw feeds to a customer dimension and a USD order fact.

``run_etl`` reads nothing itself: it takes the three validated raw frames
(readers fail on a missing or mistyped column before any write), builds both
tables, replaces them at the target location and returns the run metrics.

Counters are taken from the write plans with ``Observation`` where they sit in
the final stage of the write (after the last shuffle), because Spark merges
those metrics once per partition even when tasks are retried.  The raw
customer count sits before the deduplication shuffle, so it is its own
aggregate instead.

The two replacements are separate writes: a failure in the second leaves a
new dimension beside the old fact and propagates as an error.  Use
:func:`tidemark.plans.maintenance.publish_star_schema` when readers must see
both change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import iso_parse_sql
from tidemark.plans.customers import (
    CLEAN_CUSTOMERS_SQL, EMAIL_PLACEHOLDER, parse_signup, standardise, winner_order,
)
from tidemark.plans.orders import (
    AUDIT_RATE_COVERAGE_SQL, CLEAN_ORDERS_SQL, DEFAULT_RATE, attach_rates, convert_currency, positive_amount,
)
from tidemark.operators import keep_first
from tidemark.sources.sinks import read_back, replace_table

METRICS_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()),
])

DIM_TABLE = "dim_customers"
FACT_TABLE = "fct_orders"


def star_paths(target_dir: str) -> dict[str, str]:
    """Locations of the two tables under ``target_dir``."""
    root = target_dir.rstrip("/")
    return {DIM_TABLE: f"{root}/{DIM_TABLE}", FACT_TABLE: f"{root}/{FACT_TABLE}"}


def load_star_schema(spark: SparkSession, dim: DataFrame, fact: DataFrame,
                     target_dir: str) -> DataFrame:
    """Replace the dimension, then the fact; return rows now in each table."""
    paths = star_paths(target_dir)
    replace_table(dim, paths[DIM_TABLE])
    replace_table(fact, paths[FACT_TABLE])
    counts = [(name, read_back(spark, path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def metrics_frame(spark: SparkSession, values: dict[tuple[str, str], int]) -> DataFrame:
    """The run metrics as ``(step, metric, value)`` rows."""
    return spark.createDataFrame([(s, m, int(v)) for (s, m), v in values.items()], METRICS_SCHEMA)


def run_etl(spark: SparkSession, customers: DataFrame, orders: DataFrame, rates: DataFrame,
            target_dir: str, default_rate: float = DEFAULT_RATE,
            placeholder: str = EMAIL_PLACEHOLDER) -> DataFrame:
    """Build, replace and measure the star schema; return the run metrics."""
    paths = star_paths(target_dir)

    dim_obs = Observation("dim_customers")
    parsed = parse_signup(customers)
    latest = keep_first(parsed, ["customer_id"], winner_order(parsed)).observe(
        dim_obs, F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("email").isNull(), 1)).alias("emails_filled"))
    dim = standardise(latest, placeholder)

    read_obs = Observation("raw_orders")
    fact_obs = Observation("fct_orders")
    observed_orders = orders.observe(
        read_obs, F.count(F.lit(1)).alias("read"),
        F.count(F.when(positive_amount(), 1)).alias("remaining"))
    matched = attach_rates(observed_orders.where(positive_amount()), rates).observe(
        fact_obs, F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_defaulted"), 1)).alias("defaulted"))
    fact = convert_currency(matched, default_rate)

    customers_read = customers.count()
    rates_read = rates.count()
    replace_table(dim, paths[DIM_TABLE])
    replace_table(fact, paths[FACT_TABLE])

    d, r, f = dim_obs.get, read_obs.get, fact_obs.get
    return metrics_frame(spark, {
        ("extract", "customers_read"): customers_read,
        ("extract", "orders_read"): r["read"],
        ("extract", "rates_read"): rates_read,
        ("transform_customers", "duplicates_removed"): customers_read - d["rows"],
        ("transform_customers", "emails_filled"): d["emails_filled"],
        ("transform_orders", "orders_filtered"): r["read"] - r["remaining"],
        ("transform_orders", "orders_remaining"): r["remaining"],
        ("transform_orders", "rates_defaulted"): f["defaulted"],
        ("load", "dim_rows_written"): d["rows"],
        ("load", "fact_rows_written"): f["rows"],
    })


def _metric_rows(df: DataFrame, metrics: dict[tuple[str, str], object]) -> DataFrame:
    """Aggregate ``df`` once and emit one ``(step, metric, value)`` row per metric."""
    names = [f"m{i}" for i in range(len(metrics))]
    agg = df.agg(*[expr.alias(name) for name, expr in zip(names, metrics.values())])
    pairs = ", ".join(f"'{step}', '{metric}', CAST(`{name}` AS BIGINT)"
                      for name, (step, metric) in zip(names, metrics))
    return agg.selectExpr(f"stack({len(metrics)}, {pairs}) AS (step, metric, value)")


def etl_run_metrics(customers: DataFrame, orders: DataFrame, rates: DataFrame,
                    placeholder: str = EMAIL_PLACEHOLDER) -> DataFrame:
    """The ten run metrics as a lazy DataFrame, without writing anything.

    Each input is aggregated once (four aggregations in all); the one-row
    results become ``(step, metric, value)`` rows and are unioned.  The raw
    customer count enters the deduplication metric as a scalar subquery.
    """
    parsed = parse_signup(customers)
    latest = keep_first(parsed, ["customer_id"], winner_order(parsed))
    read = customers.select(F.count(F.lit(1))).scalar()
    count = F.count(F.lit(1))
    positive = F.count(F.when(positive_amount(), 1))
    matched = attach_rates(orders.where(positive_amount()), rates)
    parts = [
        _metric_rows(customers, {("extract", "customers_read"): count}),
        _metric_rows(orders, {("extract", "orders_read"): count,
                              ("transform_orders", "orders_filtered"): count - positive,
                              ("transform_orders", "orders_remaining"): positive}),
        _metric_rows(rates, {("extract", "rates_read"): count}),
        _metric_rows(latest, {("transform_customers", "duplicates_removed"): read - count,
                              ("transform_customers", "emails_filled"):
                                  F.count(F.when(F.col("email").isNull(), 1)),
                              ("load", "dim_rows_written"): count}),
        _metric_rows(matched, {("transform_orders", "rates_defaulted"): F.count(F.when(F.col("_defaulted"), 1)),
                               ("load", "fact_rows_written"): count}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the counters and the load, over the raw views.
ETL_RUN_METRICS_SQL = f"""
WITH dim AS ({CLEAN_CUSTOMERS_SQL}), fact AS ({CLEAN_ORDERS_SQL})
SELECT 'extract' AS step, 'customers_read' AS metric, (SELECT COUNT(*) FROM raw_customers) AS value
UNION ALL SELECT 'extract', 'orders_read', (SELECT COUNT(*) FROM raw_orders)
UNION ALL SELECT 'extract', 'rates_read', (SELECT COUNT(*) FROM exchange_rates)
UNION ALL SELECT 'transform_customers', 'duplicates_removed',
                 (SELECT COUNT(*) FROM raw_customers) - (SELECT COUNT(*) FROM dim)
UNION ALL SELECT 'transform_customers', 'emails_filled', (
    SELECT COUNT(*) FROM (SELECT email, row_number() OVER (
        PARTITION BY customer_id ORDER BY {iso_parse_sql('signup_date')} DESC NULLS LAST, full_name NULLS LAST,
        email NULLS LAST, phone NULLS LAST, ingested_at DESC NULLS LAST) AS rn FROM raw_customers) w
    WHERE rn = 1 AND email IS NULL)
UNION ALL SELECT 'transform_orders', 'orders_filtered',
                 (SELECT COUNT(*) FROM raw_orders WHERE NOT (total_amount > 0 AND NOT isnan(total_amount))
                                                       OR total_amount IS NULL)
UNION ALL SELECT 'transform_orders', 'orders_remaining',
                 (SELECT COUNT(*) FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount))
UNION ALL SELECT 'transform_orders', 'rates_defaulted', (SELECT SUM(order_rows) FROM ({AUDIT_RATE_COVERAGE_SQL}))
UNION ALL SELECT 'load', 'dim_rows_written', (SELECT COUNT(*) FROM dim)
UNION ALL SELECT 'load', 'fact_rows_written', (SELECT COUNT(*) FROM fact)
"""

LOAD_STAR_SCHEMA_SQL = f"""
SELECT 'dim_customers' AS table_name, COUNT(*) AS rows_written FROM ({CLEAN_CUSTOMERS_SQL})
UNION ALL SELECT 'fct_orders', COUNT(*) FROM ({CLEAN_ORDERS_SQL})
"""
