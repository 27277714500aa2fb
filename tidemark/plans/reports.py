"""Customer lifetime value and reports over the star schema.

Every report reads the customer dimension (one row per id) and the order fact.
The fact is always aggregated per customer *before* it meets the dimension:
partial aggregation collapses a hot customer to one row per map task, so the
join that follows has one row per key on both sides and cannot skew.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import days_between, exact_sum, month_label, quotient_half_up, round_half_up
from tidemark.functions.text import email_domain
from tidemark.operators import distinct_count_by, skew_safe_join
from tidemark.operators.ranking import equal_groups, global_row_number
from tidemark.session import shared_dir
from tidemark.plans.customers import CLEAN_CUSTOMERS_SQL
from tidemark.plans.orders import CLEAN_ORDERS_SQL


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per customer id: fact rows with an order id, and the exact USD sum."""
    return (fact.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id")
                .agg(F.count("order_id").alias("total_orders_placed"),
                     exact_sum("usd_amount").alias("value_exact")))


def customer_values(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per dimension row with its order count and unrounded value.

    Orphan fact rows drop out; a customer without orders has a count of 0 and
    a NULL value.  The NULL-id dimension row never matches.
    """
    return (dim.select("customer_id", "full_name", "signup_date")
               .join(customer_totals(fact), "customer_id", "left")
               .withColumn("total_orders_placed", F.coalesce("total_orders_placed", F.lit(0)).cast("long"))
               .withColumn("customer_cohort", month_label("signup_date")))


def report_order():
    """Value descending with NULLs last, then id ascending with a NULL id first."""
    return [F.col("lifetime_value_usd").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]


def clv_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Order count, lifetime USD value and signup cohort per customer,
    highest value first (NULL values last, then by id)."""
    return (customer_values(dim, fact)
            .select("customer_id", "full_name", "total_orders_placed",
                    round_half_up("value_exact", 2).alias("lifetime_value_usd"),
                    "customer_cohort")
            .orderBy(*report_order()))


def clv_top_customers(dim: DataFrame, fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most valuable customers, ranked 1..k without gaps.

    Spark takes the top ``k`` of each partition and merges them, so only
    ``k`` rows per task ever move.
    """
    top = (customer_values(dim, fact)
           .select("customer_id", "full_name", "total_orders_placed",
                   round_half_up("value_exact", 2).alias("lifetime_value_usd"),
                   "customer_cohort")
           .orderBy(*report_order()).limit(k))
    rank = F.row_number().over(Window.orderBy(*report_order())).cast("int")
    return top.select(rank.alias("rank"), *top.columns)


def clv_by_cohort(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers, buyers, total and average lifetime value per signup cohort."""
    return (customer_values(dim, fact)
            .groupBy("customer_cohort")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("total_orders_placed") > 0, 1)).alias("buying_customers"),
                 F.sum("value_exact").alias("_total"),
                 F.count("value_exact").alias("_valued"))
            .select("customer_cohort", "customers", "buying_customers",
                    round_half_up("_total", 2).alias("total_value_usd"),
                    quotient_half_up("_total", "_valued", 2).alias("avg_value_usd")))


def order_count_histogram(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """How many customers placed each number of valid orders, with their value."""
    return (customer_values(dim, fact)
            .groupBy("total_orders_placed")
            .agg(F.count(F.lit(1)).alias("customers"),
                 round_half_up(F.sum("value_exact"), 2).alias("value_usd")))


def repeat_purchase_rate_by_cohort(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Share of buying customers per cohort with two or more fact orders."""
    buyers = customer_values(dim, fact).where(F.col("total_orders_placed") >= 1)
    return (buyers.groupBy("customer_cohort")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("total_orders_placed") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", round_half_up(
                F.col("repeat_buyers").cast("decimal(20,0)") / F.col("buyers").cast("decimal(20,0)"), 4)))


def customers_without_orders(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension rows with no fact row of the same id (the NULL id always)."""
    buyers = fact.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (dim.join(buyers, "customer_id", "left_anti")
               .select("customer_id", "full_name", "email", "phone", "signup_date"))


def reconcile_report_to_fact(dim: DataFrame, fact: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """One row that checks whether ``report`` accounts for every fact row.

    The orders and customers of the report are counted on the report itself (by
    default :func:`clv_report`), the rest on the fact and the dimension, so a
    report that lost a customer or miscounts orders does not balance.
    """
    report = clv_report(dim, fact) if report is None else report
    per_id = (fact.groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("_rows"), F.count("order_id").alias("_numbered")))
    known = dim.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(True).alias("_in_dim"))
    orphan = F.col("_in_dim").isNull()
    zero = F.lit(0)
    facts = per_id.join(known, "customer_id", "left").agg(
        F.coalesce(F.sum("_rows"), zero).alias("fact_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), zero).alias("orphan_fact_rows"),
        F.coalesce(F.sum(F.when(~orphan, F.col("_rows") - F.col("_numbered"))), zero).alias("matched_null_order_id_rows"))
    reported = report.agg(F.coalesce(F.sum("total_orders_placed"), zero).alias("report_orders"),
                          F.count(F.lit(1)).alias("report_customers"))
    single_rows = [facts, reported, dim.agg(F.count(F.lit(1)).alias("dim_rows"))]
    names = [name for row in single_rows for name in row.columns]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), single_rows)
    out = merged.agg(*[F.max(name).alias(name) for name in names])
    return out.withColumn("balanced", (F.col("report_orders") + F.col("orphan_fact_rows")
                                       + F.col("matched_null_order_id_rows") == F.col("fact_rows"))
                          & (F.col("report_customers") == F.col("dim_rows")))


def email_domain_distribution(dim: DataFrame) -> DataFrame:
    """Dimension customers per email domain."""
    return dim.groupBy(email_domain("email").alias("domain")).agg(F.count(F.lit(1)).alias("customers"))


def days_to_first_order(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Days from signup to the first dated order, per ordering customer."""
    first = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                 .groupBy("customer_id").agg(F.min("order_date").alias("first_order_at")))
    return (dim.where(F.col("customer_id").isNotNull())
               .join(first, "customer_id")
               .select("customer_id", "signup_date", "first_order_at",
                       days_between("signup_date", "first_order_at").alias("days_to_first_order")))


def cohort_revenue_matrix(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue, active customers and distinct orders per signup cohort and
    order month.

    Orders take their customer's cohort in a join that splits customers with
    very many orders.  They are then summed per order id, so that distinct
    orders are a plain count; active customers come from one row per customer
    and month.
    """
    orders = fact.where(F.col("customer_id").isNotNull()).select(
        "customer_id", month_label("order_date").alias("order_month"), "order_id", "usd_amount")
    cohorts = dim.where(F.col("customer_id").isNotNull()).select(
        "customer_id", month_label("signup_date").alias("customer_cohort"))
    cell = ["customer_cohort", "order_month"]
    per_order = (skew_safe_join(orders, cohorts, ["customer_id"])
                 .groupBy(*cell, "order_id").agg(exact_sum("usd_amount").alias("_revenue")))
    sums = per_order.groupBy(*cell).agg(F.lit(0).cast("long").alias("active_customers"),
                                        F.count("order_id").alias("orders"), F.sum("_revenue").alias("_revenue"))
    active = (orders.select("customer_id", "order_month").distinct().join(cohorts, "customer_id")
                    .groupBy(*cell).agg(F.count(F.lit(1)).alias("active_customers")))
    return (sums.unionByName(active, allowMissingColumns=True).groupBy(*cell)
                .agg(F.sum("active_customers").alias("active_customers"), F.sum("orders").alias("orders"),
                     round_half_up(F.sum("_revenue"), 2).alias("revenue_usd")))


def compare_clv_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers of ``new`` that ``old`` lacks (``added``) or reports otherwise
    (``changed``), with both reports' values.  A NULL id is one customer."""
    columns = {"full_name": "full_name", "total_orders_placed": "orders", "lifetime_value_usd": "value_usd",
               "customer_cohort": "cohort"}
    sides = [side.select(F.col("customer_id").alias(f"{age}_id"), F.lit(True).alias(f"{age}_found"),
                         *[F.col(c).alias(f"{age}_{name}") for c, name in columns.items()])
             for age, side in (("old", old), ("new", new))]
    both = sides[1].join(sides[0], F.col("new_id").eqNullSafe(F.col("old_id")), "left")
    same = reduce(and_, [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in columns.values()])
    value = {age: F.coalesce(f"{age}_value_usd", F.lit(0.0)).cast("decimal(38,2)") for age in ("old", "new")}
    return (both.withColumn("change", F.when(F.col("old_found").isNull(), "added").when(~same, "changed"))
                .where(F.col("change").isNotNull())
                .select(F.col("new_id").alias("customer_id"), "change", "old_full_name", "new_full_name", "old_orders",
                        "new_orders", "old_value_usd", "new_value_usd",
                        (value["new"] - value["old"]).cast("double").alias("value_change_usd"),
                        "old_cohort", "new_cohort"))


# Reference SQL (DuckDB) over the raw views; dim and fact are the cleaning SQL.
_STAR = f"WITH dim AS ({CLEAN_CUSTOMERS_SQL}), fact AS ({CLEAN_ORDERS_SQL})\n"
_VALUES = _STAR + """
, tot AS (SELECT customer_id, COUNT(order_id) AS n, SUM(CAST(usd_amount AS DECIMAL(38,4))) AS v
        FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
vals AS (SELECT d.customer_id, d.full_name, d.signup_date, CAST(COALESCE(t.n, 0) AS BIGINT) AS n, t.v,
                strftime(d.signup_date, '%Y-%m') AS customer_cohort
         FROM dim d LEFT JOIN tot t ON d.customer_id = t.customer_id)
"""

CLV_REPORT_SQL = _VALUES + """
SELECT customer_id, full_name, n AS total_orders_placed, CAST(ROUND(v, 2) AS DOUBLE) AS lifetime_value_usd,
       customer_cohort
FROM vals ORDER BY lifetime_value_usd DESC NULLS LAST, customer_id ASC NULLS FIRST
"""

CLV_BY_COHORT_SQL = _VALUES + """
SELECT customer_cohort, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n > 0) AS buying_customers,
       CAST(ROUND(SUM(v), 2) AS DOUBLE) AS total_value_usd,
       CAST(ROUND(SUM(v) / COUNT(v), 2) AS DOUBLE) AS avg_value_usd
FROM vals GROUP BY customer_cohort
"""

ORDER_COUNT_HISTOGRAM_SQL = _VALUES + """
SELECT n AS total_orders_placed, COUNT(*) AS customers, CAST(ROUND(SUM(v), 2) AS DOUBLE) AS value_usd
FROM vals GROUP BY n
"""

REPEAT_PURCHASE_RATE_BY_COHORT_SQL = _VALUES + """
SELECT customer_cohort, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE n >= 2) AS DECIMAL(20,0)) / COUNT(*), 4) AS DOUBLE) AS repeat_rate
FROM vals WHERE n >= 1 GROUP BY customer_cohort
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = _STAR + """
SELECT customer_id, full_name, email, phone, signup_date FROM dim d
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.customer_id = d.customer_id)
"""

EMAIL_DOMAIN_DISTRIBUTION_SQL = f"""
WITH dim AS ({CLEAN_CUSTOMERS_SQL})
SELECT CASE WHEN position('@' IN email) > 0
             AND lower(trim(regexp_extract(email, '@([^@]*)$', 1))) <> ''
            THEN lower(trim(regexp_extract(email, '@([^@]*)$', 1))) END AS domain,
       COUNT(*) AS customers
FROM dim GROUP BY 1
"""

DAYS_TO_FIRST_ORDER_SQL = _STAR + """
, firsts AS (SELECT customer_id, MIN(order_date) AS first_order_at FROM fact
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
SELECT d.customer_id, d.signup_date, f.first_order_at,
       CAST(trunc((epoch_us(f.first_order_at) - epoch_us(d.signup_date)) / 86400000000.0) AS BIGINT) AS days_to_first_order
FROM dim d JOIN firsts f ON d.customer_id = f.customer_id
"""

COHORT_REVENUE_MATRIX_SQL = _STAR + """
, j AS (SELECT strftime(d.signup_date, '%Y-%m') AS customer_cohort, strftime(f.order_date, '%Y-%m') AS order_month,
             f.customer_id, f.order_id, f.usd_amount
      FROM fact f JOIN dim d ON f.customer_id = d.customer_id)
SELECT customer_cohort, order_month, COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT order_id) AS orders,
       CAST(ROUND(SUM(CAST(usd_amount AS DECIMAL(38,4))), 2) AS DOUBLE) AS revenue_usd
FROM j GROUP BY 1, 2
"""

RECONCILE_REPORT_TO_FACT_SQL = _VALUES + """
, f AS (SELECT f.*, d.customer_id IS NOT NULL AS matched FROM fact f LEFT JOIN dim d ON f.customer_id = d.customer_id)
SELECT (SELECT COUNT(*) FROM fact) AS fact_rows,
       (SELECT COUNT(*) FROM f WHERE NOT matched) AS orphan_fact_rows,
       (SELECT COUNT(*) FROM f WHERE matched AND order_id IS NULL) AS matched_null_order_id_rows,
       (SELECT CAST(SUM(n) AS BIGINT) FROM vals) AS report_orders,
       (SELECT COUNT(*) FROM vals) AS report_customers,
       (SELECT COUNT(*) FROM dim) AS dim_rows,
       true AS balanced
"""


def rfm_segments(dim: DataFrame, fact: DataFrame, groups: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintile scores per ordering customer.

    Per-customer figures come from map-side-combined aggregates of the fact;
    each score is an equal-size split of a global rank computed without a
    single-partition window.
    """
    ref_day = fact.select(F.max(F.to_date("order_date"))).scalar()
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                        .groupBy("customer_id")
                        .agg(F.max(F.to_date("order_date")).alias("_last_day"),
                             exact_sum("usd_amount").alias("_monetary")))
    frequency = distinct_count_by(fact.where(F.col("customer_id").isNotNull()),
                                  ["customer_id"], "order_id", "frequency")
    base = (dim.where(F.col("customer_id").isNotNull()).select("customer_id")
               .join(per_customer.where(F.col("_last_day").isNotNull()), "customer_id")
               .join(frequency, "customer_id", "left")
               .select("customer_id",
                       F.datediff(ref_day, F.col("_last_day")).cast("long").alias("recency_days"),
                       F.coalesce("frequency", F.lit(0)).alias("frequency"), "_monetary"))
    # Each rank samples and rewrites its input; compute the customer figures once.
    shared_dir(dim.sparkSession)
    base = base.checkpoint(eager=True)
    total = base.select(F.count(F.lit(1))).scalar()
    cid = F.col("customer_id").asc()
    scored = global_row_number(base, [F.col("recency_days").desc(), cid], "_r")
    scored = global_row_number(scored, [F.col("frequency").asc(), cid], "_f")
    scored = global_row_number(scored, [F.col("_monetary").asc_nulls_first(), cid], "_m")
    scored = scored.withColumn("_n", total)
    return scored.select(
        "customer_id", "recency_days", "frequency",
        round_half_up("_monetary", 2).alias("monetary_usd"),
        equal_groups(F.col("_r"), F.col("_n"), groups).alias("r_score"),
        equal_groups(F.col("_f"), F.col("_n"), groups).alias("f_score"),
        equal_groups(F.col("_m"), F.col("_n"), groups).alias("m_score"),
    ).withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                     F.col("m_score").cast("string")))

RFM_SEGMENTS_SQL = _STAR + """
, per AS (SELECT customer_id, MAX(CAST(order_date AS DATE)) AS last_day, COUNT(DISTINCT order_id) AS frequency,
                 SUM(CAST(usd_amount AS DECIMAL(38,4))) AS monetary
          FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
base AS (SELECT p.customer_id,
                CAST((SELECT MAX(CAST(order_date AS DATE)) FROM fact) - p.last_day AS BIGINT) AS recency_days,
                p.frequency, p.monetary
         FROM per p JOIN dim d ON d.customer_id = p.customer_id WHERE p.last_day IS NOT NULL),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM base)
SELECT customer_id, recency_days, frequency, CAST(ROUND(monetary, 2) AS DOUBLE) AS monetary_usd,
       r_score, f_score, m_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
         AS segment
FROM s
"""

CLV_TOP_CUSTOMERS_SQL = _VALUES + """
SELECT CAST(row_number() OVER (ORDER BY lifetime_value_usd DESC NULLS LAST, customer_id ASC NULLS FIRST) AS INTEGER)
         AS rank, *
FROM (SELECT customer_id, full_name, n AS total_orders_placed,
             CAST(ROUND(v, 2) AS DOUBLE) AS lifetime_value_usd, customer_cohort FROM vals) r
ORDER BY rank LIMIT 100
"""
