"""Order fact: valid orders converted to USD.

Rules:

1. Keep orders with a positive amount.  NULL, NaN, zero and negative amounts
   go; status plays no part.
2. Parse ``order_date`` and the rate date from ISO text.
3. Match each order to every rate row with identical currency text and equal
   parsed date, NULL matching NULL on both keys.  A repeated rate repeats the
   order.  An order with a time of day misses a midnight rate.
4. Without a match, or with a NULL or NaN rate, the rate is the default 1.0.
5. ``usd_amount`` = amount x rate, rounded to 4 decimals half to even.

The rate table is small and of fixed size, so it is broadcast after a size
check and the whole job is one map-only stage over the orders: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parse_timestamp, round_half_even
from tidemark.functions.dates import iso_parse_sql
from tidemark.operators import bounded_broadcast
from tidemark.operators.asof import asof_join

DEFAULT_RATE = 1.0

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "currency", "status"]


def positive_amount(amount: str = "total_amount") -> Column:
    """True for a positive amount; NULL and NaN are not positive."""
    c = F.col(amount)
    return (c > 0) & ~F.isnan(c)


def keep_positive(orders: DataFrame) -> DataFrame:
    """Orders whose amount is positive."""
    return orders.where(positive_amount())


def prepared_rates(rates: DataFrame) -> DataFrame:
    """Rates keyed by exact currency text and parsed date."""
    return rates.select(F.col("currency").alias("_rate_currency"),
                        parse_timestamp("date").alias("_rate_date"),
                        F.col("rate_to_usd").alias("_rate"))


def usable_rate(rate: Column) -> Column:
    """True when a matched rate can convert an amount."""
    return rate.isNotNull() & ~F.isnan(rate)


def attach_rates(orders: DataFrame, rates: DataFrame,
                 max_broadcast_rows: int | None = None) -> DataFrame:
    """Valid orders with parsed dates and every matching rate.

    Adds ``_rate`` (NULL when unmatched), ``_matched`` (a rate row matched)
    and ``_defaulted`` (the default rate applies).  Orders must already be
    filtered to positive amounts.
    """
    parsed = orders.withColumn("order_date", parse_timestamp("order_date"))
    lookup = prepared_rates(rates).withColumn("_matched", F.lit(True))
    lookup = (bounded_broadcast(lookup) if max_broadcast_rows is None
              else bounded_broadcast(lookup, max_broadcast_rows))
    cond = (F.col("currency").eqNullSafe(F.col("_rate_currency"))
            & F.col("order_date").eqNullSafe(F.col("_rate_date")))
    return (parsed.join(lookup, cond, "left")
                  .drop("_rate_currency", "_rate_date")
                  .withColumn("_matched", F.coalesce("_matched", F.lit(False)))
                  .withColumn("_defaulted", ~usable_rate(F.col("_rate"))))


def convert_currency(matched: DataFrame, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Add ``usd_amount`` and drop the rate helper columns."""
    rate = F.when(F.col("_defaulted"), F.lit(default_rate)).otherwise(F.col("_rate"))
    return (matched.withColumn("usd_amount", round_half_even(F.col("total_amount") * rate, 4))
                   .drop("_rate", "_matched", "_defaulted"))


def clean_orders(orders: DataFrame, rates: DataFrame, default_rate: float = DEFAULT_RATE,
                 max_broadcast_rows: int | None = None) -> DataFrame:
    """Build the order fact from raw orders and daily rates."""
    return convert_currency(attach_rates(keep_positive(orders), rates, max_broadcast_rows),
                            default_rate)


def default_reason(known_currency: Column) -> Column:
    """Why a converted order fell back to the default rate (first that applies)."""
    return (F.when(F.col("currency").isNull(), F.lit("null_currency"))
             .when(~known_currency, F.lit("unknown_currency"))
             .when(F.col("order_date").isNull(), F.lit("null_order_date"))
             .when(~F.col("_matched"), F.lit("no_rate_that_day"))
             .otherwise(F.lit("null_or_nan_rate")))


def audit_rate_coverage(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Fact rows given the default rate, per stored currency and reason.

    The rows come from the same rate match as the fact, so they sum to the
    ``rates_defaulted`` metric.  The set of currencies that have any rate is
    as small as the rate table and is broadcast after a size check.
    """
    known = (rates.where(F.col("currency").isNotNull()).select(F.col("currency").alias("_known")).distinct()
                  .withColumn("_is_known", F.lit(True)))
    defaulted = attach_rates(keep_positive(orders), rates).where(F.col("_defaulted"))
    flagged = defaulted.join(bounded_broadcast(known), F.col("currency") == F.col("_known"), "left")
    return (flagged.groupBy("currency", default_reason(F.col("_is_known").isNotNull()).alias("reason"))
                   .agg(F.count(F.lit(1)).alias("order_rows")))


def reject_reason() -> Column:
    """Why the fact rejects an order; NULL when it is kept."""
    amount = F.col("total_amount")
    return (F.when(amount.isNull(), F.lit("null_amount"))
             .when(F.isnan(amount), F.lit("nan_amount"))
             .when(amount <= 0, F.lit("non_positive_amount")))


def quarantine_invalid_orders(orders: DataFrame) -> DataFrame:
    """Raw orders the fact rejects, each with its reason."""
    return orders.withColumn("reject_reason", reject_reason()).where(F.col("reject_reason").isNotNull())


def clean_orders_sql(source: str = "raw_orders") -> str:
    """Reference SQL (DuckDB) for the fact over ``source`` and exchange_rates."""
    return f"""
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.currency, o.status, o.ingested_at,
       round_even(o.total_amount * (CASE WHEN r.rate IS NULL OR isnan(r.rate) THEN {DEFAULT_RATE}::DOUBLE
                                          ELSE r.rate END) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS usd_amount
FROM (SELECT * REPLACE ({iso_parse_sql('order_date')} AS order_date)
      FROM {source} WHERE total_amount > 0 AND NOT isnan(total_amount)) o
LEFT JOIN (SELECT currency AS rc, {iso_parse_sql('date')} AS rd, rate_to_usd AS rate FROM exchange_rates) r
  ON o.currency IS NOT DISTINCT FROM r.rc AND o.order_date IS NOT DISTINCT FROM r.rd
"""


CLEAN_ORDERS_SQL = clean_orders_sql()

# Reference SQL (DuckDB) for the quarantine.
QUARANTINE_INVALID_ORDERS_SQL = """
SELECT *, CASE WHEN total_amount IS NULL THEN 'null_amount' WHEN isnan(total_amount) THEN 'nan_amount'
               ELSE 'non_positive_amount' END AS reject_reason
FROM raw_orders WHERE total_amount IS NULL OR isnan(total_amount) OR total_amount <= 0
"""


def convert_to_usd_asof(orders: DataFrame, rates: DataFrame,
                        default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Valid orders converted with the latest usable rate on or before the
    order time (same currency text, NULL matching NULL); without one, or
    with no order date, the default rate and a NULL ``rate_date``.

    A rate date with several rate rows gives one output row per rate row.
    """
    valid = keep_positive(orders).withColumn("order_date", parse_timestamp("order_date"))
    usable = (rates.where(usable_rate(F.col("rate_to_usd")))
                   .select("currency", parse_timestamp("date").alias("rate_date"), "rate_to_usd")
                   .where(F.col("rate_date").isNotNull()))
    joined = asof_join(valid, usable, "currency", "order_date", "currency", "rate_date", "rate_date")
    rate = F.coalesce(F.col("_lookup_rate_to_usd"), F.lit(default_rate))
    return (joined.withColumn("rate_applied", rate)
                  .withColumn("usd_amount", round_half_even(F.col("total_amount") * rate, 4))
                  .drop("_lookup_rate_to_usd"))


# Reference SQL (DuckDB) for the as-of conversion: a correlated latest-date lookup.
CONVERT_TO_USD_ASOF_SQL = f"""
WITH o AS (SELECT * REPLACE ({iso_parse_sql('order_date')} AS order_date)
           FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)),
r AS (SELECT currency AS rc, {iso_parse_sql('date')} AS rd, rate_to_usd AS rate FROM exchange_rates
      WHERE rate_to_usd IS NOT NULL AND NOT isnan(rate_to_usd) AND {iso_parse_sql('date')} IS NOT NULL),
m AS (SELECT o.*, (SELECT MAX(rd) FROM r WHERE r.rc IS NOT DISTINCT FROM o.currency AND r.rd <= o.order_date)
                  AS rate_date FROM o)
SELECT m.order_id, m.customer_id, m.order_date, m.total_amount, m.currency, m.status, m.ingested_at,
       m.rate_date, COALESCE(r.rate, {DEFAULT_RATE}::DOUBLE) AS rate_applied,
       round_even(m.total_amount * COALESCE(r.rate, {DEFAULT_RATE}::DOUBLE) * 10000.0::DOUBLE, 0)
         / 10000.0::DOUBLE AS usd_amount
FROM m LEFT JOIN r ON r.rc IS NOT DISTINCT FROM m.currency AND r.rd = m.rate_date
"""


# Reference SQL (DuckDB) for the fallback explanation.
AUDIT_RATE_COVERAGE_SQL = f"""
WITH o AS (SELECT * REPLACE ({iso_parse_sql('order_date')} AS order_date)
           FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)),
r AS (SELECT currency AS rc, {iso_parse_sql('date')} AS rd, rate_to_usd AS rate FROM exchange_rates),
j AS (SELECT o.currency, o.order_date, r.rc IS NOT NULL OR r.rd IS NOT NULL OR r.rate IS NOT NULL AS matched,
             r.rate FROM o LEFT JOIN r
        ON o.currency IS NOT DISTINCT FROM r.rc AND o.order_date IS NOT DISTINCT FROM r.rd)
SELECT currency,
       CASE WHEN currency IS NULL THEN 'null_currency'
            WHEN currency NOT IN (SELECT currency FROM exchange_rates WHERE currency IS NOT NULL)
              THEN 'unknown_currency'
            WHEN order_date IS NULL THEN 'null_order_date'
            WHEN NOT matched THEN 'no_rate_that_day'
            ELSE 'null_or_nan_rate' END AS reason,
       COUNT(*) AS order_rows
FROM j WHERE rate IS NULL OR isnan(rate) GROUP BY 1, 2
"""


def join_exchange_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Valid orders with parsed dates left-joined to every matching rate row
    (``rate_to_usd`` NULL when nothing matches; NULL and NaN rates as stored)."""
    return (attach_rates(keep_positive(orders), rates)
            .withColumnRenamed("_rate", "rate_to_usd").drop("_matched", "_defaulted"))


def convert_to_usd(orders: DataFrame, rates: DataFrame, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """The fact rows with the rate that was applied (the default when no
    usable rate matched)."""
    matched = attach_rates(keep_positive(orders), rates)
    applied = F.when(F.col("_defaulted"), F.lit(default_rate)).otherwise(F.col("_rate"))
    return convert_currency(matched.withColumn("rate_applied", applied), default_rate)


FILTER_VALID_ORDERS_SQL = "SELECT * FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)"

JOIN_EXCHANGE_RATES_SQL = f"""
SELECT o.*, r.rate AS rate_to_usd
FROM (SELECT * REPLACE ({iso_parse_sql('order_date')} AS order_date)
      FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)) o
LEFT JOIN (SELECT currency AS rc, {iso_parse_sql('date')} AS rd, rate_to_usd AS rate FROM exchange_rates) r
  ON o.currency IS NOT DISTINCT FROM r.rc AND o.order_date IS NOT DISTINCT FROM r.rd
"""

CONVERT_TO_USD_SQL = f"""
SELECT * EXCLUDE (rate_to_usd),
       CASE WHEN rate_to_usd IS NULL OR isnan(rate_to_usd) THEN {DEFAULT_RATE}::DOUBLE ELSE rate_to_usd END
         AS rate_applied,
       round_even(total_amount * (CASE WHEN rate_to_usd IS NULL OR isnan(rate_to_usd) THEN {DEFAULT_RATE}::DOUBLE
                                       ELSE rate_to_usd END) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS usd_amount
FROM ({JOIN_EXCHANGE_RATES_SQL})
"""
