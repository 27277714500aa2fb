"""Customer dimension: one cleaned row per customer id.

Rules, in order:

1. ``signup_date`` is parsed from ISO text (see :mod:`tidemark.functions.dates`).
2. For each id the whole row with the latest signup wins; a missing or
   unreadable date loses to any date.  Ties go to the smallest ``full_name``,
   then ``email``, then ``phone`` (raw text, NULLs last), then the latest
   ``ingested_at``.  All NULL ids form one group.  The winner is kept whole,
   so an older row never fills a newer row's NULLs.
3. ``phone`` keeps only its decimal digits.
4. A NULL ``email`` becomes the placeholder; ``''`` and ``' '`` stay.

Deduplication is the only shuffle.  Cleaning the output again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import digits_only, month_label, parse_timestamp
from tidemark.functions.dates import iso_parse_sql
from tidemark.operators import keep_first

EMAIL_PLACEHOLDER = "unknown@domain.com"

_ORDERABLE = (T.StringType, T.NumericType, T.DateType, T.TimestampType,
              T.TimestampNTZType, T.BooleanType, T.BinaryType)


def parse_signup(df: DataFrame) -> DataFrame:
    """Parse ``signup_date`` unless it already is a timestamp."""
    if isinstance(df.schema["signup_date"].dataType, T.StringType):
        return df.withColumn("signup_date", parse_timestamp("signup_date"))
    return df.withColumn("signup_date", F.col("signup_date").cast("timestamp_ntz"))


def winner_order(df: DataFrame) -> list[Column]:
    """Order that puts the winning record of an id first."""
    order = [F.col("signup_date").desc_nulls_last(),
             F.col("full_name").asc_nulls_last(),
             F.col("email").asc_nulls_last(),
             F.col("phone").asc_nulls_last()]
    if "ingested_at" in df.columns:
        order.append(F.col("ingested_at").desc_nulls_last())
    # Extra columns only break ties between rows that agree on all of the above.
    rest = {"customer_id", "full_name", "email", "phone", "signup_date", "ingested_at"}
    for field in df.schema.fields:
        if field.name not in rest and isinstance(field.dataType, _ORDERABLE):
            order.append(F.col(field.name).asc_nulls_last())
    return order


def standardise(df: DataFrame, placeholder: str = EMAIL_PLACEHOLDER) -> DataFrame:
    """Digits-only phone and filled email, other columns unchanged."""
    return (df.withColumn("phone", digits_only("phone"))
              .withColumn("email", F.coalesce(F.col("email"), F.lit(placeholder))))


def clean_customers(raw: DataFrame, placeholder: str = EMAIL_PLACEHOLDER) -> DataFrame:
    """Build the customer dimension from raw customer records."""
    parsed = parse_signup(raw)
    latest = keep_first(parsed, ["customer_id"], winner_order(parsed))
    return standardise(latest, placeholder)


def clean_customers_sql(source: str = "raw_customers") -> str:
    """Reference SQL (DuckDB) for the dimension over ``source``."""
    return f"""
SELECT customer_id, full_name, COALESCE(email, '{EMAIL_PLACEHOLDER}') AS email,
       regexp_replace(phone, '\\P{{Nd}}', '', 'g') AS phone, signup_date, ingested_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id
           ORDER BY signup_date DESC NULLS LAST, full_name ASC NULLS LAST, email ASC NULLS LAST,
                    phone ASC NULLS LAST, ingested_at DESC NULLS LAST) AS rn
  FROM (SELECT * REPLACE ({iso_parse_sql('signup_date')} AS signup_date) FROM {source}) p
) ranked
WHERE rn = 1
"""


CLEAN_CUSTOMERS_SQL = clean_customers_sql()


def dedup_latest_customer(raw: DataFrame) -> DataFrame:
    """The winning raw record of every customer id, with its parsed signup
    and nothing else changed (no phone or email cleaning)."""
    parsed = parse_signup(raw)
    return keep_first(parsed, ["customer_id"], winner_order(parsed))


def standardise_phone(raw: DataFrame) -> DataFrame:
    """Every raw customer row with its phone and the phone's decimal digits."""
    return raw.select("customer_id", "phone", digits_only("phone").alias("phone_digits"))


def fill_missing_email(raw: DataFrame, placeholder: str = EMAIL_PLACEHOLDER) -> DataFrame:
    """Every raw customer row's email with NULL replaced by the placeholder."""
    return raw.select("customer_id", "email",
                      F.coalesce(F.col("email"), F.lit(placeholder)).alias("email_filled"))


def signup_cohort(dim: DataFrame) -> DataFrame:
    """Signup cohort (``YYYY-MM``) of every dimension customer."""
    return dim.select("customer_id", "signup_date", month_label("signup_date").alias("customer_cohort"))


DEDUP_LATEST_CUSTOMER_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id
           ORDER BY signup_date DESC NULLS LAST, full_name ASC NULLS LAST, email ASC NULLS LAST,
                    phone ASC NULLS LAST, ingested_at DESC NULLS LAST) AS rn
  FROM (SELECT * REPLACE ({iso_parse_sql('signup_date')} AS signup_date) FROM raw_customers) p)
WHERE rn = 1
"""

STANDARDISE_PHONE_SQL = """
SELECT customer_id, phone, regexp_replace(phone, '\\P{Nd}', '', 'g') AS phone_digits FROM raw_customers
"""

FILL_MISSING_EMAIL_SQL = f"""
SELECT customer_id, email, COALESCE(email, '{EMAIL_PLACEHOLDER}') AS email_filled FROM raw_customers
"""

SIGNUP_COHORT_SQL = f"""
SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS customer_cohort
FROM ({CLEAN_CUSTOMERS_SQL})
"""
