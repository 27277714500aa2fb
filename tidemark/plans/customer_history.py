"""Customer dimension over time: snapshots, upserts and change history.

The stored dimension holds the cleaned rows plus two hidden columns with the
winning record's raw email and phone, because the winner rule compares raw
text: a cleaned phone or a filled email would sort differently.  A merge turns
the stored rows back into their raw records, keeps the winner of old and new
records per id and cleans it again.  "Keep the winner" is associative and
idempotent, so the table after any sequence of batches - replayed or not, in
any order - equals the dimension over all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import iso_parse_sql
from tidemark.operators import keep_first, skew_safe_join
from tidemark.plans.customers import EMAIL_PLACEHOLDER, clean_customers, parse_signup, standardise, winner_order
from tidemark.sources.sinks import merge_into, read_bucketed, replace_table

_RAW_CONTACTS = ["_raw_email", "_raw_phone"]


def customer_snapshot_as_of(raw: DataFrame, as_of) -> DataFrame:
    """The dimension as it stood at ``as_of``: records ingested by then only."""
    moment = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return clean_customers(raw.where(F.col("ingested_at") <= moment))


def _dimension_rows(records: DataFrame, placeholder: str) -> DataFrame:
    """Winning records per id, cleaned, with their raw email and phone kept."""
    winners = keep_first(records, ["customer_id"], winner_order(records))
    kept = winners.withColumn("_raw_email", F.col("email")).withColumn("_raw_phone", F.col("phone"))
    return standardise(kept, placeholder)


def merge_customer_records(current: DataFrame | None, batch: DataFrame,
                           placeholder: str = EMAIL_PLACEHOLDER) -> DataFrame:
    """Stored dimension rows (or none) merged with raw records: the winners
    over both, cleaned, with their raw email and phone kept."""
    records = parse_signup(batch)
    if current is not None:
        stored = (current.withColumn("email", F.col("_raw_email")).withColumn("phone", F.col("_raw_phone"))
                         .drop(*_RAW_CONTACTS))
        records = stored.unionByName(records)
    return _dimension_rows(records, placeholder)


def upsert_customers(spark: SparkSession, dimension_path: str, batch: DataFrame,
                     staging_dir: str, buckets: int = 64, placeholder: str = EMAIL_PLACEHOLDER) -> None:
    """Merge a batch of raw customer records into the stored dimension in place."""
    merge_into(spark, dimension_path, batch, ["customer_id"],
               lambda current, updates: merge_customer_records(current, updates, placeholder),
               staging_dir, buckets)


def read_dimension(spark: SparkSession, dimension_path: str) -> DataFrame:
    """The stored dimension as readers see it."""
    return read_bucketed(spark, dimension_path).drop(*_RAW_CONTACTS)


HISTORY_FIELDS = ["full_name", "email", "phone", "signup_date"]
_TIE_BREAKERS = ["_raw_email", "_raw_phone", "_raw_signup"]


def _history_rows(raw: DataFrame, placeholder: str) -> DataFrame:
    """Cleaned records with the raw values that break arrival ties."""
    rows = (raw.where(F.col("customer_id").isNotNull())
               .withColumn("_raw_email", F.col("email")).withColumn("_raw_phone", F.col("phone"))
               .withColumn("_raw_signup", F.col("signup_date").cast("string")))
    return standardise(parse_signup(rows), placeholder).select(
        "customer_id", *HISTORY_FIELDS, "ingested_at", *_TIE_BREAKERS)


def _versions(rows: DataFrame) -> DataFrame:
    """The records of every id in arrival order, marked where a version opens.

    A record whose cleaned details equal those of the record before it opens
    none.  It is kept as a hidden row, because a late record may still fall
    between the two.  Identical records are kept once.  An id has few records,
    so one window per id needs a single shuffle.
    """
    order = ["ingested_at", "full_name", *_TIE_BREAKERS]
    per_id = Window.partitionBy("customer_id")
    arrival = per_id.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    after = (per_id.orderBy(*[F.col(c).desc_nulls_first() for c in order])
                   .rowsBetween(Window.unboundedPreceding, -1))
    record, details = F.struct(*order), F.struct(*HISTORY_FIELDS)
    compared = (rows.withColumn("_repeated", F.lag(record).over(arrival).eqNullSafe(record))
                    .withColumn("_opens", ~F.lag(details).over(arrival).eqNullSafe(details))
                    .where(~F.col("_repeated")))
    next_opening = F.last(F.when(F.col("_opens"), F.col("ingested_at")), ignorenulls=True).over(after)
    return (compared.withColumn("valid_to", next_opening)
                    .select("customer_id", *HISTORY_FIELDS, F.col("ingested_at").alias("valid_from"), "valid_to",
                            F.col("valid_to").isNull().alias("is_current"), "_opens", *_TIE_BREAKERS))


def public_history(history: DataFrame) -> DataFrame:
    """The versions of a history, without hidden rows and columns."""
    return history.where("_opens").drop("_opens", *_TIE_BREAKERS)


def customer_scd2_history(raw: DataFrame, placeholder: str = EMAIL_PLACEHOLDER) -> DataFrame:
    """Validity intervals of each customer's distinct cleaned versions.

    Records of an id are taken in arrival order (ties by the smallest raw
    name, email and phone); a record opens a version when its cleaned name,
    email, phone or signup differ from the record before it.  NULL ids are
    left out.
    """
    return public_history(_versions(_history_rows(raw, placeholder)))


def apply_history_batch(spark: SparkSession, history_path: str, batch: DataFrame, staging_dir: str,
                        placeholder: str = EMAIL_PLACEHOLDER, buckets: int = 64) -> None:
    """Merge a batch of raw customer records into the stored history.

    Only the ids of the batch's key buckets are recomputed, from their stored
    records plus the new ones.  A changed record closes the open version and
    opens a new one; a late record lands in its place in arrival order.
    Merging the same batch again changes nothing.
    """
    def combine(current, updates):
        rows = _history_rows(updates, placeholder)
        if current is not None:
            rows = current.select("customer_id", *HISTORY_FIELDS, F.col("valid_from").alias("ingested_at"),
                                  *_TIE_BREAKERS).unionByName(rows)
        return _versions(rows)

    merge_into(spark, history_path, batch.where(F.col("customer_id").isNotNull()), ["customer_id"],
               combine, staging_dir, buckets)


def orders_with_customer_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Fact rows with the customer details on record when the order arrived.

    ``customer_match`` is ``known`` with a version, ``not_yet_known`` when the
    customer's first version begins later, and ``unknown`` without a history.
    The few versions of a customer travel as one array, so every order meets
    one row, and customers with very many orders are split over tasks.
    """
    details = ["full_name", "email", "phone", "signup_date", "valid_from"]
    lasting = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    versions = lasting.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", *details[:-1]))).alias("_versions"))
    orders = fact.select("order_id", "customer_id", "order_date", "usd_amount", "ingested_at")
    begun = F.filter("_versions", lambda version: version["valid_from"] <= F.col("ingested_at"))
    joined = (skew_safe_join(orders, versions, ["customer_id"], "left")
              .withColumn("_version", F.get(begun, F.size(begun) - 1)))
    match = (F.when(F.col("_version").isNotNull(), "known")
              .when(F.col("_versions").isNotNull(), "not_yet_known").otherwise("unknown"))
    return joined.select(*orders.columns, *[F.col("_version")[c].alias(c) for c in details],
                         match.alias("customer_match"))


def anonymise_inactive(spark: SparkSession, dimension_path: str, history_path: str, staging_dir: str,
                       activity: DataFrame, inactive_before: Column) -> DataFrame:
    """Remove the personal details of inactive customers from stored tables.

    ``activity`` holds ``customer_id, last_activity``, one row per id (NULL is
    one id).  Where that lies before ``inactive_before``, name, email and phone
    become NULL in the dimension and in the history; both tables are rewritten,
    so no earlier file keeps the details.  The rewritten rows pass through
    ``staging_dir``, which never holds removed details.  Running it again
    changes nothing.  Returns the dimension with ``last_activity`` and
    ``anonymised``.
    """
    state = activity.select(F.col("customer_id").alias("_id"), "last_activity",
                            F.coalesce(F.col("last_activity") < inactive_before, F.lit(False)).alias("anonymised"))

    def with_state(table: DataFrame) -> DataFrame:
        return table.join(state, F.col("customer_id").eqNullSafe(F.col("_id")), "left").drop("_id")

    for name, path in (("dimension", dimension_path), ("history", history_path)):
        stored = spark.read.parquet(path)
        kept = {c: F.when(~F.col("anonymised"), F.col(c)) for c in ("full_name", "email", "phone")}
        replace_table(with_state(stored).withColumns(kept).select(*stored.columns), f"{staging_dir}/{name}")
        replace_table(spark.read.parquet(f"{staging_dir}/{name}"), path)
    return with_state(spark.read.parquet(dimension_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored history as readers see it."""
    return public_history(read_bucketed(spark, history_path))


SCD2_HISTORY_SQL = f"""
WITH c AS (SELECT customer_id, full_name, COALESCE(email, '{EMAIL_PLACEHOLDER}') AS email,
                  regexp_replace(phone, '\\P{{Nd}}', '', 'g') AS phone,
                  {iso_parse_sql('signup_date')} AS signup_date, ingested_at, email AS raw_email, phone AS raw_phone
           FROM raw_customers WHERE customer_id IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn, lag(full_name) OVER w AS pn, lag(email) OVER w AS pe,
             lag(phone) OVER w AS pp, lag(signup_date) OVER w AS ps
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at, full_name NULLS LAST,
                                                     raw_email NULLS LAST, raw_phone NULLS LAST)),
v AS (SELECT customer_id, full_name, email, phone, signup_date, ingested_at AS valid_from FROM o
      WHERE rn = 1 OR full_name IS DISTINCT FROM pn OR email IS DISTINCT FROM pe
         OR phone IS DISTINCT FROM pp OR signup_date IS DISTINCT FROM ps)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""
