"""Batch maintenance of the stored fact: month replacement, resumable
append by ingestion day, and atomic publication of the star schema."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import blank, month_label, parse_timestamp, utc_day
from tidemark.operators import skew_safe_join
from tidemark.plans.orders import clean_orders, positive_amount
from tidemark.sources.sinks import overwrite_partitions, replace_table

MONTH = "order_month"


def with_month(fact: DataFrame) -> DataFrame:
    """The fact with its ``order_month`` partition column."""
    return fact.withColumn(MONTH, month_label("order_date"))


def write_fact_by_month(fact: DataFrame, path: str) -> None:
    """Replace the stored fact, partitioned by order month."""
    replace_table(with_month(fact), path, [MONTH])


def read_fact_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned fact; ``order_month`` stays text (Spark would
    otherwise infer ``2023-03`` partition values as dates)."""
    stored = spark.read.parquet(path)
    return spark.read.schema(stored.schema[:-1].add(MONTH, "string")).parquet(path)


def replace_fact_months(fact: DataFrame, path: str, months: Column) -> None:
    """Overwrite only the month partitions selected by ``months`` (a boolean
    expression over ``order_month``) with the rows of ``fact``."""
    overwrite_partitions(with_month(fact).where(months), path, [MONTH])


def rebuild_fact_months(orders: DataFrame, rates: DataFrame, path: str,
                        months: list[str | None]) -> None:
    """Recompute the fact for the ``YYYY-MM`` months listed and overwrite
    exactly those partitions of the stored fact; ``None`` names the orders
    without a month, and a month that has no orders any more is emptied.

    Only ISO text parses, and its first seven characters are its month, so
    the raw orders are narrowed by a prefix filter that Parquet evaluates in
    the scan; the exact month test on the parsed date follows.
    """
    if not months:
        return
    named = [month for month in months if month is not None]
    wanted = F.col(MONTH).isin(*named)
    prefix = reduce(or_, [F.col("order_date").startswith(month) for month in named], F.lit(False))
    if None in months:
        wanted = F.coalesce(wanted, F.lit(True))
        prefix = prefix | parse_timestamp("order_date").isNull()
    fact = with_month(clean_orders(orders.where(prefix), rates)).where(wanted).persist()
    found = {row[0] for row in fact.select(MONTH).distinct().collect()}   # at most the months asked for
    overwrite_partitions(fact, path, [MONTH])
    for month in set(months) - found:
        # Nothing is left of this month: a file without rows takes the place of the old ones.
        folder = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        fact.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{MONTH}={folder}")
    fact.unpersist()


# ----------------------------------------------------- resumable append

DAY_COLUMN = "_ingest_batch"


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def ingested_between(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders that arrived from the UTC day ``first`` to the day ``last``."""
    arrived = F.col("ingested_at")
    return orders.where((arrived >= F.lit(_midnight(first))) & (arrived < F.lit(_midnight(last + dt.timedelta(days=1)))))


def _last_batch(spark: SparkSession, progress_path: str) -> Row | None:
    try:
        return spark.read.parquet(progress_path).orderBy(F.desc("batch")).first()
    except AnalysisException:
        return None


def append_orders_by_ingestion_day(spark: SparkSession, orders: DataFrame, rates: DataFrame,
                                   fact_path: str, progress_path: str, days_per_batch: int = 90,
                                   stop_after: int | None = None) -> int:
    """Append the fact batch by batch of consecutive ingestion days.

    Each batch reads the orders ingested in its days (a range filter on
    ``ingested_at`` that prunes Parquet row groups, since the feed arrives in
    ingestion order), applies the clean-order rules and writes its rows to its
    own partition of ``fact_path``; then the batch's last day is recorded in
    ``progress_path`` with the number of orders it had.  A rerun resumes after
    that day; if orders have come in on it since, the batch is loaded again.  A
    batch that is loaded again, or was written but not recorded, is rewritten in
    place (partition overwrite), never appended twice.  A feed without orders
    leaves an empty fact.  ``stop_after`` ends the run after that many batches.
    Returns the number of batches run.
    """
    bounds = orders.agg(F.min(utc_day("ingested_at")), F.max(utc_day("ingested_at"))).first()
    start, last = bounds[0], bounds[1]
    done, number = _last_batch(spark, progress_path), 0
    if done is None:
        (clean_orders(orders, rates).limit(0).write.mode("overwrite")
            .parquet(f"{fact_path.rstrip('/')}/{DAY_COLUMN}=none"))
    else:
        number = done["batch"] + 1
        complete = ingested_between(orders, done["last_day"], done["last_day"]).count() == done["last_day_orders"]
        start = done["last_day"] + dt.timedelta(days=1) if complete else done["first_day"]
    if last is None:
        return 0
    runs = 0
    while start <= last and (stop_after is None or runs < stop_after):
        end = min(start + dt.timedelta(days=days_per_batch - 1), last)
        last_day_orders = ingested_between(orders, end, end).count()
        rows = clean_orders(ingested_between(orders, start, end), rates).withColumn(DAY_COLUMN, F.lit(start.isoformat()))
        overwrite_partitions(rows, fact_path, [DAY_COLUMN])
        (spark.createDataFrame([(number + runs, start, end, last_day_orders)],
                               "batch long, first_day date, last_day date, last_day_orders long")
              .write.mode("append").parquet(progress_path))
        start = end + dt.timedelta(days=1)
        runs += 1
    return runs


def read_appended_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The appended fact without its batch column."""
    return spark.read.parquet(fact_path).drop(DAY_COLUMN)


# ------------------------------------------------- atomic publication

def publish_star_schema(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                        version: str) -> None:
    """Write every table under ``root/v=<version>/`` and then commit the
    version by appending one marker row.  Readers use the latest committed
    version only, so a run that fails before its commit leaves readers on the
    previous, complete pair of tables."""
    write_version(root, tables, version)
    commit_version(spark, root, version)


def write_version(root: str, tables: dict[str, DataFrame], version: str) -> None:
    """Write tables that readers don't see before :func:`commit_version`."""
    for name, df in tables.items():
        replace_table(df, f"{root.rstrip('/')}/v={version}/{name}")


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a written version the one that readers see."""
    (spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                           "version string, committed_at timestamp_ntz")
          .write.mode("append").parquet(f"{root.rstrip('/')}/_commits"))


def committed_version(spark: SparkSession, root: str) -> str | None:
    """The latest committed version under ``root``, if any."""
    try:
        row = (spark.read.parquet(f"{root.rstrip('/')}/_commits")
                    .orderBy(F.col("committed_at").desc(), F.col("version").desc()).first())
    except AnalysisException:
        return None
    return row["version"] if row else None


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Table ``name`` of ``version``, by default the latest committed one.

    To read several tables that belong together, look up
    :func:`committed_version` once and pass it for each.
    """
    version = version or committed_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}/{name}")


# ------------------------------------------------------- quality gate

def star_schema_faults(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """``check_name, checked_rows, failing_rows`` of a dimension and a fact."""
    ids = dim.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"), F.max("signup_date").alias("_signup"))
    repeated = ids.agg(F.lit("repeated_customer_id").alias("check_name"),
                       F.coalesce(F.sum("_rows"), F.lit(0)).alias("checked_rows"),
                       F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("failing_rows"))
    known = ids.where(F.col("customer_id").isNotNull()).select("customer_id", "_signup", F.lit(True).alias("_known"))
    orders = skew_safe_join(fact.select("customer_id", "total_amount", "order_date", "currency"), known,
                            ["customer_id"], "left")
    faults = {"non_positive_amount": ~F.coalesce(positive_amount(), F.lit(False)),
              "orphan_order": F.col("_known").isNull(),
              "before_signup": F.col("order_date") < F.col("_signup"),
              "no_order_date": F.col("order_date").isNull(),
              "no_currency": blank("currency")}
    counts = orders.agg(F.count(F.lit(1)).alias("checked_rows"),
                        *[F.count_if(fault).alias(name) for name, fault in faults.items()])
    return repeated.unionByName(counts.unpivot("checked_rows", list(faults), "check_name", "failing_rows"))


def publish_behind_gate(spark: SparkSession, root: str, dim: DataFrame, fact: DataFrame, version: str,
                        limit_percent: int = 5) -> DataFrame:
    """Write a new version, check it, and let readers see it only if every check
    fails for at most ``limit_percent`` of its rows.  Returns one row per check."""
    tables = {"dim_customers": dim, "fct_orders": fact}
    write_version(root, tables, version)
    stored = [read_published(spark, root, name, version) for name in tables]
    passed = F.col("failing_rows") * 100 <= F.col("checked_rows") * limit_percent
    results = star_schema_faults(*stored).withColumn("passed", passed).collect()   # one row per check
    published = all(row["passed"] for row in results)
    if published:
        commit_version(spark, root, version)
    return spark.createDataFrame(
        [(*row, published) for row in results],
        "check_name string, checked_rows long, failing_rows long, passed boolean, published boolean")
