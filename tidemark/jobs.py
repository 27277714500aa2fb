"""Job entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the raw feeds as Parquet
(``raw_customers.parquet``, ``raw_orders.parquet``, ``exchange_rates.parquet``).
Each function reads and validates the feeds it needs, builds the job's plan
and returns it as a lazy DataFrame.  Jobs that write put their tables in a
fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import audit, customer_history as history, customers as cust, etl
from tidemark.plans import estimates, forecast, identity, maintenance, order_reports, order_versions as versions
from tidemark.plans import baskets, corrections, lifetime_changes, orders as ords, reports, revenue, visits
from tidemark.functions import utc_day
from tidemark.session import new_output_dir
from tidemark.sources import read_customers, read_orders, read_rates, replace_table, table_path
from tidemark.sources.sinks import read_back, read_bucketed
from tidemark.streaming import jobs as stream, pending


def _dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.clean_customers(read_customers(spark, source_dir))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.clean_orders(read_orders(spark, source_dir), read_rates(spark, source_dir))


# ------------------------------------------------------------------ scans

def scan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer record with the declared schema."""
    return read_customers(spark, source_dir)


def scan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order record with the declared schema."""
    return read_orders(spark, source_dir)


def scan_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily exchange rate with the declared schema."""
    return read_rates(spark, source_dir)


# --------------------------------------------------------------- cleaning

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension."""
    return _dim(spark, source_dir)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The USD order fact."""
    return _fact(spark, source_dir)


def quarantine_invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders the fact rejects, with the reason, written to their own table."""
    rejected = ords.quarantine_invalid_orders(read_orders(spark, source_dir))
    path = new_output_dir(spark, "quarantine_invalid_orders")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -------------------------------------------------------------------- ETL

def load_star_schema(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the dimension and the fact to ``target_dir`` (by default a fresh
    folder), replacing what it holds; rows now in each table."""
    return etl.load_star_schema(spark, _dim(spark, source_dir), _fact(spark, source_dir),
                                target_dir or new_output_dir(spark, "star_schema"))


def etl_end_to_end(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run the whole ETL into ``target_dir`` (by default a fresh folder) and
    return its metrics."""
    return etl.run_etl(spark, read_customers(spark, source_dir), read_orders(spark, source_dir),
                       read_rates(spark, source_dir), target_dir or new_output_dir(spark, "star_schema"))


def etl_run_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten ETL counters, computed without writing."""
    return etl.etl_run_metrics(read_customers(spark, source_dir), read_orders(spark, source_dir),
                               read_rates(spark, source_dir))


# ------------------------------------------------------------------ audit

def _raw(spark, source_dir):
    return read_customers(spark, source_dir), read_orders(spark, source_dir)


def audit_duplicate_keys(spark, source_dir):
    """Customer ids seen more than once."""
    return audit.audit_duplicate_keys(read_customers(spark, source_dir))


def audit_duplicate_rows(spark, source_dir):
    """Rows of repeated customer ids."""
    return audit.audit_duplicate_rows(read_customers(spark, source_dir))


def audit_missing_email(spark, source_dir):
    """Customers with a missing email."""
    return audit.audit_missing_email(read_customers(spark, source_dir))


def audit_missing_phone(spark, source_dir):
    """Customers with a missing phone."""
    return audit.audit_missing_phone(read_customers(spark, source_dir))


def audit_customer_summary(spark, source_dir):
    """Completeness profile of the customer feed."""
    return audit.audit_customer_summary(read_customers(spark, source_dir))


def audit_invalid_amounts(spark, source_dir):
    """Orders with a zero or negative amount."""
    return audit.audit_invalid_amounts(read_orders(spark, source_dir))


def audit_orphan_orders(spark, source_dir):
    """Orders whose customer is unknown."""
    c, o = _raw(spark, source_dir)
    return audit.audit_orphan_orders(o, c)


def audit_orders_before_signup(spark, source_dir):
    """Orders dated before their customer's signup."""
    c, o = _raw(spark, source_dir)
    return audit.audit_orders_before_signup(o, c)


def audit_missing_order_date(spark, source_dir):
    """Orders with a missing order date."""
    return audit.audit_missing_order_date(read_orders(spark, source_dir))


def audit_missing_currency(spark, source_dir):
    """Orders with a missing currency."""
    return audit.audit_missing_currency(read_orders(spark, source_dir))


def audit_order_summary(spark, source_dir):
    """Validity profile of the order feed."""
    return audit.audit_order_summary(read_orders(spark, source_dir))


def audit_status_distribution(spark, source_dir):
    """Orders and share per status."""
    return audit.audit_status_distribution(read_orders(spark, source_dir))


def data_quality_audit(spark, source_dir, target_dir: str | None = None):
    """Run the twelve checks, write each result set under its own name in
    ``target_dir`` (by default a fresh folder), and return the row count of each."""
    root = target_dir or new_output_dir(spark, "data_quality_audit")
    return audit.audit_result_counts(_store_findings(spark, data_quality_checks(spark, source_dir), root))


def _store_findings(spark: SparkSession, checks: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each result set under its name in ``root`` and read it back."""
    # The twelve writes are independent Spark jobs; submitting them together
    # lets small checks fill the cluster while large ones run.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: replace_table(item[1], f"{root}/{item[0]}"), checks.items()))
    return {name: spark.read.parquet(f"{root}/{name}") for name in checks}


def data_quality_checks(spark, source_dir) -> dict[str, DataFrame]:
    """The twelve checks' result sets by name."""
    c, o = _raw(spark, source_dir)
    return audit.audit_all(c, o)


def audit_duplicate_conflicts(spark, source_dir):
    """Which fields disagree between rows of a repeated id."""
    return audit.audit_duplicate_conflicts(read_customers(spark, source_dir))


def audit_email_format(spark, source_dir):
    """Present emails not shaped like an address."""
    return audit.audit_email_format(read_customers(spark, source_dir))


def audit_phone_validity(spark, source_dir):
    """Phones with an implausible number of digits."""
    return audit.audit_phone_validity(read_customers(spark, source_dir))


def audit_shared_contacts(spark, source_dir):
    """Emails used by more than one customer id."""
    return audit.audit_shared_contacts(read_customers(spark, source_dir))


def audit_nonstandard_codes(spark, source_dir):
    """Currency and status texts not in standard form."""
    return audit.audit_nonstandard_codes(read_orders(spark, source_dir))


def audit_rate_duplicates(spark, source_dir):
    """Currency and day pairs with several rates."""
    return audit.audit_rate_duplicates(read_rates(spark, source_dir))


def audit_rate_quality(spark, source_dir):
    """Rate rows that cannot convert an amount."""
    return audit.audit_rate_quality(read_rates(spark, source_dir))


def audit_rate_coverage(spark, source_dir):
    """Why valid orders fell back to the default rate."""
    return ords.audit_rate_coverage(read_orders(spark, source_dir), read_rates(spark, source_dir))


def audit_unparseable_dates(spark, source_dir):
    """Present date texts that do not parse, in all three feeds."""
    return audit.audit_unparseable_dates(read_customers(spark, source_dir),
                                         read_orders(spark, source_dir),
                                         read_rates(spark, source_dir))


# ---------------------------------------------------------------- reports

def clv_report(spark, source_dir):
    """Customer lifetime value report."""
    return reports.clv_report(_dim(spark, source_dir), _fact(spark, source_dir))


def stored_clv_report(spark, target_dir):
    """Customer lifetime value report over the tables that a load stored in ``target_dir``."""
    return reports.clv_report(*[read_back(spark, f"{target_dir}/{name}") for name in ("dim_customers", "fct_orders")])


def clv_top_customers(spark, source_dir):
    """The hundred most valuable customers."""
    return reports.clv_top_customers(_dim(spark, source_dir), _fact(spark, source_dir))


def clv_by_cohort(spark, source_dir):
    """Lifetime value per signup cohort."""
    return reports.clv_by_cohort(_dim(spark, source_dir), _fact(spark, source_dir))


def order_count_histogram(spark, source_dir):
    """Customers per number of valid orders."""
    return reports.order_count_histogram(_dim(spark, source_dir), _fact(spark, source_dir))


def repeat_purchase_rate_by_cohort(spark, source_dir):
    """Repeat buyers per cohort."""
    return reports.repeat_purchase_rate_by_cohort(_dim(spark, source_dir), _fact(spark, source_dir))


def customers_without_orders(spark, source_dir):
    """Dimension customers with no valid order."""
    return reports.customers_without_orders(_dim(spark, source_dir), _fact(spark, source_dir))


def reconcile_report_to_fact(spark, source_dir):
    """Balance of the CLV report against the fact."""
    return reports.reconcile_report_to_fact(_dim(spark, source_dir), _fact(spark, source_dir))


def email_domain_distribution(spark, source_dir):
    """Customers per email domain."""
    return reports.email_domain_distribution(_dim(spark, source_dir))


def days_to_first_order(spark, source_dir):
    """Days from signup to first order."""
    return reports.days_to_first_order(_dim(spark, source_dir), _fact(spark, source_dir))


def cohort_revenue_matrix(spark, source_dir):
    """Revenue per signup cohort and order month."""
    return reports.cohort_revenue_matrix(_dim(spark, source_dir), _fact(spark, source_dir))


def daily_revenue_usd(spark, source_dir):
    """USD revenue per order day."""
    return revenue.daily_revenue_usd(_fact(spark, source_dir))


def monthly_revenue_by_currency(spark, source_dir):
    """Monthly volume per currency."""
    return revenue.monthly_revenue_by_currency(_fact(spark, source_dir))


def monthly_active_customers(spark, source_dir):
    """Distinct ordering customers per month."""
    return revenue.monthly_active_customers(_fact(spark, source_dir))


def first_last_order_per_customer(spark, source_dir):
    """First and latest dated order per customer."""
    return revenue.first_last_order_per_customer(_fact(spark, source_dir))


def rolling_30d_revenue(spark, source_dir):
    """Trailing thirty-day USD revenue per day."""
    return revenue.rolling_30d_revenue(_fact(spark, source_dir))


def status_by_month(spark, source_dir):
    """Raw orders per month and status."""
    return order_reports.status_by_month(read_orders(spark, source_dir))


def customer_order_share(spark, source_dir):
    """Customers holding the largest shares of raw orders."""
    return order_reports.customer_order_share(read_orders(spark, source_dir))


def order_status_transitions(spark, source_dir):
    """Status changes between deliveries of one order, per month."""
    return order_reports.order_status_transitions(read_orders(spark, source_dir))


def rate_gap_days(spark, source_dir):
    """Weekdays on which a currency has no usable rate."""
    return order_reports.rate_gap_days(read_rates(spark, source_dir))


def late_orders_report(spark, source_dir):
    """Orders ingested more than three days after they were placed."""
    return order_reports.late_orders_report(read_orders(spark, source_dir))


# ------------------------------------------------- as-of, estimates, scores

def convert_to_usd_asof(spark, source_dir):
    """Valid orders converted with the latest rate on or before the order."""
    return ords.convert_to_usd_asof(read_orders(spark, source_dir), read_rates(spark, source_dir))


def approx_distinct_customers_by_month(spark, source_dir):
    """Estimated distinct ordering customers per month."""
    return estimates.approx_distinct_customers_by_month(read_orders(spark, source_dir))


def approx_order_amount_quantiles(spark, source_dir):
    """Estimated USD order value quantiles per currency."""
    return estimates.approx_order_amount_quantiles(_fact(spark, source_dir))


def approx_heavy_customers(spark, source_dir):
    """Customers with at least one percent of raw order rows."""
    return estimates.approx_heavy_customers(read_orders(spark, source_dir))


def rfm_segments(spark, source_dir):
    """Recency, frequency and monetary quintiles per customer."""
    return reports.rfm_segments(_dim(spark, source_dir), _fact(spark, source_dir))


# ------------------------------------------- history, upserts, maintenance

def _midpoint(df: DataFrame):
    """The instant halfway through the feed's ingestion span (a scalar subquery)."""
    micros = F.unix_micros("ingested_at")
    return df.select(F.timestamp_micros(((F.min(micros) + F.max(micros)) / 2).cast("long"))).scalar()


def customer_snapshot_as_of(spark, source_dir):
    """The dimension as it stood halfway through the customer feed."""
    raw = read_customers(spark, source_dir)
    return history.customer_snapshot_as_of(raw, _midpoint(raw))


def upsert_customer_dimension(spark, source_dir):
    """Dimension built from the first half of the feed, then the second half
    merged into it in place."""
    raw = read_customers(spark, source_dir)
    cut = _midpoint(raw)
    root = new_output_dir(spark, "upsert_customer_dimension")
    table = f"{root}/dim_customers"
    history.upsert_customers(spark, table, raw.where(F.col("ingested_at") < cut), f"{root}/staging/0")
    history.upsert_customers(spark, table, raw.where(F.col("ingested_at") >= cut), f"{root}/staging/1")
    return history.read_dimension(spark, table)


def customer_scd2_history(spark, source_dir):
    """Change history of every customer: written from the first half of the
    feed, then the second half merged in, closing versions that changed."""
    raw = read_customers(spark, source_dir)
    cut = _midpoint(raw)
    root = new_output_dir(spark, "customer_scd2_history")
    table = f"{root}/history"
    history.apply_history_batch(spark, table, raw.where(F.col("ingested_at") < cut), f"{root}/staging/0")
    history.apply_history_batch(spark, table, raw.where(F.col("ingested_at") >= cut), f"{root}/staging/1")
    return history.read_history(spark, table)


def upsert_order_fact_latest(spark, source_dir):
    """Fact of latest order versions: first half of the feed, then the second
    half merged in place."""
    raw, rates = read_orders(spark, source_dir), read_rates(spark, source_dir)
    cut = _midpoint(raw)
    root = new_output_dir(spark, "upsert_order_fact_latest")
    table = f"{root}/fct_orders"
    versions.upsert_order_versions(spark, table, raw.where(F.col("ingested_at") < cut), rates,
                                   f"{root}/staging/0")
    versions.upsert_order_versions(spark, table, raw.where(F.col("ingested_at") >= cut), rates,
                                   f"{root}/staging/1")
    return versions.read_fact(spark, table)


def replace_fact_months(spark, source_dir):
    """Fact stored from the first half of the feed; the month of the midpoint
    and the month before it rebuilt from the whole feed."""
    raw, rates = read_orders(spark, source_dir), read_rates(spark, source_dir)
    cut = _midpoint(raw)
    path = new_output_dir(spark, "replace_fact_months")
    maintenance.write_fact_by_month(ords.clean_orders(raw.where(F.col("ingested_at") < cut), rates), path)
    cut_day = utc_day(cut)
    chosen = spark.range(1).select(F.date_format(cut_day, "yyyy-MM"),
                                   F.date_format(F.add_months(cut_day, -1), "yyyy-MM")).first()
    maintenance.rebuild_fact_months(raw, rates, path, list(chosen))
    return maintenance.read_fact_by_month(spark, path)


def orders_with_customer_version(spark, source_dir):
    """Fact rows with the customer details on record when the order arrived."""
    return history.orders_with_customer_version(
        _fact(spark, source_dir), history.customer_scd2_history(read_customers(spark, source_dir)))


def anonymise_inactive_customers(spark, source_dir, days: int = 730, target_dir: str | None = None):
    """Stored dimension and history without the personal details of customers
    inactive for ``days`` days before the latest arrival; the dimension with
    each customer's last activity."""
    raw = read_customers(spark, source_dir)
    root = target_dir or new_output_dir(spark, "anonymise_inactive_customers")
    paths = [f"{root}/dim_customers", f"{root}/customer_history"]
    replace_table(cust.clean_customers(raw), paths[0])
    replace_table(history.customer_scd2_history(raw), paths[1])
    arrivals = [df.select("customer_id", "ingested_at") for df in (raw, read_orders(spark, source_dir))]
    activity = arrivals[0].unionByName(arrivals[1]).groupBy("customer_id").agg(F.max("ingested_at").alias("last_activity"))
    latest = activity.select(F.max(F.unix_micros("last_activity"))).scalar()
    return history.anonymise_inactive(spark, *paths, new_output_dir(spark, "anonymise_staging"), activity,
                                      F.timestamp_micros(latest - days * 86_400_000_000))


def merge_person_accounts(spark, source_dir, target_dir: str | None = None):
    """One record per person with the best contact details of all accounts;
    the fact is stored with the person of each order."""
    return identity.merge_person_accounts(spark, read_customers(spark, source_dir), _fact(spark, source_dir),
                                          target_dir or new_output_dir(spark, "persons"))


def repurchase_forecast(spark, source_dir, time: datetime.datetime = datetime.datetime(2024, 10, 1), days: int = 90):
    """Probability that each customer orders again within ``days`` days of ``time``."""
    return forecast.repurchase_forecast(_fact(spark, source_dir), time, days)


def repurchase_survival(spark, source_dir):
    """How long new customers take to order again, by year of their first order."""
    return forecast.repurchase_survival(read_orders(spark, source_dir))


def parts_bought_together(spark, source_dir):
    """Pairs of parts that share orders more often than chance suggests."""
    return baskets.parts_bought_together(spark.read.parquet(table_path(source_dir, "lineitem")))


def event_paths(spark, source_dir, hours: int = 24):
    """Each visitor's paths from a view over clicks to a purchase or an error."""
    return visits.event_paths(spark.read.parquet(table_path(source_dir, "events")), hours)


def active_users_any_period(spark, source_dir):
    """Estimated active users of any period, from stored daily summaries."""
    path = new_output_dir(spark, "daily_users")
    visits.store_daily_users(spark.read.parquet(table_path(source_dir, "events")), path)
    return visits.active_users_any_period(spark, path)


def revenue_soundness_by_month(spark, source_dir):
    """Monthly revenue split into sound, repeated, cancelled and unconverted."""
    return revenue.revenue_soundness_by_month(read_orders(spark, source_dir), read_rates(spark, source_dir))


def _arrived_before(time: datetime.datetime, *feeds: DataFrame) -> list[DataFrame]:
    return [feed.where(F.col("ingested_at") < F.lit(time)) for feed in feeds]


_MID_2024 = datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc)


def clv_changes_between_loads(spark, source_dir, target_dir: str | None = None, time: datetime.datetime = _MID_2024):
    """Load what arrived before ``time``, then everything, into one place; the
    customers whose stored report changed.  Both reports are kept beside the tables."""
    root = target_dir or new_output_dir(spark, "clv_changes_between_loads")
    feeds, rates = _raw(spark, source_dir), read_rates(spark, source_dir)
    kept = []
    for name, (c, o) in (("first", _arrived_before(time, *feeds)), ("second", feeds)):
        etl.load_star_schema(spark, cust.clean_customers(c), ords.clean_orders(o, rates), root)
        replace_table(stored_clv_report(spark, root), f"{root}/reports/{name}")
        kept.append(read_back(spark, f"{root}/reports/{name}"))
    return reports.compare_clv_reports(*kept)


def audit_changes_between_runs(spark, source_dir, target_dir: str | None = None, time: datetime.datetime = _MID_2024):
    """Audit what arrived before ``time``, then everything; per check, the
    findings that are new, persist or are resolved.  Both runs' result sets stay
    under ``target_dir`` as ``first/<check>`` and ``second/<check>``."""
    root = target_dir or new_output_dir(spark, "audit_changes_between_runs")
    feeds = _raw(spark, source_dir)
    return audit.compare_findings(_store_findings(spark, audit.audit_all(*_arrived_before(time, *feeds)), f"{root}/first"),
                                  _store_findings(spark, audit.audit_all(*feeds), f"{root}/second"))


def load_behind_quality_gate(spark, source_dir, target_dir: str | None = None, limit_percent: int = 5):
    """Publish a new dimension and fact only if they pass every check."""
    version = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return maintenance.publish_behind_gate(spark, target_dir or new_output_dir(spark, "gated"),
                                           _dim(spark, source_dir), _fact(spark, source_dir), version, limit_percent)


def clv_from_changes(spark, source_dir, days_per_batch: int = 365, target_dir: str | None = None):
    """Lifetime value per customer, kept right batch by batch as orders change."""
    root = target_dir or new_output_dir(spark, "clv_from_changes")
    lifetime_changes.load_order_changes(spark, read_orders(spark, source_dir), read_rates(spark, source_dir), root,
                                        days_per_batch)
    return lifetime_changes.read_lifetime_values(spark, root)


def apply_late_exchange_rates(spark, source_dir, day: datetime.date = datetime.date(2024, 7, 1),
                              target_dir: str | None = None):
    """Fact stored with the rates for days before ``day``, then repriced with the
    later ones; the change of revenue by month and currency."""
    path = f"{target_dir or new_output_dir(spark, 'apply_late_exchange_rates')}/fct_orders"
    raw = read_orders(spark, source_dir)
    earlier, late = corrections.split_rates(read_rates(spark, source_dir), day)
    maintenance.write_fact_by_month(ords.clean_orders(raw, earlier), path)
    return corrections.apply_late_rates(spark, raw, earlier, late, path)


_MARCH_2024 = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def withdraw_bad_delivery(spark, source_dir, start: datetime.datetime = _MARCH_2024,
                          end: datetime.datetime = _MARCH_2024 + datetime.timedelta(days=7),
                          target_dir: str | None = None):
    """Stored dimension and fact without what arrived from ``start`` to before
    ``end``; the customers this changed."""
    root = target_dir or new_output_dir(spark, "withdraw_bad_delivery")
    feeds, rates = _raw(spark, source_dir), read_rates(spark, source_dir)
    paths = f"{root}/dim_customers", f"{root}/fct_orders"
    corrections.store_by_arrival(*feeds, rates, *paths)
    return corrections.withdraw_delivery(spark, *feeds, rates, *paths, f"{root}/staging", start, end)


def incremental_order_append(spark, source_dir):
    """Fact appended batch by batch of ingestion days, stopped once and resumed."""
    raw, rates = read_orders(spark, source_dir), read_rates(spark, source_dir)
    root = new_output_dir(spark, "incremental_order_append")
    fact, progress = f"{root}/fact", f"{root}/progress"
    maintenance.append_orders_by_ingestion_day(spark, raw, rates, fact, progress, stop_after=3)
    maintenance.append_orders_by_ingestion_day(spark, raw, rates, fact, progress)
    return maintenance.read_appended_fact(spark, fact)


def publish_star_schema_atomically(spark, source_dir):
    """Publish dimension and fact as one committed version; rows per table of
    the version readers now see."""
    root = new_output_dir(spark, "published")
    version = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    maintenance.publish_star_schema(spark, root, {"dim_customers": _dim(spark, source_dir),
                                                  "fct_orders": _fact(spark, source_dir)}, version)
    parts = [maintenance.read_published(spark, root, name, version).agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(version).alias("version"), F.lit(name).alias("table_name"), "rows_written")
             for name in ("dim_customers", "fct_orders")]
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------- streaming

def stream_orders_to_fact(spark, source_dir):
    """Raw orders streamed through the clean-order rules into a fact sink."""
    folders = stream.job_folders(spark, "stream_orders_to_fact")
    stream.orders_to_fact(spark, source_dir, "raw_orders.parquet", read_rates(spark, source_dir),
                          folders["sink"], folders["checkpoint"])
    return spark.read.parquet(folders["sink"])


def stream_dedup_orders(spark, source_dir):
    """Raw order stream without exact re-deliveries."""
    folders = stream.job_folders(spark, "stream_dedup_orders")
    stream.dedup_orders(spark, source_dir, "raw_orders.parquet", folders["sink"], folders["checkpoint"])
    return stream.read_deduped(spark, folders["sink"])


def stream_order_quality_counts(spark, source_dir):
    """Per-ingestion-day quality counts kept up to date from the order stream."""
    folders = stream.job_folders(spark, "stream_order_quality_counts")
    stream.order_quality_counts(spark, source_dir, "raw_orders.parquet", folders["sink"],
                                folders["checkpoint"], folders["staging"])
    return read_bucketed(spark, folders["sink"])


def overdue_pending_orders(spark, source_dir, days: int = 14):
    """One alert for each order that stayed pending for more than ``days`` days."""
    folders = stream.job_folders(spark, "overdue_pending_orders")
    pending.overdue_pending_orders(spark, source_dir, "raw_orders.parquet", folders["sink"], folders["staging"],
                                   folders["checkpoint"], days)
    return pending.read_alerts(spark, folders["sink"])


def stream_clv_totals(spark, source_dir):
    """Running per-customer order counts and USD totals from the order stream."""
    folders = stream.job_folders(spark, "stream_clv_totals")
    stream.clv_totals(spark, source_dir, "raw_orders.parquet", read_rates(spark, source_dir),
                      folders["sink"], folders["checkpoint"], folders["staging"])
    return stream.read_clv_totals(spark, folders["sink"])


def stream_customers_to_dimension(spark, source_dir):
    """Customer dimension kept up to date from the customer stream."""
    folders = stream.job_folders(spark, "stream_customers_to_dimension")
    stream.customers_to_dimension(spark, source_dir, "raw_customers.parquet", folders["sink"],
                                  folders["checkpoint"], folders["staging"])
    return history.read_dimension(spark, folders["sink"])


# ----------------------------------------------------- reference SQL (DuckDB)
# The jobs above that split a feed at the midpoint of its ingestion span use
# this integer-microsecond midpoint, so the SQL states the same cut.

def _midpoint_us_sql(table: str) -> str:
    return f"(SELECT (epoch_us(MIN(ingested_at)) + epoch_us(MAX(ingested_at))) // 2 FROM {table})"


CUSTOMER_SNAPSHOT_AS_OF_SQL = cust.clean_customers_sql(
    f"(SELECT * FROM raw_customers WHERE epoch_us(ingested_at) <= {_midpoint_us_sql('raw_customers')})")

UPSERT_CUSTOMER_DIMENSION_SQL = cust.CLEAN_CUSTOMERS_SQL

STREAM_CUSTOMERS_TO_DIMENSION_SQL = cust.CLEAN_CUSTOMERS_SQL

CUSTOMER_SCD2_HISTORY_SQL = history.SCD2_HISTORY_SQL

UPSERT_ORDER_FACT_LATEST_SQL = ords.clean_orders_sql("""(
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
             total_amount DESC NULLS LAST, customer_id NULLS LAST, order_date NULLS LAST, currency NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1)""")

REPLACE_FACT_MONTHS_SQL = f"""
WITH mid AS (SELECT make_timestamp({_midpoint_us_sql('raw_orders')}) AS t),
months AS (SELECT strftime(t, '%Y-%m') AS m FROM mid UNION ALL SELECT strftime(t - INTERVAL 1 MONTH, '%Y-%m') FROM mid),
old AS ({ords.clean_orders_sql(
    f"(SELECT * FROM raw_orders WHERE epoch_us(ingested_at) < {_midpoint_us_sql('raw_orders')})")}),
new AS ({ords.CLEAN_ORDERS_SQL})
SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM old
WHERE strftime(order_date, '%Y-%m') IS NULL OR strftime(order_date, '%Y-%m') NOT IN (SELECT m FROM months)
UNION ALL
SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM new
WHERE strftime(order_date, '%Y-%m') IN (SELECT m FROM months)
"""

INCREMENTAL_ORDER_APPEND_SQL = ords.CLEAN_ORDERS_SQL

STREAM_ORDERS_TO_FACT_SQL = ords.CLEAN_ORDERS_SQL

STREAM_DEDUP_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, total_amount, currency, status, ingested_at FROM raw_orders
"""

STREAM_ORDER_QUALITY_COUNTS_SQL = """
SELECT CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) AS ingest_day, COUNT(*) AS total_orders,
       COUNT(*) FILTER (WHERE order_date IS NULL OR order_date = '') AS null_order_date_count,
       COUNT(*) FILTER (WHERE currency IS NULL OR currency = '') AS null_currency_count,
       COUNT(*) FILTER (WHERE total_amount IS NULL) AS null_amount_count,
       COUNT(*) FILTER (WHERE total_amount <= 0 AND NOT isnan(total_amount)) AS invalid_amount_count,
       COUNT(*) FILTER (WHERE status = 'SYSTEM_ERROR') AS system_error_count
FROM raw_orders GROUP BY 1
"""

STREAM_CLV_TOTALS_SQL = f"""
WITH fact AS ({ords.CLEAN_ORDERS_SQL})
SELECT customer_id, COUNT(order_id) AS order_rows,
       CAST(ROUND(SUM(CAST(usd_amount AS DECIMAL(38,4))), 2) AS DOUBLE) AS value_usd
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def identity_resolution_components(spark, source_dir):
    """Customer ids grouped into people by shared emails and phones."""
    return identity.identity_resolution_components(read_customers(spark, source_dir))


def person_lifetime_value(spark, source_dir):
    """Lifetime value per person, joining customer ids that share contacts."""
    raw = read_customers(spark, source_dir)
    return identity.person_lifetime_value(raw, cust.clean_customers(raw), _fact(spark, source_dir))


# ----------------------------------------------------- building blocks

def filter_valid_orders(spark, source_dir):
    """Raw orders with a positive amount."""
    return ords.keep_positive(read_orders(spark, source_dir))


def join_exchange_rates(spark, source_dir):
    """Valid orders with every matching rate (NULL when none)."""
    return ords.join_exchange_rates(read_orders(spark, source_dir), read_rates(spark, source_dir))


def convert_to_usd(spark, source_dir):
    """Fact rows with the rate applied to each."""
    return ords.convert_to_usd(read_orders(spark, source_dir), read_rates(spark, source_dir))


def dedup_latest_customer(spark, source_dir):
    """The winning raw record of every customer id."""
    return cust.dedup_latest_customer(read_customers(spark, source_dir))


def standardise_phone(spark, source_dir):
    """Raw phones with their decimal digits."""
    return cust.standardise_phone(read_customers(spark, source_dir))


def fill_missing_email(spark, source_dir):
    """Raw emails with NULLs filled."""
    return cust.fill_missing_email(read_customers(spark, source_dir))


def signup_cohort(spark, source_dir):
    """Signup cohort of every dimension customer."""
    return cust.signup_cohort(_dim(spark, source_dir))


def parse_dates(spark, source_dir):
    """Every distinct date text of the feeds with its parsed value."""
    return audit.parse_dates(read_customers(spark, source_dir), read_orders(spark, source_dir),
                             read_rates(spark, source_dir))
