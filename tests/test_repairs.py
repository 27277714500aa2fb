"""Rules that depend on exact text ends, elapsed days, single rounding and
complete bookkeeping.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidemark.functions import days_between, is_address_shaped, is_upper_code
from tidemark.plans import maintenance, reports
from tidemark.plans.customers import clean_customers
from tidemark.plans.customer_history import upsert_customers
from tidemark.sources.sinks import read_bucketed

ORDER_DDL = ("order_id bigint, customer_id bigint, order_date string, total_amount double, currency string, "
             "status string, ingested_at timestamp")
CUSTOMER_DDL = ("customer_id bigint, full_name string, email string, phone string, signup_date string, "
                "ingested_at timestamp")
RATE_DDL = "currency string, rate_to_usd double, date string"


def order(number, arrived, date="2022-03-04", amount=5.0):
    return number, 1, date, amount, "SEK", "PENDING", arrived


def test_a_trailing_line_break_is_not_ignored(spark):
    df = spark.createDataFrame([("a@b.test\n", "SEK\n")], "email string, code string")
    assert tuple(df.select(is_address_shaped("email"), is_upper_code("code")).first()) == (False, False)


def test_elapsed_days_do_not_follow_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 3, 13, 2, 30))],
                                    "a timestamp_ntz, b timestamp_ntz")
        assert row.select(days_between("a", "b"), days_between("b", "a")).first()[:] == (1, -1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_report_that_lost_a_customer_does_not_balance(spark):
    dim = spark.createDataFrame([(1, "A", None), (2, "B", None)], "customer_id long, full_name string, signup_date timestamp_ntz")
    fact = spark.createDataFrame([(10, 1, 2.0), (None, 1, 2.0), (11, 3, 1.0)], "order_id long, customer_id long, usd_amount double")
    report = reports.clv_report(dim, fact)
    assert reports.reconcile_report_to_fact(dim, fact).first().balanced
    assert not reports.reconcile_report_to_fact(dim, fact, report.where("customer_id = 1")).first().balanced
    wrong = report.withColumn("total_orders_placed", report.total_orders_placed + 1)
    assert not reports.reconcile_report_to_fact(dim, fact, wrong).first().balanced


def test_repeating_an_earlier_batch_keeps_the_later_one(spark, tmp_path):
    early = spark.createDataFrame([(1, "A", "a", "1", "2020-01-01", dt.datetime(2022, 1, 1))], CUSTOMER_DDL)
    late = spark.createDataFrame([(1, "B", "b", "2", "2021-01-01", dt.datetime(2022, 1, 2)),
                                  (2, "C", "c", "3", "2021-01-01", dt.datetime(2022, 1, 2))], CUSTOMER_DDL)
    table = f"{tmp_path}/dim"
    for name, batch in (("empty", early.limit(0)), ("early", early), ("late", late), ("early", early)):
        upsert_customers(spark, table, batch, f"{tmp_path}/staging/{name}")
    want = clean_customers(early.union(late))
    assert sorted(r.full_name for r in read_bucketed(spark, table).collect()) == sorted(
        r.full_name for r in want.collect()) == ["B", "C"]


def test_emptied_and_undated_months_are_replaced(spark, tmp_path):
    rates = spark.createDataFrame([], RATE_DDL)
    now = dt.datetime(2022, 5, 1)
    before = spark.createDataFrame([order(1, now), order(2, now, "2022-04-01"), order(3, now, "soon")], ORDER_DDL)
    after = spark.createDataFrame([order(2, now, "2022-04-01", 8.0), order(4, now, "later")], ORDER_DDL)
    path = f"{tmp_path}/fact"
    maintenance.write_fact_by_month(maintenance.clean_orders(before, rates), path)
    maintenance.rebuild_fact_months(after, rates, path, ["2022-03", None])
    got = sorted((r.order_id, r.usd_amount) for r in maintenance.read_fact_by_month(spark, path).collect())
    assert got == [(2, 5.0), (4, 5.0)]


def test_a_second_load_replaces_the_first_and_the_report_reads_it(spark, tmp_path):
    from tidemark import jobs

    source, target = f"{tmp_path}/source", f"{tmp_path}/target"
    now = dt.datetime(2022, 5, 1)
    spark.createDataFrame([], RATE_DDL).write.parquet(f"{source}/exchange_rates.parquet")
    for ids in ((1, 2, 3), (2,)):
        (spark.createDataFrame([(i, "N", "e", "1", "2020-01-01", now) for i in ids], CUSTOMER_DDL)
              .write.mode("overwrite").parquet(f"{source}/raw_customers.parquet"))
        (spark.createDataFrame([(i, i, "2022-01-01", 4.0, "SEK", "X", now) for i in ids], ORDER_DDL)
              .write.mode("overwrite").parquet(f"{source}/raw_orders.parquet"))
        jobs.load_star_schema(spark, source, target).collect()
    assert [(r.customer_id, r.lifetime_value_usd) for r in jobs.stored_clv_report(spark, target).collect()] == [(2, 4.0)]
