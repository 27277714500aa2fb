"""Audit and report rules on small hand-made frames (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import reports
from tidemark.plans.customers import clean_customers
from tidemark.plans.orders import clean_orders
from tests.test_cleaning import customers, orders, rates


def test_clv_counts_sums_and_order(spark):
    dim = clean_customers(customers(spark, [(1, "A", None, None, "2023-01-05"), (2, "B", None, None, "2023-02-01"),
                                            (3, "C", None, None, None), (None, "N", None, None, "2023-03-01")]))
    fact = clean_orders(orders(spark, [(10, 1, "2023-05-01", 1.0025, "USD", "CANCELLED"),
                                       (11, 1, "2023-05-01", 0.0025, "USD", "SYSTEM_ERROR"),
                                       (None, 2, "2023-05-01", 5.0, "USD", "X"),
                                       (12, 9, "2023-05-01", 99.0, "USD", "X")]), rates(spark, []))
    rows = [tuple(r) for r in reports.clv_report(dim, fact).collect()]
    assert rows == [(2, "B", 0, 5.0, "2023-02"), (1, "A", 2, 1.01, "2023-01"),
                    (None, "N", 0, None, "2023-03"), (3, "C", 0, None, None)]
    balance = reports.reconcile_report_to_fact(dim, fact).first()
    assert balance.balanced and balance.orphan_fact_rows == 1 and balance.matched_null_order_id_rows == 1
    without = {r.customer_id for r in reports.customers_without_orders(dim, fact).collect()}
    assert without == {3, None}


def test_rolling_revenue_fills_gaps(spark):
    fact = clean_orders(orders(spark, [(1, 1, "2023-01-01", 10.0, "USD", "X"),
                                       (2, 1, "2023-01-04", 5.0, "USD", "X"),
                                       (3, 1, "2023-02-15", 1.0, "USD", "X")]), rates(spark, []))
    from tidemark.plans.revenue import rolling_30d_revenue
    got = {r.day: (r.day_revenue_usd, r.revenue_30d_usd) for r in rolling_30d_revenue(fact).collect()}
    assert len(got) == 46
    assert got[dt.date(2023, 1, 3)] == (0.0, 10.0)
    assert got[dt.date(2023, 1, 30)] == (0.0, 15.0)
    assert got[dt.date(2023, 1, 31)] == (0.0, 5.0)
    assert got[dt.date(2023, 2, 15)] == (1.0, 1.0)


def test_rate_coverage_sums_to_rates_defaulted(spark):
    from tidemark.plans.etl import etl_run_metrics
    from tidemark.plans.orders import audit_rate_coverage
    from tidemark.sources import read_customers, read_orders, read_rates
    from tests.conftest import data_dir
    source = data_dir("odd")
    o, r = read_orders(spark, source), read_rates(spark, source)
    total = audit_rate_coverage(o, r).agg(F.sum("order_rows")).first()[0]
    metrics = {m.metric: m.value for m in etl_run_metrics(read_customers(spark, source), o, r).collect()}
    assert total == metrics["rates_defaulted"]
