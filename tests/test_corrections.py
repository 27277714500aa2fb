"""Changed orders, late rates, withdrawn deliveries and overdue orders
against the same results computed at once."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark import jobs
from tidemark.plans import corrections, customers, lifetime_changes, maintenance, orders as ords
from tidemark.session import new_output_dir
from tidemark.sources import read_orders, read_rates
from tidemark.sources.sinks import read_bucketed
from tidemark.streaming import pending
from tests.conftest import assert_same_rows, data_dir, duck

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
UTC = dt.timezone.utc


@FOLDERS
def test_lifetime_values_equal_a_full_calculation(spark, folder):
    con = duck(data_dir(folder))
    assert_same_rows(jobs.clv_from_changes(spark, data_dir(folder)), con, lifetime_changes.LIFETIME_VALUES_SQL)


def _versions(spark, rows):
    return spark.createDataFrame(
        [(i, c, "2024-01-02", amount, "USD", status, dt.datetime(2024, 1, day, tzinfo=UTC)) for i, c, amount, status, day in rows],
        "order_id long, customer_id long, order_date string, total_amount double, currency string, status string, ingested_at timestamp")


def test_changed_orders_take_back_their_old_value(spark):
    # Made-up orders: id, customer, amount, status, day of arrival.
    batches = {"a": [(1, 7, 10.0, "COMPLETED", 1), (2, 7, 5.5, "PENDING", 1), (3, 8, 4.0, "PENDING", 1), (None, 8, 9.0, "PENDING", 1)],
               "b": [(1, 9, 10.0, "COMPLETED", 3), (3, 8, 4.0, " refunded", 3)],
               "c": [(1, 7, 99.0, "COMPLETED", 2), (2, 7, -1.0, "COMPLETED", 4)]}
    expected = {"a": {(7, 2, 15.5), (8, 1, 4.0)}, "b": {(7, 1, 5.5), (9, 1, 10.0)}, "c": {(9, 1, 10.0)}}
    rates = spark.createDataFrame([], "currency string, rate_to_usd double, date string")
    root = new_output_dir(spark, "test_lifetime_changes")
    for name, rows in batches.items():
        for repeat in (name, name, f"{name} again"):
            lifetime_changes.apply_order_changes(spark, _versions(spark, rows), rates, root, repeat, buckets=4)
            assert {tuple(r) for r in lifetime_changes.read_lifetime_values(spark, root).collect()} == expected[name]


def test_a_batch_stores_only_the_orders_it_changes(spark):
    # Made-up orders: 50 of one day, then one of them again.
    rates = spark.createDataFrame([], "currency string, rate_to_usd double, date string")
    root = new_output_dir(spark, "test_stored_changes")
    first = [(i, 7, 10.0, "COMPLETED", 1) for i in range(50)]
    for name, rows in {"a": first, "b": [(3, 7, 20.0, "COMPLETED", 2)]}.items():
        lifetime_changes.apply_order_changes(spark, _versions(spark, rows), rates, root, name, buckets=4)
    stored = spark.read.schema("order_id long").option("recursiveFileLookup", True).parquet(root)
    assert stored.where("order_id IS NOT NULL").count() == 51
    assert [tuple(r) for r in lifetime_changes.read_lifetime_values(spark, root).collect()] == [(7, 50, 510.0)]


@FOLDERS
def test_late_rates_reprice_only_their_months(spark, folder):
    source, root = data_dir(folder), new_output_dir(spark, "test_late_rates")
    con = duck(source)
    assert_same_rows(jobs.apply_late_exchange_rates(spark, source, target_dir=root), con, corrections.LATE_RATES_SQL)

    def fact():
        return maintenance.read_fact_by_month(spark, f"{root}/fct_orders").drop("order_month")

    assert_same_rows(fact(), con, ords.CLEAN_ORDERS_SQL)
    earlier, late = corrections.split_rates(read_rates(spark, source), dt.date(2024, 7, 1))
    corrections.apply_late_rates(spark, read_orders(spark, source), earlier, late, f"{root}/fct_orders")
    assert_same_rows(fact(), con, ords.CLEAN_ORDERS_SQL)


@FOLDERS
def test_withdrawn_delivery_leaves_no_trace(spark, folder):
    source, root = data_dir(folder), new_output_dir(spark, "test_withdrawal")
    con = duck(source)
    assert_same_rows(jobs.withdraw_bad_delivery(spark, source, target_dir=root), con, corrections.WITHDRAWN_DELIVERY_SQL)
    assert_same_rows(read_bucketed(spark, f"{root}/dim_customers"), con, corrections.DIMENSION_WITHOUT_DELIVERY_SQL)
    assert_same_rows(corrections.read_fact_by_arrival(spark, f"{root}/fct_orders"), con, corrections.FACT_WITHOUT_DELIVERY_SQL)


def test_everything_can_be_withdrawn(spark):
    source, root = data_dir("odd"), new_output_dir(spark, "test_full_withdrawal")
    ages = dt.datetime(2000, 1, 1, tzinfo=UTC), dt.datetime(2100, 1, 1, tzinfo=UTC)
    changed = jobs.withdraw_bad_delivery(spark, source, *ages, target_dir=root)
    assert changed.where("dimension_change = 'removed'").count() == customers.clean_customers(jobs.scan_customers(spark, source)).count()
    assert read_bucketed(spark, f"{root}/dim_customers").count() == 0
    assert corrections.read_fact_by_arrival(spark, f"{root}/fct_orders").count() == 0


@FOLDERS
def test_overdue_orders_equal_their_sql(spark, folder):
    assert_same_rows(jobs.overdue_pending_orders(spark, data_dir(folder)), duck(data_dir(folder)),
                     pending.OVERDUE_PENDING_ORDERS_SQL)
