"""Jobs over customer history, persons, stored loads, audits and forecasts, on
small rows made up for the test and, for the forecast, on a whole feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import customer_history as history, forecast, identity, maintenance, reports, revenue
from tidemark.plans.orders import clean_orders
from tidemark.sources import read_orders, read_rates, replace_table
from tests.conftest import data_dir

CUSTOMERS = ("customer_id long, full_name string, email string, phone string, signup_date string, "
             "ingested_at timestamp")
ORDERS = ("order_id long, customer_id long, order_date string, total_amount double, currency string, "
          "status string, ingested_at timestamp")
RATES = "currency string, rate_to_usd double, date string"


def day(number: int) -> dt.datetime:
    return dt.datetime(2030, 5, number, tzinfo=dt.timezone.utc)


def customer(number, name, arrived, email=None, phone=None, signup="2030-01-01"):
    return number, name, email, phone, signup, day(arrived)


def order(number, who, arrived, amount=10.0, currency="USD", status="COMPLETED", date="2030-05-01"):
    return number, who, date, amount, currency, status, day(arrived)


def test_late_record_between_equal_ones_makes_three_versions(spark, tmp_path):
    batches = [[customer(7, "Ada", 1), customer(7, "Ada", 9)], [customer(7, "Bea", 5)], [customer(7, "Bea", 5)]]
    for number, batch in enumerate(batches):
        history.apply_history_batch(spark, f"{tmp_path}/h", spark.createDataFrame(batch, CUSTOMERS),
                                    f"{tmp_path}/s/{number}", buckets=2)
    versions = history.read_history(spark, f"{tmp_path}/h").orderBy("valid_from").collect()
    assert [(v.full_name, v.is_current) for v in versions] == [("Ada", False), ("Bea", False), ("Ada", True)]
    assert [v.valid_to for v in versions] == [versions[1].valid_from, versions[2].valid_from, None]


def test_order_meets_the_version_on_record_when_it_arrived(spark):
    raw = spark.createDataFrame([customer(7, "Ada", 3), customer(7, "Bea", 6), customer(7, "Cleo", 6)], CUSTOMERS)
    fact = clean_orders(spark.createDataFrame(
        [order(1, 7, 2), order(2, 7, 3), order(3, 7, 6), order(4, 8, 6), order(5, None, 6)], ORDERS),
        spark.createDataFrame([], RATES))
    found = history.orders_with_customer_version(fact, history.customer_scd2_history(raw)).collect()
    assert {r.order_id: (r.full_name, r.customer_match) for r in found} == {
        1: (None, "not_yet_known"), 2: ("Ada", "known"), 3: ("Cleo", "known"), 4: (None, "unknown"),
        5: (None, "unknown")}


def test_inactive_customers_lose_their_details_in_both_tables(spark, tmp_path):
    raw = spark.createDataFrame([customer(1, "Ada", 1, "ada@made.up", "1"), customer(2, "Bea", 9),
                                 customer(None, "Cleo", 9)], CUSTOMERS)
    paths = [f"{tmp_path}/dim", f"{tmp_path}/history"]
    replace_table(jobs.cust.clean_customers(raw), paths[0])
    replace_table(history.customer_scd2_history(raw), paths[1])
    activity = raw.groupBy("customer_id").agg(F.max("ingested_at").alias("last_activity"))
    for _ in range(2):
        result = history.anonymise_inactive(spark, *paths, f"{tmp_path}/staging", activity, F.lit(day(5))).collect()
        assert {(r.customer_id, r.full_name, r.email, r.anonymised) for r in result} == {
            (1, None, None, True), (2, "Bea", "unknown@domain.com", False), (None, "Cleo", "unknown@domain.com", False)}
    assert {(r.customer_id, r.full_name) for r in spark.read.parquet(paths[1]).collect()} == {(1, None), (2, "Bea")}


def test_person_takes_the_latest_usable_contact_of_all_accounts(spark, tmp_path):
    raw = spark.createDataFrame([
        customer(4, " Ada ", 1, "ADA@made.up ", "555 010 0000", "2030-02-01"),
        customer(9, " ", 8, "ada@made.up", "12", "2030-01-15"), customer(5, "Bea", 2)], CUSTOMERS)
    fact = clean_orders(spark.createDataFrame([order(1, 4, 2), order(2, 9, 2), order(3, 6, 2), order(4, None, 2)],
                                              ORDERS), spark.createDataFrame([], RATES))
    persons = identity.merge_person_accounts(spark, raw.union(raw), fact, str(tmp_path)).collect()
    assert {(p.person_id, p.full_name, p.email, p.phone, str(p.signup_date), p.account_count, p.order_rows)
            for p in persons} == {(4, "Ada", "ada@made.up", "5550100000", "2030-01-15 00:00:00", 2, 2),
                                  (5, "Bea", None, None, "2030-01-01 00:00:00", 1, 0)}
    stored = spark.read.parquet(f"{tmp_path}/fct_orders").collect()
    assert {(r.order_id, r.person_id) for r in stored} == {(1, 4), (2, 4), (3, None), (4, None)}


def test_every_fact_row_gets_its_first_finding(spark):
    orders = spark.createDataFrame([
        order(1, 1, 1), order(1, 1, 2, amount=-1.0),                       # replaced by an invalid delivery
        order(2, 1, 1), order(2, 1, 1),                                    # delivered twice
        order(None, 1, 1), order(None, 1, 1),                              # without an id nothing is replaced
        order(3, 1, 1, currency="EUR"), order(4, 1, 1, status=" refunded "),
        order(5, 1, 1, currency="CHF"), order(6, 1, 1, currency=None), order(7, 1, 1, currency=" usd ")], ORDERS)
    rates = spark.createDataFrame([("EUR", 3.0, "2030-05-01"), ("EUR", 2.0, "2030-05-01"),
                                   ("EUR", None, "2030-05-01")], RATES)
    found = {r.finding: (r.order_rows, r.usd_amount)
             for r in revenue.revenue_soundness_by_month(orders, rates).collect()}
    assert found == {"superseded": (2, 20.0), "repeated_rate": (2, 40.0), "not_a_sale": (1, 10.0),
                     "default_rate": (2, 20.0), "sound": (5, 60.0)}


def test_soundness_covers_the_whole_fact(spark):
    source = data_dir("odd")
    raw, rates = read_orders(spark, source), read_rates(spark, source)
    total = revenue.revenue_soundness_by_month(raw, rates).agg(F.sum("order_rows")).first()[0]
    assert total == clean_orders(raw, rates).count()


def test_report_changes_name_added_and_changed_customers(spark):
    schema = ("customer_id long, full_name string, total_orders_placed long, lifetime_value_usd double, "
              "customer_cohort string")
    old = spark.createDataFrame([(1, "Ada", 1, 0.1, None), (None, "Bea", 0, None, None)], schema)
    new = spark.createDataFrame([(1, "Ada", 2, 0.3, None), (None, "Bea", 0, None, None), (2, "Cleo", 0, None, None)],
                                schema)
    changes = reports.compare_clv_reports(old, new).collect()
    assert {(r.customer_id, r.change, r.value_change_usd) for r in changes} == {(1, "changed", 0.2), (2, "added", 0.0)}


def test_gate_keeps_the_published_tables_when_a_check_fails(spark, tmp_path):
    dim = jobs.cust.clean_customers(spark.createDataFrame([customer(1, "Ada", 1)], CUSTOMERS))
    rates = spark.createDataFrame([], RATES)
    good = clean_orders(spark.createDataFrame([order(1, 1, 1)], ORDERS), rates)
    bad = clean_orders(spark.createDataFrame([order(2, 1, 1), order(3, 5, 1)], ORDERS), rates)
    assert {r.published for r in maintenance.publish_behind_gate(spark, str(tmp_path), dim, good, "1").collect()} == {True}
    refused = maintenance.publish_behind_gate(spark, str(tmp_path), dim, bad, "2").collect()
    assert {r.check_name for r in refused if not r.passed} == {"orphan_order"}
    assert not any(r.published for r in refused)
    assert [r.order_id for r in maintenance.read_published(spark, str(tmp_path), "fct_orders").collect()] == [1]


def ranking_quality(rows, score) -> float:
    """Share of (ordered again, did not) pairs that ``score`` puts in order."""
    again, not_again = [[score(r) for r in rows if r.ordered_again is flag] for flag in (True, False)]
    wins = sum((a > b) + (a == b) / 2 for a in again for b in not_again)
    return wins / (len(again) * len(not_again))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_ranks_customers_and_meets_the_share(spark, folder):
    rows = jobs.repurchase_forecast(spark, data_dir(folder)).collect()
    assert (ranking_quality(rows, lambda r: r.repurchase_probability)
            >= ranking_quality(rows, lambda r: r.past_orders) - 0.03)
    share = sum(r.ordered_again for r in rows) / len(rows)
    assert abs(sum(r.repurchase_probability for r in rows) / len(rows) - share) <= 0.1


def test_forecast_without_a_past_is_even(spark):
    fact = clean_orders(spark.createDataFrame([order(1, 1, 1)], ORDERS), spark.createDataFrame([], RATES))
    row = forecast.repurchase_forecast(fact, dt.datetime(2030, 5, 2)).first()
    assert tuple(row) == (1, 1, False, 0.5)
