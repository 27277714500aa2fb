"""Behaviour of the customer and order cleaning on small hand-made frames.

All names, emails, phones and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans.customers import EMAIL_PLACEHOLDER, clean_customers
from tidemark.plans.orders import clean_orders, convert_to_usd_asof, quarantine_invalid_orders

CUSTOMER_DDL = "customer_id bigint, full_name string, email string, phone string, signup_date string"
ORDER_DDL = ("order_id bigint, customer_id bigint, order_date string, total_amount double, "
             "currency string, status string")
RATE_DDL = "currency string, rate_to_usd double, date string"


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_DDL)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_DDL)


def rates(spark, rows):
    return spark.createDataFrame(rows, RATE_DDL)


def by_id(df, key="customer_id"):
    return {r[key]: r for r in df.collect()}


# ------------------------------------------------------------ deduplication

@pytest.fixture
def duplicated(spark):
    return customers(spark, [
        (71, "Mira Quill", "mira@second.test", "0044 20", "2020-11-30 08:15:00"),
        (305, "Teo", "teo@only.test", "77", "2019-02-14"),
        (71, "M. Quill", "mira@first.test", "0044 10", "2020-11-30 08:14:59"),
        (71, "Mira", "mira@oldest.test", None, "2019-12-31"),
    ])


def test_ids_are_unique_and_latest_row_wins(duplicated):
    out = by_id(clean_customers(duplicated))
    assert len(out) == 2
    assert out[71].full_name == "Mira Quill" and out[71].email == "mira@second.test"
    assert out[71].signup_date == dt.datetime(2020, 11, 30, 8, 15)
    assert out[305].full_name == "Teo"


def test_valid_date_beats_null_and_garbage_dates(spark):
    out = by_id(clean_customers(customers(spark, [
        (1, "A", "a@x.test", None, None),
        (1, "B", "b@x.test", None, "2020-01-01"),
        (1, "C", "c@x.test", None, "not-a-date"),
        (1, "D", "d@x.test", None, "2022-02-30"),
    ])))
    assert out[1].full_name == "B"


def test_ties_break_on_name_then_email_then_phone(spark):
    rows = [(1, "Zed", "a@x.test", "1", "2023-01-01"), (1, "Amy", "z@x.test", "2", "2023-01-01"),
            (1, "Amy", "b@x.test", "3", "2023-01-01"), (1, None, "a@x.test", "4", "2023-01-01")]
    for parts in (1, 3):
        out = by_id(clean_customers(customers(spark, rows).repartition(parts)))
        assert (out[1].full_name, out[1].email) == ("Amy", "b@x.test")


def test_null_ids_collapse_to_one_row(spark):
    out = clean_customers(customers(spark, [(None, "A", None, None, "2020-01-01"),
                                            (None, "B", None, None, "2021-01-01")])).collect()
    assert len(out) == 1 and out[0].full_name == "B"


def test_winner_is_kept_whole(spark):
    out = by_id(clean_customers(customers(spark, [
        (1, "Old", "old@x.test", "1", "2020-01-01"),
        (1, "New", None, "2", "2021-01-01")])))
    assert out[1].email == EMAIL_PLACEHOLDER


def test_cleaning_twice_changes_nothing(spark, duplicated):
    once = clean_customers(duplicated)
    twice = clean_customers(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


# ------------------------------------------------------------------- phones

@pytest.mark.parametrize("raw, digits", [
    ("tel. 0171/22 33 - ext 9", "017122339"),
    ("00.31.6.08", "0031608"),
    ("42", "42"),
    ("CALL 7 ME", "7"),
    ("none", ""),
    ("a1-๒٣", "1๒٣"),
    (None, None),
])
def test_phone_keeps_decimal_digits(spark, raw, digits):
    out = clean_customers(customers(spark, [(1, "A", "a@x.test", raw, "2023-01-01")])).first()
    assert out.phone == digits


# ------------------------------------------------------------------- emails

def test_only_null_emails_are_filled(spark):
    out = by_id(clean_customers(customers(spark, [
        (1, "A", "a@x.test", None, "2023-01-01"), (2, "B", None, None, "2023-01-01"),
        (3, "C", None, None, "2023-01-01"), (4, "D", "", None, "2023-01-01"),
        (5, "E", " ", None, "2023-01-01")])))
    assert [out[i].email for i in range(1, 6)] == ["a@x.test", EMAIL_PLACEHOLDER, EMAIL_PLACEHOLDER, "", " "]


# ------------------------------------------------------------------- orders

@pytest.fixture
def sample_rates(spark):
    return rates(spark, [("SEK", 0.125, "2022-09-08"), ("KWD", 3.25, "2022-09-08"), ("KWD", 3.5, "2022-09-09")])


def test_invalid_amounts_are_dropped(spark, sample_rates):
    amounts = [0.01, -0.01, -0.0, 1e12, float("-inf"), None, float("nan")]
    raw = orders(spark, [(i, 9, "2022-09-08", amount, "SEK", "PENDING") for i, amount in enumerate(amounts, 1)])
    kept = sorted(r.order_id for r in clean_orders(raw, sample_rates).collect())
    assert kept == [1, 4]
    reasons = {r.order_id: r.reject_reason for r in quarantine_invalid_orders(raw).collect()}
    assert reasons == {2: "non_positive_amount", 3: "non_positive_amount", 5: "non_positive_amount",
                       6: "null_amount", 7: "nan_amount"}


def test_all_invalid_and_empty_rates_give_no_rows(spark):
    raw = orders(spark, [(8, 3, None, -7.25, None, None), (9, 3, "2022-09-08", 0.0, "KWD", "X")])
    assert clean_orders(raw, rates(spark, [])).count() == 0


@pytest.mark.parametrize("currency, amount, date, usd", [
    ("SEK", 48.4, "2022-09-08", 6.05),
    ("KWD", 12.0, "2022-09-08", 39.0),
    ("KWD", 12.0, "2022-09-09", 42.0),
    ("SEK", 48.4, "2022-09-09", 48.4),
    ("SEK", 48.4, "2022-09-08 00:00:01", 48.4),
    ("sek", 48.4, "2022-09-08", 48.4),
    ("XXX", 5.5, "2022-09-08", 5.5),
    (None, 5.5, "2022-09-08", 5.5),
])
def test_conversion_and_default_rate(spark, sample_rates, currency, amount, date, usd):
    raw = orders(spark, [(1, 1, date, amount, currency, "COMPLETED")])
    out = clean_orders(raw, sample_rates)
    assert "rate_to_usd" not in out.columns and "usd_amount" in out.columns
    assert out.first().usd_amount == pytest.approx(usd, abs=1e-9)


def test_rate_rules_null_keys_repeats_and_bad_rates(spark):
    rate_rows = rates(spark, [(None, 2.0, "2023-05-01"), ("EUR", 1.1, "2023-05-02"),
                              ("EUR", 1.2, "2023-05-02"), ("GBP", None, "2023-05-01"),
                              ("CHF", float("nan"), "2023-05-01")])
    raw = orders(spark, [(1, 1, "2023-05-01", 10.0, None, "A"), (2, 1, "2023-05-02", 10.0, "EUR", "A"),
                         (3, 1, "2023-05-01", 10.0, "GBP", "A"), (4, 1, "2023-05-01", 10.0, "CHF", "A")])
    got = sorted((r.order_id, r.usd_amount) for r in clean_orders(raw, rate_rows).collect())
    assert got == [(1, 20.0), (2, 11.0), (2, 12.0), (3, 10.0), (4, 10.0)]


def test_usd_rounding_is_half_even_after_scaling(spark):
    raw = orders(spark, [(1, 1, "2023-05-01", 15396.960149999999, "USD", "A")])
    assert clean_orders(raw, rates(spark, [])).first().usd_amount == 15396.9602


def test_asof_uses_latest_earlier_rate(spark):
    rate_rows = rates(spark, [("EUR", 1.1, "2023-05-01"), ("EUR", 1.2, "2023-05-03"),
                              ("EUR", 1.3, "2023-05-03"), ("EUR", float("nan"), "2023-05-04"),
                              ("GBP", 1.5, "2023-05-10")])
    raw = orders(spark, [(1, 1, "2023-05-02 12:00:00", 10.0, "EUR", "A"),
                         (2, 1, "2023-05-05", 10.0, "EUR", "A"),
                         (3, 1, "2023-05-01", 10.0, "GBP", "A"),
                         (4, 1, "2030-01-01", 10.0, "GBP", "A"),
                         (5, 1, None, 10.0, "EUR", "A")])
    got = sorted((r.order_id, r.rate_date, r.rate_applied) for r in convert_to_usd_asof(raw, rate_rows).collect())
    assert got == [(1, dt.datetime(2023, 5, 1), 1.1), (2, dt.datetime(2023, 5, 3), 1.2),
                   (2, dt.datetime(2023, 5, 3), 1.3), (3, None, 1.0),
                   (4, dt.datetime(2023, 5, 10), 1.5), (5, None, 1.0)]


# ------------------------------------------------------------------- dates

@pytest.mark.parametrize("text, parsed", [
    ("2023-05-01", dt.datetime(2023, 5, 1)),
    ("2023-05-01 10:11:12", dt.datetime(2023, 5, 1, 10, 11, 12)),
    ("2023-05-01T10:11:12Z", dt.datetime(2023, 5, 1, 10, 11, 12)),
    ("2023-05-01 10:11:12.5", dt.datetime(2023, 5, 1, 10, 11, 12, 500000)),
    ("2023-02-30", None), ("05/01/2023", None), ("", None), ("x", None), ("2023", None),
    ("2023-05-01+02:00", None), ("2023-05-01\n", None), ("2023-05-01 10:11:12\n", None),
])
def test_date_parsing(spark, text, parsed):
    from tidemark.functions import parse_timestamp
    got = spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t").alias("p")).first().p
    assert got == parsed


def test_days_between_truncates_elapsed_time(spark):
    from tidemark.functions import days_between
    row = spark.createDataFrame([(dt.datetime(2023, 5, 1, 23), dt.datetime(2023, 5, 3, 1))],
                                "a timestamp_ntz, b timestamp_ntz").select(days_between("a", "b").alias("d")).first()
    assert row.d == 1
