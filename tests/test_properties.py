"""Property-based checks of the expressions and cleaning invariants.

Each example is a whole list of generated values evaluated in one Spark job,
compared with a plain-Python model of the rule.  The generated texts are made
up for the test.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions import digits_only, parse_timestamp, round_half_even
from tidemark.plans.customers import clean_customers

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z?)?$")


def model_parse(text):
    m = ISO.match(text)
    if not m:
        return None
    year, month, day, hour, minute, second, frac = m.groups()
    try:
        micros = int((frac or "0").ljust(6, "0")[:6])
        return dt.datetime(int(year), int(month), int(day), int(hour or 0), int(minute or 0),
                           int(second or 0), micros)
    except ValueError:
        return None


digits2 = st.integers(0, 99).map(lambda n: f"{n:02d}")
iso_like = st.builds(
    lambda y, mo, d, time, sep, frac, z: f"{y}-{mo}-{d}" + (f"{sep}{time}{frac}{z}" if time else ""),
    st.integers(1000, 2999).map(str), digits2, digits2,
    st.one_of(st.none(), st.builds(lambda h, m, s: f"{h}:{m}:{s}", digits2, digits2, digits2)),
    st.sampled_from([" ", "T"]),
    st.one_of(st.just(""), st.integers(0, 10 ** 9 - 1).map(lambda n: "." + str(n))),
    st.sampled_from(["", "Z"]))
date_texts = st.lists(st.one_of(iso_like, st.text(max_size=12)), min_size=1, max_size=60)


@SETTINGS
@given(date_texts)
def test_parse_timestamp_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_timestamp("t").alias("p")).collect()]
    assert got == [model_parse(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), min_size=1, max_size=60))
def test_digits_only_matches_unicode_categories(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(digits_only("t").alias("d")).collect()]
    want = [None if t is None else "".join(ch for ch in t if unicodedata.category(ch) == "Nd") for t in texts]
    assert got == want


@SETTINGS
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=1, max_size=60))
def test_half_even_rounding_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even("x", 4).alias("r")).collect()]
    want = [float(np.rint(v * 1e4) / 1e4) for v in values]
    assert got == want


customer_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(["Ann", "ann", "Bo", "", " Cy"])),
    st.one_of(st.none(), st.sampled_from(["a@x.test", "", " ", "B@X.TEST"])),
    st.one_of(st.none(), st.sampled_from(["555-0100", "n/a", "+1 (555) 010-0001"])),
    st.one_of(st.none(), st.sampled_from(["2023-01-01", "2023-01-01 10:00:00", "2022-02-30", "x", ""])),
), min_size=1, max_size=40)


@SETTINGS
@given(customer_rows, st.integers(1, 5))
def test_clean_customers_ignores_layout_and_is_idempotent(spark, rows, parts):
    df = spark.createDataFrame(rows, "customer_id bigint, full_name string, email string, phone string, "
                                     "signup_date string")
    once = sorted(map(tuple, clean_customers(df).collect()), key=repr)
    shuffled = sorted(map(tuple, clean_customers(df.repartition(parts).orderBy("email")).collect()), key=repr)
    twice = sorted(map(tuple, clean_customers(clean_customers(df)).collect()), key=repr)
    assert once == shuffled == twice
    assert len(once) == len({r[0] for r in rows})


rate_rows = st.lists(st.tuples(
    st.sampled_from(["EUR", "GBP", None]),
    st.one_of(st.none(), st.floats(min_value=0.1, max_value=2.0), st.just(float("nan"))),
    st.builds(lambda d, h: dt.datetime(2023, 1, 1) + dt.timedelta(days=d, hours=h),
              st.integers(0, 20), st.sampled_from([0, 0, 0, 9, 15]))), max_size=25)
order_rows = st.lists(st.tuples(
    st.sampled_from(["EUR", "GBP", "USD", None]),
    st.one_of(st.none(), st.builds(lambda d, h: dt.datetime(2022, 12, 30) + dt.timedelta(days=d, hours=h),
                                   st.integers(0, 30), st.sampled_from([0, 8, 12, 23])))), min_size=1, max_size=25)


def model_asof(orders, rates):
    usable = [(c, r, d) for c, r, d in rates if r is not None and r == r]
    out = []
    for i, (currency, when) in enumerate(orders):
        if when is None:
            out.append((i, None, 1.0))
            continue
        dates = [d for c, _, d in usable if c == currency and d <= when]
        if not dates:
            out.append((i, None, 1.0))
            continue
        latest = max(dates)
        out += [(i, latest, r) for c, r, d in usable if c == currency and d == latest]
    return sorted(out, key=repr)


@SETTINGS
@given(order_rows, rate_rows)
def test_asof_matches_brute_force(spark, orders, rates):
    from tidemark.plans.orders import convert_to_usd_asof
    raw = spark.createDataFrame(
        [(i, 1, None if w is None else w.isoformat(sep=" "), 10.0, c, "X") for i, (c, w) in enumerate(orders)],
        "order_id bigint, customer_id bigint, order_date string, total_amount double, currency string, "
        "status string")
    rate_df = spark.createDataFrame([(c, r, d.isoformat(sep=" ")) for c, r, d in rates],
                                    "currency string, rate_to_usd double, date string")
    got = sorted(((r.order_id, r.rate_date, r.rate_applied) for r in convert_to_usd_asof(raw, rate_df).collect()),
                 key=repr)
    assert got == model_asof(orders, rates)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=80),
       st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 9)), max_size=12),
       st.sampled_from(["inner", "left", "left_semi", "left_anti"]))
def test_salted_join_equals_plain_join(spark, large_rows, small_rows, how):
    from tidemark.operators import skew_safe_join
    large = spark.createDataFrame(large_rows, "k bigint, v bigint")
    small = spark.createDataFrame(small_rows, "k bigint, w bigint")
    got = skew_safe_join(large, small, ["k"], how, rows_per_task=3)
    want = large.join(small, "k", how)
    cols = sorted(want.columns)
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
