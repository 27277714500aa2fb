"""Identity resolution against a brute-force union-find (values made up)."""

from __future__ import annotations

import re
import unicodedata

import pytest

from tidemark.operators import components as steps
from tidemark.operators.components import connected_components
from tidemark.plans.customers import clean_customers
from tidemark.plans.identity import identity_resolution_components, person_lifetime_value
from tidemark.sources import read_customers
from tidemark.sources.sinks import replace_table
from tests.conftest import data_dir


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cid, email, phone in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = email.strip().lower()
            if e and e != "unknown@domain.com":
                keys.append("e" + e)
        if phone is not None:
            digits = "".join(ch for ch in phone if unicodedata.category(ch) == "Nd")
            if len(digits) >= 10:
                keys.append("p" + digits)
        for k in keys:
            if k in owner:
                union(cid, owner[k])
            else:
                owner[k] = cid
    comp = {cid: find(cid) for cid in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {cid: (c, size[c]) for cid, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_union_find(spark, folder):
    raw = read_customers(spark, data_dir(folder))
    want = brute_force([(r.customer_id, r.email, r.phone) for r in raw.collect()])
    got = {r.customer_id: (r.component_id, r.component_size)
           for r in identity_resolution_components(raw).collect()}
    assert got == want


def test_long_chain_and_hot_key(spark):
    # a chain 1-2-3-...-40 through alternating made-up emails and phones,
    # plus 300 ids sharing one phone number
    rows = []
    for i in range(1, 41):
        rows.append((i, f"chain{i // 2}@x.test", f"555000{(i + 1) // 2:04d}"))
    rows += [(1000 + i, None, "9998887777") for i in range(300)]
    rows += [(5000, None, None), (None, "chain1@x.test", None)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone string")
    got = {r.customer_id: (r.component_id, r.component_size) for r in identity_resolution_components(df).collect()}
    assert got == brute_force(rows)
    assert got[40] == (1, 40) and got[1299] == (1000, 300) and got[5000] == (5000, 1)


def test_person_lifetime_value_sums_each_component(spark):
    from decimal import Decimal, ROUND_HALF_UP

    from tidemark import jobs
    from tidemark.plans.reports import CLV_REPORT_SQL
    from tests.conftest import duck
    source = data_dir("sf0.01")
    raw = read_customers(spark, source)
    comp = brute_force([(r.customer_id, r.email, r.phone) for r in raw.collect()])
    con = duck(source)
    clv = con.execute(CLV_REPORT_SQL.replace("CAST(ROUND(v, 2) AS DOUBLE) AS lifetime_value_usd",
                                             "v AS lifetime_value_usd")).fetchall()
    want = {}
    for cid, _, n, v, _ in clv:
        if cid is None:
            continue
        person = comp[cid][0]
        ids, orders, value = want.get(person, (0, 0, None))
        value = v if value is None else (value if v is None else value + v)
        want[person] = (ids + 1, orders + n, value)
    got = {r.person_id: (r.customer_ids, r.total_orders_placed, r.lifetime_value_usd)
           for r in jobs.person_lifetime_value(spark, source).collect()}
    assert set(got) == set(want)
    for person, (ids, orders, value) in want.items():
        rounded = None if value is None else float(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[person] == (ids, orders, rounded), person


def test_size_estimate_stays_small_over_many_rounds(spark):
    # a chain of 60 customers, each sharing a key with the next one (made up)
    links = spark.range(60).selectExpr("id AS node", "explode(array(id, id + 1)) AS key")
    components = connected_components(links.select("node"), links)
    assert {row["component"] for row in components.collect()} == {0}
    assert components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 63


def test_rounds_grow_slowly_with_the_length_of_a_chain(spark, monkeypatch):
    # customers 0, 59, 58, ..., 1, each sharing a key with the next one (made up):
    # the smallest id lies at one end, the next smallest at the other
    tables = []
    monkeypatch.setattr(steps, "replace_table", lambda df, path: (tables.append(path), replace_table(df, path)))
    links = spark.range(60).selectExpr("(60 - id) % 60 AS node", "explode(array(id, id + 1)) AS key")
    components = connected_components(links.select("node"), links)
    assert {row["component"] for row in components.collect()} == {0} and components.count() == 60
    assert len(tables) <= 30


def test_large_picks_are_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_PICKS", 3)
    # two chains of customers that share keys (made up)
    links = spark.range(20).where("id != 12").selectExpr("id AS node", "explode(array(id, id + 1)) AS key")
    found = connected_components(spark.range(20).toDF("node"), links).collect()
    assert {row["node"]: row["component"] for row in found} == {
        i: 0 if i < 12 else 12 if i == 12 else 13 for i in range(20)}


def test_customers_are_never_broadcast_by_their_estimated_size(spark, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_PICKS", 3)
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(steps, "replace_table", lambda df, path: replace_table(planned(df), path))
    # a chain of customers that share phone numbers (made up), small enough for Spark to broadcast
    raw = spark.range(20).selectExpr("id AS customer_id", "CAST(NULL AS STRING) AS email",
                                     "explode(array(5550000000 + id, 5550000001 + id)) AS number",
                                     "'2024-01-01' AS signup_date", "'Ann' AS full_name")
    raw = raw.withColumn("phone", raw["number"].cast("string")).drop("number")
    fact = spark.range(20).selectExpr("id AS order_id", "id AS customer_id", "CAST(1 AS DOUBLE) AS usd_amount")
    persons = planned(person_lifetime_value(raw, clean_customers(raw), fact))
    assert [(p.person_id, p.customer_ids, p.lifetime_value_usd) for p in persons.collect()] == [(0, 20, 20.0)]
    joins = re.findall(r"(\w+Join) \[[^\]]*_salt", "\n".join(plans))
    assert len(joins) >= 5 and set(joins) == {"SortMergeJoin"}
