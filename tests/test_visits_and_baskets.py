"""Visitor paths, active users, baskets and repeat purchases against plain versions."""

from __future__ import annotations

import datetime as dt
import re
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import baskets, forecast, visits
from tests.conftest import assert_same_rows, data_dir, duck

DAY = dt.datetime(2024, 1, 1)


def plain_paths(events: set[tuple], hours: int) -> list[tuple]:
    """Paths found by looking ahead from every opening view."""
    limit, found = dt.timedelta(hours=hours), []
    latest = max(e[1] for e in events)
    for user in {e[2] for e in events}:
        own = sorted((e for e in events if e[2] == user), key=lambda e: (e[1], e[0], e[3]))
        at = 0
        while at < len(own):
            if own[at][3] != "view":
                at += 1
                continue
            start, inside, end = own[at][1], [], None
            while at < len(own) and own[at][1] - start <= limit and end is None:
                inside.append(own[at][3])
                if own[at][3] == "error" or (own[at][3] == "purchase" and "click" in inside):
                    end = own[at][1]
                at += 1
            outcome = ("failed" if inside[-1] == "error" else "purchased") if end else (
                "abandoned" if latest - start > limit else "open")
            found.append((user, start, end, outcome, inside.count("view"), inside.count("click")))
    return found


def test_event_paths_equal_a_search_per_user(spark):
    rng = random.Random(4)
    kinds = ["view", "click", "purchase", "error", "signup", "View"]
    rows = [(rng.randrange(40), DAY + dt.timedelta(minutes=30 * rng.randrange(300)), rng.randrange(5), rng.choice(kinds))
            for _ in range(700)]
    odd = [(1, None, 1, "view"), (2, DAY, None, "view"), (3, DAY, 1, None)]
    frame = spark.createDataFrame(rows + rows[:50] + odd, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    for hours in (2, 24):
        got = [tuple(r) for r in visits.event_paths(frame, hours).collect()]
        assert sorted(got, key=repr) == sorted(plain_paths(set(rows), hours), key=repr)
    assert visits.event_paths(frame.limit(0)).collect() == []


def test_active_users_are_close_for_every_period(spark):
    source = data_dir("sf0.01")
    exact = {(a, b): n for a, b, n in duckdb.sql(f"""
        WITH e AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id FROM '{source}/events.parquet'
                   WHERE ts IS NOT NULL AND user_id IS NOT NULL), d AS (SELECT DISTINCT day FROM e)
        SELECT a.day, b.day, (SELECT count(DISTINCT user_id) FROM e WHERE e.day BETWEEN a.day AND b.day)
        FROM d a JOIN d b ON a.day <= b.day""").fetchall()}
    got = {(r.from_day, r.to_day): r.active_users for r in jobs.active_users_any_period(spark, source).collect()}
    assert got.keys() == exact.keys() and len(got) > 100
    assert all(abs(got[period] / n - 1) < 0.05 for period, n in exact.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_baskets_and_repurchases_equal_their_sql(spark, folder):
    con = duck(data_dir(folder))
    con.execute(f"CREATE VIEW lineitem AS SELECT * FROM read_parquet('{data_dir(folder)}/lineitem.parquet')")
    assert_same_rows(jobs.parts_bought_together(spark, data_dir(folder)), con, baskets.PARTS_BOUGHT_TOGETHER_SQL)
    assert_same_rows(jobs.repurchase_survival(spark, data_dir(folder)), con, forecast.REPURCHASE_SURVIVAL_SQL)


def test_survival_equals_a_curve_by_hand(spark):
    days = {1: [0, 10], 2: [0, 20], 3: [0], 4: [5, 5], 5: [90]}
    rows = [(customer * 10 + i, customer, str((DAY + dt.timedelta(days=day)).date()), 5.0)
            for customer, own in days.items() for i, day in enumerate(own)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date string, total_amount double")
    got = {r.days: (r.at_risk, r.repurchased, r.censored, round(r.not_yet_share, 6))
           for r in forecast.repurchase_survival(orders.union(orders)).collect()}
    # Customer 4 is back on the same day, customer 5 began on the last day, customer 3 never came back.
    assert got == {0: (5, 1, 1, 0.8), 10: (3, 1, 0, round(0.8 * 2 / 3, 6)), 20: (2, 1, 0, round(0.8 / 3, 6)),
                   90: (1, 0, 1, round(0.8 / 3, 6))}
    assert forecast.repurchase_survival(orders.where(F.lit(False))).collect() == []


def test_orders_are_dealt_to_tasks_by_their_lines(spark):
    lines = spark.createDataFrame([(order, part) for order in range(4) for part in ((1, 2) if order < 2 else (3, 4))],
                                  "l_orderkey long, l_partkey long")
    pairs = baskets.parts_bought_together(lines, lines_per_task=2)
    plan = pairs._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(l_orderkey#\d+L, 5\), REPARTITION_BY_NUM", plan)
    assert sorted(map(tuple, pairs.collect())) == [(1, 2, 2, 2, 2, 2.0), (3, 4, 2, 2, 2, 2.0)]
