"""The estimates stay within their stated error bounds of exact answers."""

from __future__ import annotations

import math

import pytest

from tidemark import jobs
from tidemark.functions.dates import iso_parse_sql
from tidemark.plans.orders import CLEAN_ORDERS_SQL
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, folder):
    source = data_dir(folder)
    got = {r.order_month: r.approx_customers
           for r in jobs.approx_distinct_customers_by_month(spark, source).collect()}
    exact = dict(duck(source).execute(
        f"SELECT strftime({iso_parse_sql('order_date')}, '%Y-%m'), COUNT(DISTINCT customer_id) "
        "FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_one_percent(spark, folder):
    source = data_dir(folder)
    got = {r.currency: r for r in jobs.approx_order_amount_quantiles(spark, source).collect()}
    con = duck(source)
    groups = con.execute(f"WITH fact AS ({CLEAN_ORDERS_SQL}) SELECT currency, list(usd_amount ORDER BY usd_amount) "
                         "FROM fact GROUP BY currency").fetchall()
    assert len(got) == len(groups)
    for currency, values in groups:
        row = got[currency]
        assert row.fact_rows == len(values)
        for q, est in ((0.5, row.p50_usd), (0.9, row.p90_usd), (0.99, row.p99_usd)):
            exact = values[max(1, math.ceil(q * len(values))) - 1]
            assert abs(est - exact) <= 0.01 * abs(exact), (currency, q, est, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_customers_bounds(spark, folder):
    source = data_dir(folder)
    got = {r.customer_id: r for r in jobs.approx_heavy_customers(spark, source).collect()}
    con = duck(source)
    total = con.execute("SELECT COUNT(*) FROM raw_orders").fetchone()[0]
    counts = dict(con.execute("SELECT customer_id, COUNT(*) FROM raw_orders WHERE customer_id IS NOT NULL "
                              "GROUP BY 1").fetchall())
    for cid, n in counts.items():
        if n >= 0.01 * total:
            assert cid in got, cid
        if n < 0.005 * total:
            assert cid not in got, cid
    for cid, row in got.items():
        assert abs(row.est_rows - counts[cid]) <= 0.001 * total
        assert math.isclose(row.est_share, row.est_rows / total)


def test_heavy_hitters_on_tiny_capacity(spark):
    """With a capacity far below the number of keys the summary must still
    find the hot key and respect the error bound."""
    from tidemark.operators.sketches import heavy_hitters
    rows = [(1,)] * 300 + [(k,) for k in range(2, 702)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "customer_id bigint").repartition(4)
    got = {r.customer_id: r.est_rows for r in heavy_hitters(df, "customer_id", 0.2, 0.05).collect()}
    assert set(got) == {1}
    assert abs(got[1] - 300) <= 0.05 * len(rows)
