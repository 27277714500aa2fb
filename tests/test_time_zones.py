"""Jobs that use ingestion instants give the same result whatever the
session time zone is."""

from __future__ import annotations

import pytest

from tidemark import jobs
from tests.conftest import data_dir, normalise

ZONE_SENSITIVE = ["late_orders_report", "stream_order_quality_counts", "order_status_transitions",
                  "customer_snapshot_as_of", "replace_fact_months", "approx_distinct_customers_by_month",
                  "status_by_month", "daily_revenue_usd"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_another_session_zone(spark, name):
    source = data_dir("sf0.001")
    job = getattr(jobs, name)
    want = normalise([tuple(r) for r in job(spark, source).collect()])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        got = normalise([tuple(r) for r in job(spark, source).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == want
