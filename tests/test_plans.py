"""Physical plan shape of the main jobs, read from ``explain()``."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark import jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def test_fact_build_is_one_map_only_stage_with_a_broadcast(spark, source):
    plan = plan_text(jobs.clean_orders(spark, source))
    assert "BroadcastHashJoin" in plan
    shuffles = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert not shuffles, shuffles


def test_filters_and_columns_reach_the_scan(spark, source):
    plan = plan_text(jobs.audit_missing_currency(spark, source))
    assert "PushedFilters: [Or(IsNull(currency),EqualTo(currency,))]" in plan
    plan = plan_text(jobs.daily_revenue_usd(spark, source))
    assert "ReadSchema: struct<order_date:string,total_amount:double,currency:string>" in plan


def test_latest_record_uses_a_window_group_limit(spark, source):
    assert "WindowGroupLimit" in plan_text(jobs.clean_customers(spark, source))


def test_clv_aggregates_orders_before_the_join(spark, source):
    plan = plan_text(jobs.clv_report(spark, source))
    assert "partial_count" in plan and "partial_sum" in plan


@pytest.mark.parametrize("name", ["clean_customers", "clean_orders", "clv_report", "audit_orders_before_signup",
                                  "cohort_revenue_matrix", "convert_to_usd_asof", "rfm_segments"])
def test_no_python_udf_in_core_jobs(spark, source, name):
    plan = plan_text(getattr(jobs, name)(spark, source))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


READ_ONLY_JOBS = [
    "clean_customers", "clean_orders", "clv_report", "clv_top_customers", "clv_by_cohort", "order_count_histogram",
    "repeat_purchase_rate_by_cohort", "customers_without_orders", "reconcile_report_to_fact",
    "email_domain_distribution", "days_to_first_order", "cohort_revenue_matrix", "daily_revenue_usd",
    "monthly_revenue_by_currency", "monthly_active_customers", "first_last_order_per_customer",
    "rolling_30d_revenue", "status_by_month", "customer_order_share", "late_orders_report",
    "audit_duplicate_keys", "audit_duplicate_rows", "audit_orphan_orders", "audit_orders_before_signup",
    "audit_status_distribution", "audit_duplicate_conflicts", "audit_shared_contacts", "audit_nonstandard_codes",
    "audit_rate_duplicates", "audit_rate_quality", "audit_unparseable_dates", "audit_rate_coverage",
    "convert_to_usd_asof", "approx_distinct_customers_by_month", "approx_order_amount_quantiles",
    "etl_run_metrics", "customer_snapshot_as_of", "order_status_transitions", "rate_gap_days",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_nested_loop_or_cartesian_join(spark, source, name):
    plan = plan_text(getattr(jobs, name)(spark, source))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name, key, descending", [
    ("audit_duplicate_keys", "occurrence_count", True),
    ("audit_duplicate_rows", "customer_id", False),
    ("audit_invalid_amounts", "total_amount", False),
    ("audit_orders_before_signup", "days_before_signup", True),
    ("audit_status_distribution", "order_count", True),
])
def test_sorted_outputs_come_back_in_order(spark, source, name, key, descending):
    values = [r[key] for r in getattr(jobs, name)(spark, source).collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=descending)
    if descending and None in values:
        assert values[values.index(None):] == [None] * (len(values) - values.index(None))
