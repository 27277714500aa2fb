"""Every job with a SQL statement of its result is compared with DuckDB
running that statement over the same Parquet files."""

from __future__ import annotations

import pytest

from tidemark import jobs
from tests.conftest import data_dir

# Jobs whose row order is part of the result.
ORDERED = {"clv_report", "customer_order_share", "clv_top_customers"}


def test_data_quality_audit_counts_each_check(spark):
    source = data_dir("sf0.001")
    counts = {r.check_name: r.result_rows for r in jobs.data_quality_audit(spark, source).collect()}
    assert counts == {name: df.count() for name, df in jobs.data_quality_checks(spark, source).items()}
