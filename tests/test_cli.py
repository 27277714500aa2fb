"""The command-line runner uses the running session and writes results."""

from __future__ import annotations

import os
import tempfile

from tidemark.cli import job_names, main
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "clv_report" in listed and "etl_end_to_end" in listed


def test_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-cli-"), "report")
    assert main(["audit_customer_summary", data_dir("sf0.001"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_customers > 0
