"""Command-line runner: ``python -m tidemark JOB SOURCE_DIR [--output DIR | --show N]``.

Runs one job of :mod:`tidemark.jobs` over the feeds in ``SOURCE_DIR`` and
either writes its result as Parquet to ``--output`` or prints the first rows.
Under ``spark-submit`` the session comes from the submit settings; run
directly, a local session is created.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tidemark import jobs
from tidemark.session import RECOMMENDED_CONF, build_session


def job_names() -> list[str]:
    """Every job runnable from the command line."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name != "data_quality_checks")


def _session(master: str | None) -> SparkSession:
    """The running session, the one ``spark-submit`` configured, or a local one."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if master is None and SparkConf().contains("spark.master"):
        builder = SparkSession.builder
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        return builder.getOrCreate()
    return build_session(master or "local[*]")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job to run; see --list")
    parser.add_argument("source_dir", help="folder with raw_customers, raw_orders and exchange_rates Parquet")
    parser.add_argument("--target", help="folder for the tables that a load, ETL or audit job writes")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master when no session is running")
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return 0
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.target and "target_dir" not in list(inspect.signature(job).parameters)[2:]:
        parser.error(f"{args.job} takes no --target")
    spark = _session(args.master)
    result = job(spark, args.source_dir, **({"target_dir": args.target} if args.target else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: wrote {args.output}")
    else:
        result.show(args.show, truncate=False)
    return 0
