"""Jobs that write: ETL reruns, in-place merges, resumable appends, atomic
publication and restartable streams (all input values made up)."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.plans import customer_history as history, etl, maintenance, order_versions
from tidemark.plans.customers import clean_customers
from tidemark.plans.orders import clean_orders
from tidemark.session import new_output_dir
from tests.conftest import data_dir
from tests.test_cleaning import customers, orders, rates


def rows(df):
    """Rows as sorted tuples, NaN replaced by a marker so equal rows compare equal."""
    def fix(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(fix(v) for v in r) for r in df.collect()), key=repr)


def test_etl_rerun_replaces_both_tables_and_counts(spark):
    target = new_output_dir(spark, "test_etl")
    c = customers(spark, [(1, "A", None, "1", "2023-01-01"), (1, "B", "b@x.test", "2", "2023-02-01"),
                          (2, "C", None, None, None)])
    o = orders(spark, [(1, 1, "2023-05-01", 10.0, "EUR", "X"), (2, 1, "2023-05-01", -1.0, "EUR", "X"),
                       (3, 2, "2023-05-01", None, "USD", "X")])
    r = rates(spark, [("EUR", 1.5, "2023-05-01"), ("EUR", 2.0, "2023-05-01")])
    metrics = {(m.step, m.metric): m.value for m in etl.run_etl(spark, c, o, r, target).collect()}
    assert metrics == {
        ("extract", "customers_read"): 3, ("extract", "orders_read"): 3, ("extract", "rates_read"): 2,
        ("transform_customers", "duplicates_removed"): 1, ("transform_customers", "emails_filled"): 1,
        ("transform_orders", "orders_filtered"): 2, ("transform_orders", "orders_remaining"): 1,
        ("transform_orders", "rates_defaulted"): 0, ("load", "dim_rows_written"): 2,
        ("load", "fact_rows_written"): 2}
    lazy = {(m.step, m.metric): m.value for m in etl.etl_run_metrics(c, o, r).collect()}
    assert lazy == metrics
    etl.run_etl(spark, c.where("customer_id = 2"), o.limit(0), r, target)
    paths = etl.star_paths(target)
    assert spark.read.parquet(paths["dim_customers"]).count() == 1
    assert spark.read.parquet(paths["fct_orders"]).count() == 0


def test_customer_merges_are_idempotent_and_order_free(spark):
    raw = customers(spark, [(1, "A", None, "1", "2023-01-01"), (1, "B", "b@x.test", "2", "2023-02-01"),
                            (2, "C", None, None, None), (None, "N", "n@x.test", None, "2020-01-01"),
                            (2, "D", "d@x.test", None, "2019-01-01")])
    first, second = raw.where("full_name in ('A', 'C', 'N')"), raw.where("full_name in ('B', 'D')")
    want = rows(clean_customers(raw))
    for batches in ((first, second), (second, first), (first, second, second, first)):
        root = new_output_dir(spark, "test_upsert")
        for i, batch in enumerate(batches):
            history.upsert_customers(spark, f"{root}/state", batch, f"{root}/staging/{i}", buckets=4)
        assert rows(history.read_dimension(spark, f"{root}/state").select(*clean_customers(raw).columns)) == want


def test_order_versions_keep_latest_and_drop_invalid_latest(spark):
    base = "order_id bigint, customer_id bigint, order_date string, total_amount double, currency string, " \
           "status string, ingested_at timestamp"
    import datetime as dt
    t = [dt.datetime(2023, 1, d) for d in range(1, 5)]
    raw = spark.createDataFrame([
        (1, 1, "2023-01-01", 10.0, "USD", "PENDING", t[0]), (1, 1, "2023-01-01", 10.0, "USD", "COMPLETED", t[1]),
        (2, 1, "2023-01-01", 10.0, "USD", "PENDING", t[0]), (2, 1, "2023-01-01", -10.0, "USD", "REFUNDED", t[2]),
        (None, 1, "2023-01-01", 5.0, "USD", "X", t[3])], base)
    late_first = raw.where(F.col("ingested_at") >= t[1])
    early = raw.where(F.col("ingested_at") < t[1])
    root = new_output_dir(spark, "test_versions")
    for i, batch in enumerate((late_first, early, early)):
        order_versions.upsert_order_versions(spark, f"{root}/fact", batch, rates(spark, []),
                                             f"{root}/staging/{i}", buckets=4)
    fact = order_versions.read_fact(spark, f"{root}/fact")
    assert [(r.order_id, r.status) for r in fact.collect()] == [(1, "COMPLETED")]
    assert fact.columns == ["order_id", "customer_id", "order_date", "total_amount", "currency", "status",
                            "ingested_at", "usd_amount"]


def test_incremental_append_resumes_without_loss_or_repeats(spark):
    source = data_dir("sf0.001")
    from tidemark.sources import read_orders, read_rates
    raw, r = read_orders(spark, source), read_rates(spark, source)
    root = new_output_dir(spark, "test_append")
    assert maintenance.append_orders_by_ingestion_day(spark, raw, r, f"{root}/f", f"{root}/p",
                                                      days_per_batch=200, stop_after=2) == 2
    maintenance.append_orders_by_ingestion_day(spark, raw, r, f"{root}/f", f"{root}/p", days_per_batch=200)
    assert maintenance.append_orders_by_ingestion_day(spark, raw, r, f"{root}/f", f"{root}/p") == 0
    assert rows(maintenance.read_appended_fact(spark, f"{root}/f")) == rows(clean_orders(raw, r))


def test_incremental_append_loads_orders_that_arrive_later_on_the_last_day(spark):
    root = new_output_dir(spark, "test_append_later")
    raw = orders(spark, [(i, 1, "2023-01-01", 5.0, "EUR", "X") for i in range(6)]).withColumn(
        "ingested_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("order_id") * 43_200))
    r = rates(spark, [("EUR", 2.0, "2023-01-01")])

    def load(feed, **options):
        ran = maintenance.append_orders_by_ingestion_day(spark, feed, r, f"{root}/f", f"{root}/p", **options)
        return ran, rows(maintenance.read_appended_fact(spark, f"{root}/f"))

    assert load(raw.limit(0)) == (0, [])
    for arrived in (1, 2, 3, 4, 6):
        part = raw.where(F.col("order_id") < arrived)
        assert load(part, days_per_batch=1 + arrived % 2)[1] == rows(clean_orders(part, r))
    assert load(raw)[0] == 0


def test_failed_publish_leaves_readers_on_the_previous_pair(spark):
    root = new_output_dir(spark, "test_publish")
    old_dim = customers(spark, [(1, "A", None, None, None)])
    old_fact = orders(spark, [(1, 1, "2023-01-01", 1.0, "USD", "X")])
    maintenance.publish_star_schema(spark, root, {"dim": old_dim, "fact": old_fact}, "v1")

    class Boom(RuntimeError):
        pass

    def exploding():
        raise Boom("fact build failed")

    with pytest.raises(Boom):
        _publish_with_failure(spark, root, customers(spark, []), exploding)
    assert maintenance.committed_version(spark, root) == "v1"
    assert maintenance.read_published(spark, root, "dim").count() == 1
    assert maintenance.read_published(spark, root, "fact").count() == 1


def _publish_with_failure(spark, root, dim, fail):
    """Publish a new dimension, then fail before the fact is written."""

    class Failing(dict):
        def items(self):
            yield "dim", dim
            fail()

    maintenance.publish_star_schema(spark, root, Failing(), "v2")


def test_history_merges_equal_full_history_in_any_order(spark):
    import datetime as dt
    base = "customer_id bigint, full_name string, email string, phone string, signup_date string, " \
           "ingested_at timestamp"
    t = [dt.datetime(2023, 1, d) for d in range(1, 8)]
    raw = spark.createDataFrame([
        (1, "A", None, "555-0100", "2023-01-01", t[0]), (1, "A", None, "5550100", "2023-01-01", t[1]),
        (1, "A", "a@x.test", "5550100", "2023-01-01", t[2]), (1, "A", None, "5550100", "2023-01-01", t[4]),
        (2, "B", "b@x.test", None, "x", t[1]), (2, "B", "b@x.test", None, None, t[3]),
        (None, "N", None, None, None, t[0])], base)
    want = rows(history.customer_scd2_history(raw))
    early, late = raw.where(F.col("ingested_at") < t[2]), raw.where(F.col("ingested_at") >= t[2])
    for batches in ((early, late), (late, early), (early, late, late, early)):
        root = new_output_dir(spark, "test_history")
        for i, batch in enumerate(batches):
            history.apply_history_batch(spark, f"{root}/h", batch, f"{root}/s/{i}", buckets=4)
        assert rows(history.read_history(spark, f"{root}/h")) == want
    versions = {(r.customer_id, r.valid_from): r for r in history.customer_scd2_history(raw).collect()}
    assert sorted(k for k in versions if k[0] == 1) == [(1, t[0]), (1, t[2]), (1, t[4])]
    assert versions[(1, t[0])].valid_to == t[2] and versions[(1, t[4])].is_current


def test_etl_fails_before_writing_when_a_column_is_missing(spark):
    import os

    from tidemark import jobs
    from tidemark.sources.tables import SchemaError
    # a made-up source folder whose customer feed lacks the phone column
    source = new_output_dir(spark, "test_bad_source")
    customers(spark, [(1, "A", None, None, "2023-01-01")]).drop("phone").write.parquet(f"{source}/raw_customers.parquet")
    orders(spark, [(1, 1, "2023-01-01", 1.0, "USD", "X")]).write.parquet(f"{source}/raw_orders.parquet")
    rates(spark, []).write.parquet(f"{source}/exchange_rates.parquet")
    out_root = new_output_dir(spark, "probe").rsplit("/tidemark-out/", 1)[0] + "/tidemark-out/star_schema"
    before = set(os.listdir(out_root.replace("file:", ""))) if os.path.exists(out_root.replace("file:", "")) else set()
    with pytest.raises(SchemaError, match="phone"):
        jobs.etl_end_to_end(spark, source)
    after = set(os.listdir(out_root.replace("file:", ""))) if os.path.exists(out_root.replace("file:", "")) else set()
    assert after == before


def test_merge_resumes_from_a_complete_staged_result(spark):
    from tidemark.sources.sinks import merge_into, stage_merge
    raw = customers(spark, [(1, "A", None, "1", "2023-01-01"), (1, "B", "b@x.test", "2", "2023-02-01"),
                            (2, "C", None, None, None), (3, "D", "d@x.test", None, "2022-01-01")])
    first, second = raw.where("full_name in ('A', 'C')"), raw.where("full_name in ('B', 'D')")
    root = new_output_dir(spark, "test_resume")
    table, staging = f"{root}/dim", f"{root}/staging/1"
    history.upsert_customers(spark, table, first, f"{root}/staging/0", buckets=4)

    combine = history.merge_customer_records
    # an attempt that staged its result and died before replacing the buckets
    stage_merge(spark, table, second, ["customer_id"], combine, staging, buckets=4)
    merge_into(spark, table, second, ["customer_id"], combine, staging, buckets=4)
    merge_into(spark, table, second, ["customer_id"], combine, staging, buckets=4)
    want = rows(clean_customers(raw))
    assert rows(history.read_dimension(spark, table).select(*clean_customers(raw).columns)) == want


def test_merge_refuses_a_different_bucket_layout(spark):
    raw = customers(spark, [(1, "A", None, "1", "2023-01-01"), (2, "B", None, None, None)])
    root = new_output_dir(spark, "test_layout")
    history.upsert_customers(spark, f"{root}/dim", raw, f"{root}/s0", buckets=4)
    assert history.read_dimension(spark, f"{root}/dim").count() == 2
    with pytest.raises(ValueError, match="4 buckets"):
        history.upsert_customers(spark, f"{root}/dim", raw, f"{root}/s1", buckets=8)


@pytest.mark.parametrize("job, expected", [
    ("stream_clv_totals", [(1, 1, 20.0), (2, 1, 10.0)]),
    ("stream_dedup_orders", "scan_orders"),
    ("stream_customers_to_dimension", "clean_customers"),
    ("stream_orders_to_fact", "clean_orders"),
    ("stream_order_quality_counts", [(datetime.date(2023, 5, 2), 2, 0, 0, 0, 0, 0)]),
])
def test_streaming_jobs_read_a_feed_stored_as_a_folder(spark, job, expected):
    from tidemark import jobs
    source, day = new_output_dir(spark, "test_folder_feed"), F.lit(datetime.datetime(2023, 5, 2))
    feeds = {"raw_customers": customers(spark, [(1, "A", None, "1", "2023-01-01"), (2, "B", "b@x.test", "2", None)]),
             "raw_orders": orders(spark, [(1, 1, "2023-05-01", 10.0, "EUR", "X"), (2, 2, "2023-05-01", 5.0, "EUR", "X")])}
    for name, feed in feeds.items():
        (feed.drop("ingested_at").withColumn("ingested_at", day).repartition(2)
             .write.parquet(f"{source}/{name}.parquet"))
    rates(spark, [("EUR", 2.0, "2023-05-01")]).write.parquet(f"{source}/exchange_rates.parquet")
    got = getattr(jobs, job)(spark, source)
    if isinstance(expected, str):
        want = getattr(jobs, expected)(spark, source)
        got, expected = got.select(*want.columns), rows(want)
    assert rows(got) == expected
