"""Reusable operators: skew-safe join, global rank, equal groups, schemas."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import skew_safe_join
from tidemark.operators.ranking import equal_groups, global_row_number
from tidemark.sources.tables import ORDERS, SchemaError, validate_schema


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_equals_plain_join(spark, how):
    # key 7 is hot: far above rows_per_task, so it is split over many buckets
    large = spark.createDataFrame(
        [(i, 7) for i in range(400)] + [(1000 + i, i % 5) for i in range(50)] + [(9999, None), (9998, 42)],
        "id bigint, k bigint")
    small = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (None, "n")], "k bigint, v string")
    got = skew_safe_join(large, small, ["k"], how, rows_per_task=30)
    want = large.join(small, "k", how)
    cols = sorted(want.columns)
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_global_row_number_matches_a_single_window(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(500)], "g bigint, id bigint").repartition(7)
    order = [F.col("g").desc(), F.col("id").asc()]
    got = {r.id: r.rn for r in global_row_number(df, order, "rn").collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


@pytest.mark.parametrize("n", [1, 4, 5, 13, 100])
def test_equal_groups_matches_ntile(spark, n):
    df = spark.createDataFrame([(i,) for i in range(1, n + 1)], "r bigint")
    got = df.select("r", equal_groups(F.col("r"), F.lit(n), 5).alias("g"),
                    F.ntile(5).over(Window.orderBy("r")).alias("t")).collect()
    assert all(row.g == row.t for row in got)


def test_missing_and_mistyped_columns_fail_with_their_name(spark):
    missing = spark.createDataFrame([(1, 2)], "order_id bigint, customer_id bigint")
    with pytest.raises(SchemaError, match="order_date"):
        validate_schema(missing, ORDERS, "raw_orders")
    mistyped = spark.createDataFrame([(1, 2, "d", "x", "c", "s")],
                                     "order_id bigint, customer_id bigint, order_date string, "
                                     "total_amount string, currency string, status string")
    with pytest.raises(SchemaError, match="total_amount"):
        validate_schema(mistyped, ORDERS, "raw_orders")


def test_extra_columns_pass_and_ints_widen(spark):
    df = spark.createDataFrame([(1, 2, "d", 1.0, "c", "s", "extra")],
                               "order_id int, customer_id int, order_date string, total_amount double, "
                               "currency string, status string, note string")
    out = validate_schema(df, ORDERS, "raw_orders")
    assert out.columns[-1] == "note"
    assert dict(out.dtypes)["order_id"] == "bigint"


def test_lookup_above_the_bound_is_joined_by_shuffle_with_same_rows(spark):
    import contextlib
    import io

    from tidemark.plans.orders import clean_orders
    from tidemark.sources import read_orders, read_rates
    from tests.conftest import data_dir
    source = data_dir("odd")
    o, r = read_orders(spark, source), read_rates(spark, source)
    want = sorted(map(tuple, clean_orders(o, r).collect()), key=repr)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = clean_orders(o, r, max_broadcast_rows=10)
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            large.explain()
        assert "SortMergeJoin" in buffer.getvalue()
        assert sorted(map(tuple, large.collect()), key=repr) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
