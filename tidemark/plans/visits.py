"""What visitors do: paths from view to purchase, and active users by period."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import day_of
from tidemark.sources.sinks import overwrite_partitions, table_exists

STEPS = ("view", "click", "purchase", "error")
PATH_SCHEMA = "user_id long, path_start long, path_end long, outcome string, views long, clicks long"
MICROS_PER_HOUR = 3_600_000_000
SKETCH_SIZE = 14                        # 2^14 registers: a standard error of 0.8%


def follow_paths(batches: Iterator[pa.RecordBatch], longest: int, latest: int) -> Iterator[pa.RecordBatch]:
    """Paths of ``user_id, ts, event_type`` rows that come user by user in time order.

    Times are microseconds.  One open path is held at a time, however many
    events a user has.
    """
    user = start = None
    views = clicks = 0
    names = [field.split()[0] for field in PATH_SCHEMA.split(", ")]

    def unfinished() -> tuple:
        return user, start, None, "abandoned" if latest - start > longest else "open", views, clicks

    for batch in batches:
        paths = []
        for own, ts, step in zip(*(column.to_pylist() for column in batch.columns)):
            if start is not None and (own != user or ts - start > longest):
                paths.append(unfinished())
                start = None
            user = own
            if start is None:
                if step == "view":
                    start, views, clicks = ts, 1, 0
            elif step == "view":
                views += 1
            elif step == "click":
                clicks += 1
            elif step == "error" or clicks:
                paths.append((user, start, ts, "failed" if step == "error" else "purchased", views, clicks))
                start = None
        yield _path_batch(paths, names)
    if start is not None:
        yield _path_batch([unfinished()], names)


def _path_batch(paths: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*paths)) or [()] * len(names)
    types = [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def event_paths(events: DataFrame, hours: int = 24) -> DataFrame:
    """Each visitor's paths from a first view to an error or to a purchase after a click.

    A path that goes on for more than ``hours`` is abandoned, and the event that
    comes too late can begin the next one.  Identical event rows count once.
    Rows without a time, user or type are left out.

    One shuffle by user serves both the removal of repeated rows and the ordered
    pass, which streams through sorted rows and holds a single path.
    """
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    latest = known.agg(F.max(F.unix_micros(F.col("ts").cast("timestamp")))).first()[0]
    moment = F.unix_micros(F.col("ts").cast("timestamp")).alias("ts")
    steps = (known.where(F.col("event_type").isin(*STEPS)).repartition("user_id").distinct()
                  .select("user_id", moment, "event_id", "event_type")
                  .sortWithinPartitions("user_id", "ts", "event_id", "event_type")
                  .select("user_id", "ts", "event_type"))
    longest = hours * MICROS_PER_HOUR
    paths = steps.mapInArrow(lambda batches: follow_paths(batches, longest, latest or 0), PATH_SCHEMA)
    return paths.select("user_id", *[F.timestamp_micros(F.col(c)).cast("timestamp_ntz").alias(c)
                                     for c in ("path_start", "path_end")], "outcome", "views", "clicks")


def store_daily_users(events: DataFrame, path: str) -> None:
    """Write one summary of the active users for each day of ``events``.

    Days that were stored before are replaced and others are left as they are,
    so a new day needs only its own events.
    """
    daily = (events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
                   .groupBy(day_of("ts").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users")))
    if not table_exists(events.sparkSession, path):
        # A file without rows keeps the table readable while there are no events.
        daily.drop("day").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/day=1970-01-01")
    overwrite_partitions(daily, path, ["day"])


def active_users_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct users of every period between two stored days.

    Summaries are merged to blocks of 1, 2, 4 ... days.  Any period is the union
    of two blocks that may overlap, as a user in both counts once, so each of
    the many periods merges two summaries instead of one for each of its days.
    """
    place = F.row_number().over(Window.orderBy("day")) - 1          # one row for each calendar day
    days = spark.read.parquet(path).withColumn("first", place.cast("int")).checkpoint()
    total = days.count()
    block = days.select(F.lit(0).alias("level"), "first", "users")
    blocks = block
    for level in range(1, total.bit_length()):
        half = 1 << (level - 1)
        later = block.select((F.col("first") - half).alias("first"), F.col("users").alias("later"))
        block = block.join(later, "first").select(F.lit(level).alias("level"), "first",
                                                  F.hll_union("users", "later").alias("users")).checkpoint()
        blocks = blocks.unionByName(block)
    level = F.length(F.bin(F.col("last") - F.col("first") + 1)) - 1
    periods = (days.select("first", F.col("day").alias("from_day"),
                           F.explode(F.sequence("first", F.lit(max(total - 1, 0)))).alias("last"))
                   .withColumn("level", level)
                   .withColumn("second", F.col("last") + 1 - F.pow(F.lit(2), "level").cast("int")))
    ends = days.select(F.col("first").alias("last"), F.col("day").alias("to_day"))
    second = blocks.select("level", F.col("first").alias("second"), F.col("users").alias("second_users"))
    return (periods.join(ends, "last").join(blocks, ["level", "first"]).join(second, ["level", "second"])
                   .select("from_day", "to_day",
                           F.hll_sketch_estimate(F.hll_union("users", "second_users")).cast("double").alias("active_users")))
