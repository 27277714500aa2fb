"""Global ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.
Here rows are range-partitioned on the sort keys, numbered inside each
partition, and offset by the row counts of the partitions before them; the
per-partition counts are one row per partition, so only they are broadcast.
The numbered rows are checkpointed to the shared folder first, which also
cuts the lineage for later stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.session import shared_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n in ``order``; ``order`` must be a total order."""
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33) + 1
    # Pin the numbering: both uses below must see the same partition layout,
    # even if tasks are retried or the two reads are planned differently.
    shared_dir(df.sparkSession)
    ranged = ranged.withColumn("_local", local).drop("_pos").checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    offsets = bounded_broadcast(offsets.checkpoint(eager=True))  # one row per partition
    return (ranged.join(offsets, "_part")
                  .withColumn(name, F.col("_offset") + F.col("_local"))
                  .drop("_part", "_local", "_offset"))


def equal_groups(rank: Column, total: Column, groups: int) -> Column:
    """Group 1..``groups`` of the row at ``rank`` (1-based) among ``total``
    rows: sizes as equal as possible, larger groups first (as SQL ``ntile``)."""
    size = F.floor(total / groups)
    extra = total - size * groups          # this many groups get one more row
    big_rows = extra * (size + 1)
    in_big = F.floor((rank - 1) / (size + 1)) + 1
    in_small = extra + F.floor((rank - 1 - big_rows) / F.greatest(size, F.lit(1))) + 1
    return F.when(rank <= big_rows, in_big).otherwise(in_small).cast("int")
