"""Parts that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


LINES_PER_TASK = 200_000


def parts_bought_together(lineitem: DataFrame, least: int = 2, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Pairs of parts that share at least ``least`` orders, more than chance suggests.

    Lift compares the orders with both parts to what independent purchases would
    give.  A part in fewer than ``least`` orders can't be in a pair, so such
    parts leave the baskets before these are paired, and an order is only
    paired with itself.  Orders are dealt to tasks of about ``lines_per_task``
    lines, because their pairs take far more memory than the lines.
    """
    shared_dir(lineitem.sparkSession)
    orders = F.lit(lineitem.select("l_orderkey").distinct().count())
    lines = lineitem.where("l_partkey is not null").select("l_orderkey", "l_partkey").distinct().checkpoint()
    sizes = lines.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).checkpoint()
    tasks = lines.count() // lines_per_task + 1
    kept = lines.join(sizes.select("l_partkey"), "l_partkey").repartition(tasks, "l_orderkey")
    a, b = (kept.select("l_orderkey", F.col("l_partkey").alias(part)) for part in ("part_a", "part_b"))
    pairs = (a.join(b, "l_orderkey").where("part_a < part_b")
              .groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("baskets_together"))
              .where(F.col("baskets_together") >= least))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("l_partkey").alias(f"part_{side}"), F.col("n").alias(f"baskets_{side}")),
                           f"part_{side}")
    together, by_chance = F.col("baskets_together") * orders, F.col("baskets_a") * F.col("baskets_b")
    return (pairs.where(together > by_chance)
                 .select("part_a", "part_b", "baskets_together", "baskets_a", "baskets_b", (together / by_chance).alias("lift")))


PARTS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
     sizes AS (SELECT l_partkey, count(*) AS n FROM lines GROUP BY 1),
     pairs AS (SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, count(*) AS together
               FROM lines a JOIN lines b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey GROUP BY 1, 2)
SELECT part_a, part_b, together AS baskets_together, x.n AS baskets_a, y.n AS baskets_b,
       together * (SELECT count(DISTINCT l_orderkey) FROM lineitem) / (x.n * y.n) AS lift
FROM pairs JOIN sizes x ON x.l_partkey = part_a JOIN sizes y ON y.l_partkey = part_b
WHERE together >= 2 AND together * (SELECT count(DISTINCT l_orderkey) FROM lineitem) > x.n * y.n
"""
