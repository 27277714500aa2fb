"""Connected components of nodes linked through shared keys.

Nodes that share a key (an email, a phone number) are linked, and components
are the transitive closure.  Every key links its nodes to the smallest one, so
a key shared by a million nodes costs a million rows and never the pairs
between them.

The graph then shrinks round by round:

1. every node picks, among itself and its neighbours, the one that comes first
   in an order drawn anew for the round;
2. every link moves to the picks of its two ends, and links within one pick go.

On average a fixed share of the nodes goes in each round, also in long chains,
so the number of rounds grows with the logarithm of the nodes and all rounds
together cost little more than the first.  Following the picks from the first
round to the last leads every node to its component, named by its smallest node.

Every round stores its picks and links as tables in the shared folder, so the
lineage stays one round long and Spark plans by their size on disk.  Picks of
at most ``MAX_BROADCAST_PICKS`` nodes are broadcast; every other table is joined
by shuffle and does not pass through the driver, however small Spark estimates
it.  These joins are skew-safe because one node may hold a large share of all
links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import skew_safe_join
from tidemark.session import new_output_dir
from tidemark.sources.sinks import replace_table

MAX_BROADCAST_PICKS = 100_000


def _picks(links: DataFrame, turn: int) -> DataFrame:
    """``(node, pick)`` for every node that has a link."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("end"))
    place, own = F.xxhash64("other", F.lit(turn)), F.xxhash64("node", F.lit(turn))
    return (ends.select("end.*").groupBy("node")
                .agg(F.min_by("other", place).alias("other"), F.min(place).alias("place"))
                .select("node", F.when(own < F.col("place"), F.col("node")).otherwise(F.col("other")).alias("pick")))


def _follow(rows: DataFrame, column: str, picks: DataFrame, count: int, count_from: DataFrame) -> DataFrame:
    """``rows`` with the pick of ``column`` in its place, where there is one.

    ``picks`` has ``count`` rows; ``count_from`` is as for the skew-safe join.
    """
    picks = picks.select(F.col("node").alias(column), F.col("pick").alias("_pick"))
    joined = (rows.join(F.broadcast(picks), column, "left") if count <= MAX_BROADCAST_PICKS
              else skew_safe_join(rows, picks, [column], "left", count_from=count_from, shuffle=True))
    return joined.withColumn(column, F.coalesce("_pick", column)).drop("_pick")


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """Return ``(node, component)``: the smallest node of each node's component.

    ``nodes`` lists every node (one column ``node``); ``memberships`` holds
    ``(node, key)`` rows.  Nodes without memberships are their own component.
    """
    spark = nodes.sparkSession
    root = new_output_dir(spark, "connected_components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        replace_table(df, f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    pairs = stored(memberships.select(F.col(node).alias("a"), F.col(key).alias("key"))
                              .where("a is not null and key is not null").distinct(), "pairs")
    smallest = pairs.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("_last")).where("b < _last").drop("_last")
    links = stored(skew_safe_join(pairs, smallest, ["key"], shuffle=True)
                   .select("a", "b").where("a != b").distinct(), "links0")
    rounds = []
    while True:
        picks = stored(_picks(links, len(rounds)), f"picks{len(rounds)}")
        count = picks.count()
        if count == 0:
            break
        rounds.append((picks, count))
        moved = _follow(_follow(links, "a", picks, count, links), "b", picks, count, links).where("a != b")
        links = stored(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       f"links{len(rounds)}")
    found = picks
    for picks, size in reversed(rounds):
        found, count = _follow(picks, "pick", found, count, picks), size
    found = stored(found, "found")
    names = found.groupBy("pick").agg(F.min("node").alias("component"))
    named = skew_safe_join(found, names, ["pick"], shuffle=True).select(F.col("node").alias(node), "component")
    everyone = nodes.select(node).where(F.col(node).isNotNull()).distinct()
    return stored(everyone.join(named.hint("merge"), node, "left")
                          .select(node, F.coalesce("component", node).alias("component")), "components")


def component_sizes(components: DataFrame, node: str = "node") -> DataFrame:
    """Add ``component_size`` to ``(node, component)`` rows."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return skew_safe_join(components, sizes, ["component"], shuffle=True)
