"""Balanced shards that keep linked documents together.

Documents are linked when they share a group, such as equal text, and start in
hashed shards.  In each round every group that is still spread out moves to the
shard that holds most of its members and has room for all of them, or else to
the roomiest one.  Where more groups ask for a shard than fit, the largest go
first and a hash picks among the small; the others look again in the next round.
When no group finds room any more, the documents left over, most of them
without links, fill what is free.  Shards then differ by one row at most,
however large a group is; one that exceeds a shard moves in parts.

A group is kept as its member counts by shard, never as pairs, and these are
summed before they are shuffled, so a group with a third of all rows costs one
row per shard and task.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import skew_safe_join
from tidemark.session import shared_dir

ROWS_PER_BUCKET = 20_000
MOST_BUCKETS = 10_000
# Groups above this part of a shard are placed one by one: at most this many for each shard.
LARGE = 64


def _fraction(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2 ** 53))


def _per_shard(rows: DataFrame, shard: str, shards: int, n: Column) -> list[int]:
    """The sum of ``n`` for each shard."""
    found = {row[0]: row[1] for row in rows.groupBy(shard).agg(F.sum(n)).collect()}
    return [found.get(number) or 0 for number in range(shards)]


def _of_shard(values: list, shard: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col(shard) + 1)


def propagate_labels(held: DataFrame, quotas: list[int]) -> DataFrame:
    """``group, shard``: where each group of ``group, shard, n`` member counts gathers.

    A group that no shard has room for is left out.
    """
    shards, room, settled = len(quotas), list(quotas), []
    ranked = F.reverse(F.array_sort(F.collect_list(F.struct("n", F.xxhash64("group", "shard"), "shard"))))
    waiting = held.groupBy("group").agg(F.sum("n").alias("n"), ranked["shard"].alias("homes"))
    for number in count():
        rooms = F.array(*map(F.lit, room))
        # A spread-out group prefers its members' shards and may go to the roomiest.
        options = F.concat("homes", F.array(F.lit(room.index(max(room)))))
        goal = F.get(F.filter(options, lambda shard: F.element_at(rooms, shard + 1) >= F.col("n")), F.lit(0))
        asking = waiting.withColumn("goal", goal).where("goal is not null").checkpoint()
        is_large = F.col("n") * LARGE > min(quotas)
        in_order = Window.partitionBy("goal").orderBy(F.desc("n"), "group")
        fits = (asking.where(is_large).withColumn("up_to", F.sum("n").over(in_order))
                      .where(F.col("up_to") <= _of_shard(room, "goal")).select("group", "goal", "n")).checkpoint()
        room = [r - n for r, n in zip(room, _per_shard(fits, "goal", shards, F.col("n")))]
        asked = _per_shard(asking, "goal", shards, F.when(is_large, 0).otherwise(F.col("n")))
        share = [min(1.0, max(r, 0) / a) if a else 0.0 for r, a in zip(room, asked)]
        drawn = ~is_large & (_fraction(F.lit(number), F.col("group")) < _of_shard(share, "goal"))
        settled += [fits.select("group", F.col("goal").alias("shard")),
                    asking.where(drawn).select("group", F.col("goal").alias("shard"))]
        room = [r - n for r, n in zip(room, _per_shard(asking.where(drawn), "goal", shards, F.col("n")))]
        # There are at most LARGE large groups for each shard, so those that fit can be broadcast.
        waiting = (asking.where(~drawn).join(F.broadcast(fits.select("group")), "group", "left_anti").drop("goal"))
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def _numbered(rows: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Add ``number``, from 0 within ``keys``, in which groups stay together.

    Rows are numbered in buckets, each of which starts after those before it, so
    no task holds a whole shard.  Groups go to hashed buckets; one larger than a
    bucket is spread over several, which come first.
    """
    buckets = min(total // ROWS_PER_BUCKET + 1, MOST_BUCKETS)
    is_hot = F.coalesce(F.col("n") > ROWS_PER_BUCKET, F.lit(False))
    part = F.when(is_hot, F.pmod(F.xxhash64("row_id"), F.ceil(F.col("n") / ROWS_PER_BUCKET))).otherwise(0)
    hashed = F.pmod(F.xxhash64(F.coalesce("group", "row_id"), part), F.lit(buckets))
    dealt = rows.withColumn("bucket", F.when(is_hot, hashed).otherwise(hashed + buckets).cast("int"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("rows"))
                   .select(*keys, "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy(*keys, "bucket").orderBy("group", "row_id")
    return (dealt.withColumn("number", F.row_number().over(inside)).join(starts, [*keys, "bucket"])
                 .withColumn("number", F.col("number") - 1 + F.col("start")).drop("start", "bucket"))


def fill_shards(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """Give every ``row_id, group, n, shard`` row its final ``shard`` and ``slot``.

    Rows keep their shard up to its quota.  The rest, and rows whose shard is
    absent, take the free slots in order.
    """
    shards, total = len(quotas), sum(quotas)
    placed = _numbered(rows.where("shard is not null"), ["shard"], total // shards).checkpoint()
    kept = placed.where(F.col("number") < _of_shard(quotas, "shard"))
    taken = _per_shard(kept, "shard", shards, F.lit(1))
    loose = (rows.where("shard is null").select("row_id", "group", "n")
                 .unionByName(placed.where(F.col("number") >= _of_shard(quotas, "shard")).select("row_id", "group", "n")))
    starts = [0]
    for most, n in zip(quotas, taken):
        starts.append(starts[-1] + most - n)
    chosen = F.lit(0)
    for shard in range(1, shards):
        chosen = F.when(F.col("number") >= starts[shard], shard).otherwise(chosen)
    offset = _of_shard([n - start for n, start in zip(taken, starts)], "shard")
    filled = (_numbered(loose, [], total).withColumn("shard", chosen)
              .select("row_id", "shard", (F.col("number") + offset).alias("slot")))
    return kept.select("row_id", "shard", F.col("number").alias("slot")).unionByName(filled)


def balanced_shards(rows: DataFrame, shards: int = 16) -> DataFrame:
    """Assign ``row_id, group`` rows to ``shards`` shards of equal row counts.

    ``row_id`` must be unique and fixed, as in a checkpointed frame; an absent
    ``group`` links nothing.  Returns ``row_id, shard, slot`` with slots from 0
    without gaps in each shard.  Counts differ by one at most, also when there
    are fewer rows than shards.
    """
    shared_dir(rows.sparkSession)
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    sizes = (rows.where("group is not null").groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    most = max(total // shards, 1)
    parts = F.when(F.col("n") <= most, 1).otherwise(F.ceil(2 * F.col("n") / most))
    own_part = F.when(F.col("n").isNotNull(), F.xxhash64("group", F.pmod(F.xxhash64("row_id"), parts)))
    marked = (skew_safe_join(rows.select("row_id", "group"), sizes, ["group"], "left")
              .select("row_id", own_part.alias("group"), "n")).checkpoint()
    first = F.pmod(F.xxhash64("row_id"), F.lit(shards)).cast("int")
    held = (marked.where("group is not null").groupBy("group", first.alias("shard")).agg(F.count(F.lit(1)).alias("n")))
    homes = propagate_labels(held, quotas)
    return fill_shards(skew_safe_join(marked, homes, ["group"], "left"), quotas)


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """Shard documents so that equal texts share a shard as far as it holds them.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``text_key`` (a 64-bit hash), ``shard`` and
    ``slot``.  An absent text counts as empty and repeated rows are placed
    separately.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.xxhash64(text).alias("group"),
                       F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32")).checkpoint()
    return (rows.join(balanced_shards(rows, shards), "row_id")
                .select("doc_id", "size", "text_crc32", F.col("group").alias("text_key"), "shard", "slot"))
