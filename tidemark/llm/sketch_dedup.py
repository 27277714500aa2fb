"""Near-duplicate documents from bottom-k sketches of their word shingles.

A sketch keeps the k smallest hashes of a document's shingles under one hash
function.  The work runs in five steps.

1. Every text becomes its set size, a digest of its whole set and its sketch.
   Documents with equal sets form one class, which is compared once.
2. Inverted lists over the retained values show which classes can be similar.
   A pair at the threshold shares most of its sketch, so each class is listed
   only under its rarest values, as many as guarantee a common list.
3. In every list the class with the most widely shared sketch is the hub.
   Members are compared with their hub: the union of both sketches estimates
   the similarity, and the full sets confirm it.
4. Members that are not linked with their hub are compared with all others of
   the hub's lists, in blocks of bounded size: first sketches, then full sets.
   Each block reports links that span its similar classes, never all pairs.
5. Connected components over the links name the groups.

A pair of truncated sketches misses its common list with probability
``MISS_RISK`` at the threshold and less above it; sets up to 0.8 k shingles are
listed exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidemark.llm.shingles import WordHashes, shingle_sets
from tidemark.llm.tables import text_bytes
from tidemark.operators.components import connected_components
from tidemark.operators.joins import bounded_broadcast
from tidemark.session import shared_dir

MISS_RISK = 1e-7
BLOCK = 1024
TEXTS_AT_ONCE = 1_500_000


def least_overlap(k: int, threshold: float) -> int:
    """Values that two k-value sketches of sets at ``threshold`` share, but for ``MISS_RISK``."""
    below = 0.0
    for shared in range(k + 1):
        below += comb(k, shared) * threshold ** shared * (1 - threshold) ** (k - shared)
        if below > MISS_RISK:
            return max(shared, 1)
    return k


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of a batch, about ``TEXTS_AT_ONCE`` bytes at a time."""
    ids, texts = batch.column(0).to_pylist(), batch.column(1)
    start = size = 0
    for i in range(len(ids)):
        size += len(texts[i].as_buffer())
        if size > TEXTS_AT_ONCE or i == len(ids) - 1:
            yield ids[start:i + 1], texts.slice(start, i + 1 - start).to_pylist()
            start, size = i + 1, 0


def sketches(docs: DataFrame, shingle_words: int, k: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, sketch`` of every row of ``doc_id, text``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            for ids, texts in _slices(batch):
                sets = list(shingle_sets(texts, shingle_words, cache))
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                     pa.array([s[:k] for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, members``: all shingles of every row of ``doc_id, text``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            for ids, texts in _slices(batch):
                sets = list(shingle_sets(texts, shingle_words, cache))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["doc_id", "members"])

    return docs.mapInArrow(measure, "doc_id long, members array<long>")


def candidate_groups(classes: DataFrame, k: int, threshold: float) -> DataFrame:
    """``hub, doc_id``: classes that share an inverted list, under the list's hub."""
    values = classes.select("doc_id", "n_shingles", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = (values.join(common, "value").groupBy("doc_id", "n_shingles", "kept")
                    .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"),
                         F.sum(F.log("n")).alias("weight")))
    needed = (F.when(F.col("n_shingles") <= int(k * threshold), F.ceil(F.col("n_shingles") * threshold - 1e-9))
               .otherwise(least_overlap(k, threshold)))
    # Values that no other class retains come first in the order and need no list.
    listed = (F.size("shared") - needed + 1).cast("int")
    lists = (shared.where(listed > 0)
                   .select("doc_id", "weight", F.explode(F.slice("shared", F.lit(1), listed)).alias("entry"))
                   .select("doc_id", "weight", "entry.value")).checkpoint()
    hubs = (lists.groupBy("value").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top"),
                                       F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("value", (-F.col("top.id")).alias("hub")))
    return lists.join(hubs, "value").where("hub != doc_id").select("hub", "doc_id").distinct()


def _sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The integer lists of an Arrow column, without copies."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [values[start:end] for start, end in zip(offsets[:-1], offsets[1:])]


def compare_with_hubs(groups: DataFrame, classes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], k: int,
                      percent: int) -> DataFrame:
    """``hub, doc_id, linked``: which group members are similar to their hub."""
    union = F.slice(F.array_sort(F.array_union("sketch", "hub_sketch")), 1, k)
    both = F.array_intersect(F.array_intersect("sketch", "hub_sketch"), union)
    close = F.size(both) / F.size(union) >= percent / 100 - 6 * (0.16 / k) ** 0.5
    hub_sketches = classes.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch"))
    estimated = (groups.join(classes.select("doc_id", "sketch"), "doc_id").join(hub_sketches, "hub")
                       .select("hub", "doc_id", close.alias("close"))).checkpoint()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdict = []
            for a, b in zip(_sets(batch.column(2)), _sets(batch.column(3))):
                both = len(np.intersect1d(a, b, assume_unique=True))
                verdict.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(verdict, pa.bool_())],
                                             ["hub", "doc_id", "linked"])

    pairs = estimated.where("close").select("hub", "doc_id")
    sets = sets_of(pairs.select("doc_id").union(pairs.select("hub")).distinct())
    hub_sets = sets.select(F.col("doc_id").alias("hub"), F.col("members").alias("hub_members"))
    confirmed = (pairs.join(sets, "doc_id").join(hub_sets, "hub").select("hub", "doc_id", "members", "hub_members")
                      .mapInArrow(confirm, "hub long, doc_id long, linked boolean"))
    return confirmed.unionByName(estimated.where("not close").select("hub", "doc_id", F.lit(False).alias("linked")))


def overlap_matrix(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every left set with every right set."""
    values = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(np.unique(values[0]), np.unique(values[1]), assume_unique=True)
    result = np.zeros((len(left), len(right)), np.float32)
    if not len(common):
        return result
    placed = []
    for side, value in zip((left, right), values):
        at = np.minimum(np.searchsorted(common, value), len(common) - 1)
        hit = common[at] == value
        placed.append((np.repeat(np.arange(len(side)), [len(s) for s in side])[hit], at[hit], len(side)))
    for first in range(0, len(common), 8192):
        parts = []
        for row, at, size in placed:
            inside = (at >= first) & (at < first + 8192)
            part = np.zeros((size, min(8192, len(common) - first)), np.float32)
            part[row[inside], at[inside] - first] = 1
            parts.append(part)
        result += parts[0] @ parts[1].T
    return result


def spanning_links(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Row and column numbers of links that keep everything ``near`` joins connected."""
    free = [near.any(axis=1), near.any(axis=0)]
    sides = (near, near.T)
    links: tuple[list[int], list[int]] = ([], [])
    for root in np.flatnonzero(free[0]).tolist():
        stack = [(0, root)] if free[0][root] else []
        free[0][root] = False
        while stack:
            side, at = stack.pop()
            found = np.flatnonzero(sides[side][at] & free[1 - side])
            free[1 - side][found] = False
            links[side].extend([at] * len(found))
            links[1 - side].extend(found.tolist())
            stack.extend((1 - side, other) for other in found.tolist())
    return links


def _in_blocks(strays: DataFrame, members: DataFrame) -> GroupedData:
    """Deal each hub's strays and members (``hub, doc_id, members``) to pairs
    of blocks with about ``BLOCK`` rows a side."""
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    counts = blocks(strays, "n_i").join(blocks(members, "n_j"), "hub")
    left = strays.join(counts, "hub").select("hub", dealt("n_i").alias("i"), every("n_j").alias("j"),
                                             F.lit(True).alias("stray"), "doc_id", "members")
    right = members.join(counts, "hub").select("hub", every("n_i").alias("i"), dealt("n_j").alias("j"),
                                               F.lit(False).alias("stray"), "doc_id", "members")
    return left.unionByName(right).groupBy("hub", "i", "j")


def _sides(block: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Ids and sets of a block's strays, then of its members."""
    sides = []
    for flag in (True, False):
        side = block.filter(pc.equal(block.column("stray"), flag))
        sides += [side.column("doc_id").to_numpy(), _sets(side.column("members")) if side.num_rows else []]
    return tuple(sides)


def compare_strays(compared: DataFrame, classes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], k: int,
                   percent: int) -> DataFrame:
    """``a, b``: links of the members that are not linked with their hub."""
    least = least_overlap(k, percent / 100)

    def promising(block: pa.Table) -> pa.Table:
        ids, left, other_ids, right = _sides(block)
        found = np.empty(0, np.int64)
        if left and right:
            smaller = np.minimum.outer([len(s) for s in left], [len(s) for s in right])
            near = overlap_matrix(left, right) >= np.minimum(least, np.ceil(smaller * (percent / 100) - 1e-9))
            near &= ids[:, None] != other_ids[None, :]
            found = np.union1d(ids[near.any(axis=1)], other_ids[near.any(axis=0)])
        return pa.table({"hub": pa.array([block.column("hub")[0].as_py()] * len(found), pa.int64()),
                         "doc_id": pa.array(found, pa.int64())})

    def similar(block: pa.Table) -> pa.Table:
        ids, left, other_ids, right = _sides(block)
        a = b = np.empty(0, np.int64)
        if left and right:
            shared = overlap_matrix(left, right)
            union = np.add.outer([len(s) for s in left], [len(s) for s in right]) - shared
            rows, columns = spanning_links((100 * shared >= percent * union) & (ids[:, None] != other_ids[None, :]))
            a, b = ids[rows], other_ids[columns]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    open_hubs = (compared.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("strays"))
                         .where("n > 1 and strays > 0").select("hub"))
    members = compared.join(open_hubs, "hub", "left_semi")
    sketched = members.join(classes.select("doc_id", F.col("sketch").alias("members")), "doc_id")
    hopeful = (_in_blocks(sketched.where("not linked").drop("linked"), sketched.drop("linked"))
               .applyInArrow(promising, "hub long, doc_id long").distinct()
               .join(compared, ["hub", "doc_id"])).checkpoint()
    complete = hopeful.join(sets_of(hopeful.select("doc_id").distinct()), "doc_id")
    return (_in_blocks(complete.where("not linked").drop("linked"), complete.drop("linked"))
            .applyInArrow(similar, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          percent: int = 80, k: int = 64) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Two documents are linked when 100 times the size of their sets' intersection
    is at least ``percent`` times that of the union.  Returns one row per input
    row: ``doc_id, n_shingles, component_id``, where ``component_id`` is the
    smallest id in the group.  An absent or blank text has no shingles and is
    its own group.  A row without an id has no ``component_id``, unless its text
    equals that of a document with one.  Rows that share an id count as one
    document that is similar to whatever one of its texts is similar to.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = bounded_broadcast(ids.checkpoint())
        return full_sets(rows.join(wanted, "doc_id", "left_semi"), shingle_words).checkpoint()

    profile = sketches(rows, shingle_words, k).checkpoint()
    classes = (profile.where("set_key is not null").groupBy("set_key")
                      .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                           F.first("sketch").alias("sketch"))
                      .where("doc_id is not null")).checkpoint()
    groups = candidate_groups(classes, k, percent / 100)
    compared = compare_with_hubs(groups, classes, sets_of, k, percent).distinct().checkpoint()
    links = (compared.where("linked").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
                     .union(compare_strays(compared, classes, sets_of, k, percent)))
    memberships = (links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("key"))
                        .distinct().checkpoint())
    components = connected_components(memberships.select("node"), memberships)
    names = (classes.join(components, F.col("doc_id") == F.col("node"), "left")
                    .select("set_key", F.coalesce("component", "doc_id").alias("component_id")))
    return (profile.select("doc_id", "n_shingles", "set_key").join(names, "set_key", "left")
                   .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
