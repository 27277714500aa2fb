"""Spelling variants: words that differ by one letter, and the usual form of each.

A word becomes a vector of how often letters of each group occur in it.  One
inserted, deleted or replaced letter leaves at most one more in one group and
one less in one group.  The vectors form a trie, one level for each group's
count, and a depth-first search compares the trie with itself: pairs of nodes go
on to their children while their counts differ by no more than a surplus of one
and a deficit of one in all.  Of the words in a pair of leaves, those that share a half
are compared letter by letter: one changed letter leaves the other half alone.

The first levels, with the word's length, split the trie into cells for
separate tasks.  A word lives in its own cell and visits those neighbouring
cells that come before it, so each pair meets once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

# Letters U+00C0 to U+00FF and a-z as they are, A-Z in lower case, all else blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
GROUPS = 16
# A letter's group is its code modulo 16.  Groups with common letters come first, as they divide words best.
LEVELS = (5, 1, 4, 9, 14, 15, 2, 3, 12, 8, 13, 0, 7, 6, 11, 10)
MOST_COUNTED = 500_000
WORDS_PER_CELL = 20_000
PAIRS_AT_ONCE = 1_000_000


def count_words(texts: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word, n``: runs of letters in ``text`` with how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {word.decode("latin-1"): n for word, n in found.items() if len(word) >= least_length}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # A character beyond U+00FF becomes a question mark and so ends a word.
                found.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(found) > MOST_COUNTED:
                    yield counted()
        yield counted()

    return (texts.select("text").mapInArrow(count, "word string, n long")
                 .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row for each word: its letters in each group, in the order of ``LEVELS``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8)
    place = np.argsort(LEVELS)
    flat = np.repeat(np.arange(len(words)) * GROUPS, lengths) + place[letters % GROUPS]
    return np.bincount(flat, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def _ragged(firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, the numbers from ``firsts[i]`` on, ``counts[i]`` of them; and i for each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - firsts, counts), owner


class Trie:
    """Vectors arranged by one count after another.

    The nodes of a level are numbered in order; ``first[level][node]`` is the
    node's first child and ``count[level]`` the count that leads to each child.
    """

    def __init__(self, vectors: np.ndarray, resident: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        rows = vectors[self.order]
        new = np.ones(len(rows), bool)
        parent = np.zeros(len(rows), np.int64)
        self.first, self.count, self.resident, self.key = [], [], [], []
        differs = np.zeros(len(rows), bool)
        differs[:1] = True
        for level in range(rows.shape[1]):
            differs[1:] |= rows[1:, level] != rows[:-1, level]
            new = np.flatnonzero(differs)
            up = parent[new]
            self.count.append(rows[new, level])
            self.first.append(np.searchsorted(up, np.arange(parent[-1] + 2 if len(rows) else 1)))
            self.key.append(up * (2 ** 32) + self.count[-1])
            self.resident.append(np.logical_or.reduceat(resident[self.order], new) if len(new) else resident[:0])
            parent = np.cumsum(differs) - 1
        self.leaf = parent
        self.leaf_first = np.append(np.flatnonzero(differs), len(rows))

    def _children(self, level: int, pairs: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
        left, right, surplus, deficit = pairs
        first, count, key = self.first[level], self.count[level], self.key[level]
        children, owner = _ragged(first[left], first[left + 1] - first[left])
        for step in (-1, 0, 1):
            mine = owner
            child = children
            if step:
                free = (deficit if step < 0 else surplus)[owner] == 0
                mine, child = owner[free], children[free]
            wanted = right[mine] * (2 ** 32) + count[child] + step
            at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            # The leaves of a pair are met in one order only, and one of them has a word that lives here.
            hit = (key[at] == wanted) & (at >= child) & (self.resident[level][at] | self.resident[level][child])
            yield child[hit], at[hit], surplus[mine[hit]] + (step > 0), deficit[mine[hit]] + (step < 0)

    def close_leaves(self, level: int = 0, pairs: tuple[np.ndarray, ...] | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """Pairs of leaves whose counts differ by a surplus and a deficit of one at most."""
        if pairs is None:
            root = np.zeros(min(len(self.order), 1), np.int64)
            pairs = (root, root, root, root)
        while level < len(self.count):
            if len(pairs[0]) > PAIRS_AT_ONCE:
                for start in range(0, len(pairs[0]), PAIRS_AT_ONCE):
                    yield from self.close_leaves(level, tuple(side[start:start + PAIRS_AT_ONCE] for side in pairs))
                return
            pairs = tuple(map(np.concatenate, zip(*self._children(level, pairs))))
            level += 1
        yield pairs[:2]


def one_letter_apart(letters: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, shorter: np.ndarray,
                     longer: np.ndarray) -> np.ndarray:
    """Which pairs of different words differ by one letter.

    Words are numbers into ``firsts`` and ``lengths``, which point into
    ``letters``; ``longer`` has as many letters as ``shorter`` or one more.
    """
    size, extra = lengths[shorter], lengths[longer] - lengths[shorter]
    place, pair = _ragged(np.zeros(len(size), np.int64), size)
    own = letters[firsts[shorter][pair] + place]
    other = firsts[longer][pair] + place
    starts = np.cumsum(size) - size
    # Equal up to the first difference, and from the last one on when shifted by the extra letter.
    first = np.minimum.reduceat(np.where(own == letters[other], size[pair], place), starts)
    last = np.maximum.reduceat(np.where(own == letters[other + extra[pair]], -1, place), starts)
    return last - first < 1 - extra


def near_pairs(words: list[bytes], resident: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words that differ by one letter, each pair once, unless neither is ``resident``."""
    trie = Trie(letter_counts(words), resident)
    words = [words[i] for i in trie.order]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters, firsts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
    sizes = np.diff(trie.leaf_first)

    def keyed(leaf: np.ndarray, half: np.ndarray) -> np.ndarray:
        return half + leaf * np.int64(0x9E3779B97F4A7C1 | 1)

    def halves(less: int) -> list[np.ndarray]:
        """Hashes of both halves that a word shares with a word of its length less ``less``."""
        cuts = [(len(word) - less) // 2 for word in words]
        return [np.fromiter((hash(word[:cut]) for word, cut in zip(words, cuts)), np.int64, len(words)),
                np.fromiter((hash(word[cut + less:]) for word, cut in zip(words, cuts)), np.int64, len(words))]

    hashes = [halves(0), halves(1)]
    sorted_keys = []
    for sides in hashes:
        keys = [keyed(trie.leaf, half) for half in sides]
        orders = [np.argsort(key) for key in keys]
        sorted_keys.append([(key[order], order) for key, order in zip(keys, orders)])
    for left, right in trie.close_leaves():
        member, pair = _ragged(trie.leaf_first[left], sizes[left])
        target = right[pair]
        gap = lengths[trie.leaf_first[target]] - lengths[member]
        found = []
        for step in (-1, 0, 1):
            chosen = gap == step
            mine, leaves = member[chosen], target[chosen]
            for side in (0, 1):
                keys, order = sorted_keys[int(step > 0)][side]
                wanted = keyed(leaves, hashes[int(step < 0)][side][mine])
                start = np.searchsorted(keys, wanted)
                at, owner = _ragged(start, np.searchsorted(keys, wanted, "right") - start)
                found.append(np.stack([mine[owner], order[at]]))
        a, b = np.concatenate(found, axis=1)
        usable = (trie.leaf[a] != trie.leaf[b]) | (a < b)
        both = np.unique(a[usable] * len(words) + b[usable])
        a, b = both // len(words), both % len(words)
        if len(a):
            swapped = lengths[a] > lengths[b]
            near = one_letter_apart(letters, firsts, lengths, np.where(swapped, b, a), np.where(swapped, a, b))
            a, b = trie.order[a[near]], trie.order[b[near]]
            kept = resident[a] | resident[b]
            yield a[kept], b[kept]


def _cells(words: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's cell, and the differences to the cells of words one letter apart.

    A cell is a weighted sum of the word's length and its first ``depth`` counts.
    """
    weights = np.random.default_rng(0).integers(1, 2 ** 60, GROUPS + 1)
    homes = np.fromiter(map(len, words), np.int64, len(words)) * weights[-1]
    homes += letter_counts(words)[:, :depth] @ weights[:depth]
    letter = weights[-1] + np.append(weights[:depth], 0)
    swaps = (letter[:, None] - letter).ravel()
    return homes, np.unique(np.concatenate([letter, -letter, swaps[swaps != 0]]))


def near_words(counted: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``word, n`` rows that are one letter apart, in both directions.

    Words are distinct and made of letters up to U+00FF.
    """
    def homes(depth: int) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = [word.encode("latin-1") for word in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(_cells(words, depth)[0])], ["cell"])

        return counted.select("word").mapInArrow(find, "cell long")

    depth = 0
    while depth < GROUPS and homes(depth).groupBy("cell").count().where(F.col("count") > WORDS_PER_CELL).limit(1).count():
        depth += 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, steps = _cells([word.encode("latin-1") for word in batch.column(0).to_pylist()], depth)
            everyone = np.arange(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.ones(len(own), bool)), *batch.columns],
                                             ["cell", "resident", "word", "n"])
            for step in steps:
                guests = everyone[own + step < own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[guests] + step), pa.array(np.zeros(len(guests), bool)), *batch.take(pa.array(guests)).columns],
                    ["cell", "resident", "word", "n"])

    def compare(cell: pa.Table) -> pa.Table:
        resident, n = cell.column("resident").to_numpy(), cell.column("n").to_numpy()
        texts = cell.column("word").combine_chunks()
        found = list(near_pairs([word.encode("latin-1") for word in texts.to_pylist()], resident)) if resident.any() else []
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"word": texts.take(pa.array(np.append(a, b))), "near": texts.take(pa.array(np.append(b, a))),
                         "near_n": n[np.append(b, a)]})

    return (counted.select("word", "n").mapInArrow(visit, "cell long, resident boolean, word string, n long")
                   .groupBy("cell").applyInArrow(compare, "word string, near string, near_n long"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form`` rows: the last word that the forms lead to.

    Every round doubles the steps that are taken, and a form is at least twice
    as frequent as its word, so few rounds reach the end.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                          F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The usual form of every word in the texts.

    Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, with
    only A-Z lower-cased, that have ``least_length`` letters and occur
    ``least_count`` times in all.  Two words are near if one inserted, deleted or
    replaced letter makes them equal.  A word's ``form`` is its most frequent near
    word (of several the first in code-point order) if that is at least twice as
    frequent, and its ``root`` is where its form's form and so on end.  Returns
    one row for each word: ``word, form, root, n, n_near, form_n``.  Absent and
    empty texts have no words; repeated rows count each time.
    """
    shared_dir(docs.sparkSession)
    counted = count_words(docs.select(F.col(text_col).alias("text")), least_length, least_count).checkpoint()
    near = near_words(counted)
    most = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
                                    .alias("best"))
    known = (counted.join(most, "word", "left")
                    .withColumn("has_form", F.coalesce(-F.col("best.less") >= 2 * F.col("n"), F.lit(False)))
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                            F.when(F.col("has_form"), F.col("best.near")).alias("form"),
                            F.when(F.col("has_form"), -F.col("best.less")).alias("form_n"))).checkpoint()
    roots = follow_forms(known.where("form is not null"))
    return (known.join(roots, "word", "left")
                 .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
