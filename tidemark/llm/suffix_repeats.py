"""Quality rule on text that a document repeats from itself.

The words of a batch of documents form one suffix array (each document's
suffixes stay together).  The longest prefix that a suffix shares with a
neighbour in the array is the longest repeat starting at that word, so the
spans of all maximal repeated word sequences follow from neighbouring
prefixes.  Their union says how much of a document is repetition, the longest
of them whether one block was pasted again.

Prefix doubling builds the array: suffixes are ranked by 1, 2, 4 ... words, and
only those that still tie are ranked again.  The ranks of each step are kept
and give the shared prefixes by comparing 2^k words at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import text_bytes

SYMBOLS = b"#*$%&|<>"
WORDS_AT_ONCE = 250_000

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "long_repeat_words long, longest_repeat long")


def longest_repeats(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word of the concatenated documents, the length of the longest
    word sequence that starts there and occurs elsewhere in its document.

    ``codes`` are word numbers from 0, ``lengths`` the documents' word counts.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.repeat(np.cumsum(lengths), lengths)
    document = np.repeat(np.arange(len(lengths)), lengths)
    keys = document * (codes.max() + 1) + codes
    order = np.argsort(keys, kind="stable")
    heads = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    steps = [rank]
    width = 1
    while True:
        tied = np.bincount(rank, minlength=n)[rank] > 1
        active = np.flatnonzero(tied)
        if not len(active):
            break
        follower = active + width
        inside = follower < ends[active]
        after = np.where(inside, rank[np.minimum(follower, n - 1)] + 1, 0)
        keys = rank[active] * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        moved, keys = active[order], keys[order]
        old = rank[moved]
        place = np.arange(len(moved))
        first = np.concatenate(([True], old[1:] != old[:-1]))
        head = np.concatenate(([True], keys[1:] != keys[:-1]))
        group = np.maximum.accumulate(np.where(first, place, 0))
        rank = rank.copy()
        rank[moved] = old + np.maximum.accumulate(np.where(head, place, 0)) - group
        steps.append(rank)
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    left_end, right_end = ends[left], ends[right]
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(steps) - 1, -1, -1):
        ranks = steps[level]
        same = (left < left_end) & (right < right_end)
        same &= ranks[np.minimum(left, n - 1)] == ranks[np.minimum(right, n - 1)]
        grown = same * (1 << level)
        shared += grown
        left += grown
        right += grown
    longest = np.zeros(n, np.int64)
    longest[suffixes[:-1]] = shared
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], shared)
    return longest


def covered_words(longest: np.ndarray, lengths: np.ndarray, least: int) -> np.ndarray:
    """Words per document inside the union of all repeats of ``least`` words or more."""
    n = len(longest)
    starts = np.flatnonzero(longest >= least)
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + longest[starts], minlength=n + 1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(change)[:n] > 0)))
    ends = np.cumsum(lengths)
    return inside[ends] - inside[ends - lengths]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _profile(ids: list, texts: list[bytes], long_words: int) -> pa.RecordBatch:
    words = [text.split() for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    numbers: defaultdict = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, int(lengths.sum()))
    longest = longest_repeats(codes, lengths)
    top = np.zeros(len(lengths), np.int64)
    np.maximum.at(top, np.repeat(np.arange(len(lengths)), lengths), longest)
    columns = [
        ids, lengths,
        [len(b"".join(own).decode()) for own in words],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_repeated_lines(text) for text in texts],
        covered_words(longest, lengths, 3), covered_words(longest, lengths, long_words), top,
    ]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def repetition_profile(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       long_words: int = 10, with_rows: bool = False) -> DataFrame:
    """Count words, symbols, repeated lines and repeated word sequences of every text.

    Returns one row per input row with the columns of ``SCHEMA``.
    ``n_repeat_words`` counts words inside repeats of three words or more,
    ``long_repeat_words`` those inside repeats of ``long_words`` or more.  An
    absent or blank text has zero everywhere; an absent id stays absent.
    ``with_rows`` adds each input row whole as ``document``, so that rows can be
    chosen by their profile without a join.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            start = size = 0
            for i in range(len(ids)):
                size += len(texts[i].as_buffer())
                if size > 6 * WORDS_AT_ONCE or i == len(ids) - 1:
                    found = _profile(ids[start:i + 1], texts.slice(start, i + 1 - start).to_pylist(), long_words)
                    yield found.append_column("document", batch.column(2).slice(start, i + 1 - start)) if with_rows else found
                    start, size = i + 1, 0

    schema = T.StructType.fromDDL(SCHEMA)
    chosen = [F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text")]
    if with_rows:
        schema, chosen = schema.add("document", docs.schema), [*chosen, F.struct("*").alias("document")]
    return docs.select(*chosen).mapInArrow(measure, schema)


def judge_repetition(profile: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5,
                     max_long_share: float = 0.3, max_longest_share: float = 0.25) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a repetition profile.

    A text fails the base rule when it has fewer than ``min_words`` words or
    more than ``max_repeat_share`` of them repeat in three-word windows.  It is
    kept when it passes, long repeats cover at most ``max_long_share`` of it and
    no single repeat exceeds ``max_longest_share`` of it.
    """
    words = F.col("n_words")
    failed = (words < min_words) | (F.col("n_repeat_words") > max_repeat_share * words)
    fine = ((F.col("long_repeat_words") <= max_long_share * words)
            & (F.col("longest_repeat") <= max_longest_share * words))
    return profile.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)
