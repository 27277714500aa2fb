"""Hashed word shingles of a batch of texts.

Words are runs of non-blank bytes with A-Z lower-cased.  A word becomes a
64-bit hash, a shingle a mixed weighted sum of its words' hashes, so a batch of
texts needs one pass in Python for the words and array arithmetic for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import xxhash

MAX_CACHED_WORDS = 500_000


class WordHashes(dict):
    """Word to 64-bit hash, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int, cache: WordHashes) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as ascending non-negative int64.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words yields an empty array.
    """
    if len(cache) > MAX_CACHED_WORDS:
        cache.clear()
    words = [text.lower().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(cache.__getitem__, chain.from_iterable(words)), np.uint64, counts.sum())
    ends = np.cumsum(counts)
    weights = [np.uint64(xxhash.xxh64_intdigest(str(i)) | 1) for i in range(size)]
    windows = max(len(hashes) - size + 1, 0)
    rolled = np.zeros(windows, np.uint64)
    for i, weight in enumerate(weights):
        rolled += hashes[i:i + windows] * weight
    rolled = (_mix(rolled) >> np.uint64(1)).astype(np.int64)
    for count, end in zip(counts.tolist(), ends.tolist()):
        if count >= size:
            found = rolled[end - count:end - size + 1].copy()
        elif count:
            short = sum(int(h) * int(w) for h, w in zip(hashes[end - count:end], weights)) + count
            found = (_mix(np.array([short % 2**64], np.uint64)) >> np.uint64(1)).astype(np.int64)
        else:
            found = np.empty(0, np.int64)
        found.sort()
        yield found[np.concatenate(([True], found[1:] != found[:-1]))] if count > size else found
