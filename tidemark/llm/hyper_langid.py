"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is the
elementwise product of its letters' vectors, each rotated by its place, and a
text is the sum over its sequences.  A language's prototype is the sum over its
texts; a text belongs to the prototype with the largest cosine.

Letters are derived from their code point, so no alphabet is fixed and every
executor builds the same vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
TEXTS_AT_ONCE = 64
CHARS_AT_ONCE = 400_000
COLUMNS_AT_ONCE = 16_384


def letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The fixed random vector of a code point; 0 stands for anything but a letter."""
    return np.random.default_rng(code).integers(0, 2, dimensions).astype(np.float32) * 2 - 1


class Profiler:
    """Turns texts into sums of bound letter vectors."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}

    def _vectors(self, codes: np.ndarray) -> np.ndarray:
        for code in codes.tolist():
            if code not in self.letters:
                self.letters[code] = letter_vector(code, self.dimensions)
        return np.stack([self.letters[code] for code in codes.tolist()])

    def _sequences(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text numbers, letter sequences (as three letter numbers in one) and the alphabet."""
        lengths = np.array([len(text) + 3 for text in texts])
        joined = "".join(f" {text}  " for text in texts).encode("utf-32-le", "replace")
        codes = np.frombuffer(joined, np.uint32)
        used = np.flatnonzero(np.bincount(codes))
        letters = np.array([code if chr(code).isalpha() else 0 for code in used.tolist()])
        alphabet, place = np.unique(letters, return_inverse=True)   # the blank makes 0 the first letter
        number_of = np.zeros(used[-1] + 1, np.int64)
        number_of[used] = place
        numbers, size = number_of[codes], len(alphabet)
        owner = np.repeat(np.arange(len(texts)), lengths)
        blank = numbers == 0
        keep = ~(blank & np.concatenate(([False], blank[:-1])))
        numbers, owner = numbers[keep], owner[keep]
        grams = (numbers[:-2] * size + numbers[1:-1]) * size + numbers[2:]
        inside = owner[:-2] == owner[2:]
        return owner[:-2][inside], grams[inside], alphabet

    def bundle(self, texts: list[str], owners: np.ndarray | None = None, n_owners: int = 0) -> np.ndarray:
        """One vector per text, or per owner when ``owners`` gives each text's owner."""
        text, grams, alphabet = self._sequences([t.lower() for t in texts])
        rows = text if owners is None else owners[text]
        count = len(texts) if owners is None else n_owners
        total = np.zeros((count, self.dimensions), np.float32)
        if not len(grams):
            return total
        distinct, column = np.unique(grams, return_inverse=True)
        vectors, size = self._vectors(alphabet), len(alphabet)
        first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
        for start in range(0, len(distinct), COLUMNS_AT_ONCE):
            part = distinct[start:start + COLUMNS_AT_ONCE]
            inside = (column >= start) & (column < start + len(part))
            counts = np.bincount(rows[inside] * len(part) + column[inside] - start, minlength=count * len(part))
            bound = first[part // size ** 2] * second[part // size % size] * vectors[part % size]
            total += counts.reshape(count, len(part)).astype(np.float32) @ bound
        return total


def _chunks(lengths: list[int]) -> Iterator[slice]:
    start = size = 0
    for i, length in enumerate(lengths):
        size += length
        if size > CHARS_AT_ONCE or i - start + 1 == TEXTS_AT_ONCE or i == len(lengths) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One vector per language from all ``labelled`` rows with text and language.

    Tasks send one sum per language they met, so what reaches the driver is
    bounded by languages times dimensions.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, totals = Profiler(dimensions), {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for chunk in _chunks([len(t) for t in texts]):
                names, owners = np.unique(np.array(langs[chunk], object), return_inverse=True)
                for name, vector in zip(names, profiler.bundle(texts[chunk], owners, len(names)).astype(np.float64)):
                    totals[name] = totals.get(name, 0) + vector
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array(list(totals.values()),
                                                                             pa.list_(pa.float64()))], ["lang", "total"])

    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    parts = known.select(text_col, lang_col).mapInArrow(sums, "lang string, total array<double>")
    summed = (parts.select("lang", F.posexplode("total").alias("at", "value")).groupBy("lang", "at")
                   .agg(F.sum("value").alias("value"))
                   .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("total")))
    return {row["lang"]: np.array([entry["value"] for entry in row["total"]], np.float32) for row in summed.collect()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the nearest prototype of every text.

    ``score`` is the cosine with it, at least 0.  A text without a letter, an
    absent one, and every text when there are no prototypes get ``und`` and 0.
    """
    names = sorted(prototypes)
    unit = np.stack([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-9) for n in names]) if names else None
    dimensions = unit.shape[1] if names else DIMENSIONS

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(dimensions)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            langs, scores = [], []
            for chunk in _chunks([len(t) for t in texts]):
                own = texts[chunk]
                if not names:
                    langs += ["und"] * len(own)
                    scores += [0.0] * len(own)
                    continue
                vectors = profiler.bundle(own)
                cosines = vectors @ unit.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for text, row in zip(own, cosines):
                    best = int(row.argmax())
                    lettered = any(map(str.isalpha, text))
                    langs.append(names[best] if lettered else "und")
                    scores.append(min(max(float(row[best]), 0.0), 1.0) if lettered else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return chosen.mapInArrow(predict, "doc_id long, lang_pred string, score double")
