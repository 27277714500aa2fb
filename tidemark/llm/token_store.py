"""Token ids of a corpus in binary files with compressed document boundaries.

Documents are ordered by id and written to one file per partition: the token ids
of all its documents one after another, in the narrowest integer that holds the
vocabulary, and then two Elias-Fano lists, the documents' ends and their ids.
An Elias-Fano list keeps the low bits of ascending numbers as they are and
their high bits in unary, about two bits more than the low bits per number; a
sample of places in the unary part finds any single number without reading the
list.

Layout of a file, little-endian: the ids; the two lists; a JSON footer with
their places; the footer's length in 4 bytes; the mark ``TIDS``.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARK = b"TIDS"
SAMPLE = 256
BYTES_AT_ONCE = 12_000_000
IDS_AT_ONCE = 4_000_000


class EliasFano:
    """Ascending non-negative integers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max((last // n).bit_length() - 1, 0) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        unary[places] = 1
        width = np.uint32 if len(unary) < 2 ** 32 else np.uint64
        return cls(n, low_bits, low, np.packbits(unary, bitorder="little"), places[::SAMPLE].astype(width))

    def _low(self, start: int, end: int) -> np.ndarray:
        first = start * self.low_bits
        last = end * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(last + 7) // 8], bitorder="little")[first % 8:first % 8 + last - first]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(end - start, self.low_bits).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """The number at place ``i``, read from its neighbourhood alone."""
        place = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, place // 8
        skip = place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little")[skip:]) + skip
            if left < len(ones):
                high = byte * 8 + int(ones[left]) - i
                return (high << self.low_bits) | int(self._low(i, i + 1)[0])
            left, byte, skip = left - len(ones), byte + 64, 0

    def decode(self) -> np.ndarray:
        """All numbers."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (places - np.arange(self.n)).astype(np.uint64)
        return ((high << np.uint64(self.low_bits)) | self._low(0, self.n)).astype(np.int64)

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.samples]


class Encoder:
    """Encodes batches of texts, each distinct word of a batch only once.

    A byte-level tokenizer always starts a new piece at a space before a word,
    so what follows a space has the same ids in every text.  A text in which
    another blank follows a space, and any text for another kind of tokenizer,
    is encoded as a whole.
    """

    WORDS_AT_ONCE = 50
    TEXTS_AT_ONCE = 256

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        definition = json.loads(tokenizer_json)
        splitter = definition.get("pre_tokenizer") or {}
        self.by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                        and not splitter.get("add_prefix_space") and not definition.get("normalizer"))
        size = max(self.tokenizer.get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if size <= 2 ** 16 else "<u4")
        self.end_id = end_id
        # A byte-level token is spelled with one character for each of its bytes.
        self.token_bytes = np.zeros(size, np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = len(token)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        # The tokenizer's results take far more room than their ids, so few are held at a time.
        parts, counts = [np.zeros(0, self.dtype)], np.zeros(len(texts), np.int64)
        for first in range(0, len(texts), self.TEXTS_AT_ONCE):
            some = texts[first:first + self.TEXTS_AT_ONCE]
            found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths = counts[first:first + len(some)] = np.fromiter(map(len, found), np.int64, len(found))
            parts.append(np.fromiter(chain.from_iterable(found), self.dtype, lengths.sum()))
        return np.concatenate(parts), counts

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_each`` for words behind a space, which are joined to few texts."""
        joined = [" " + " ".join(words[i:i + self.WORDS_AT_ONCE]) for i in range(0, len(words), self.WORDS_AT_ONCE)]
        ids, _ = self._encode_each(joined)
        lengths = pc.binary_length(pa.array(words, pa.string())).to_numpy(zero_copy_only=False)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(lengths + 1)) + 1
        return ids, np.diff(ends, prepend=0)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, each text closed by the end id, and each text's number of ids."""
        if self.by_word:
            split = pc.split_pattern(texts, " ")
            firsts, coded = split.offsets.to_numpy(), split.flatten().dictionary_encode()
            words, entries = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        else:
            firsts, words, entries = np.arange(len(texts) + 1), [], np.zeros(len(texts), np.int32)
        plain = np.fromiter((word != "" and not word[0].isspace() for word in words), bool, len(words))
        unusual = ~plain[entries] if len(words) else np.zeros(len(entries), bool)
        unusual[firsts[:-1]] = not self.by_word
        whole = np.logical_or.reduceat(unusual, firsts[:-1]) if len(texts) else np.zeros(0, bool)
        # Codes are renumbered to the pieces encoded below: words, then each text's own start, the end id, nothing.
        n = int(plain.sum())
        end, nothing = n + len(texts), n + len(texts) + 1
        entries = np.where(plain, np.cumsum(plain) - 1, nothing).astype(np.int32)[entries] if len(words) else entries
        entries[np.repeat(whole, np.diff(firsts))] = nothing
        entries[firsts[:-1]] = n + np.arange(len(texts))
        entries = np.insert(entries, firsts[1:], end)
        starts = [text if is_whole else text.partition(" ")[0] for text, is_whole in zip(texts.to_pylist(), whole)]
        parts = [self._encode_words([word for word, usual in zip(words, plain) if usual]), self._encode_each(starts),
                 (np.array([self.end_id], self.dtype), np.array([1, 0]))]
        ids, counts = (np.concatenate(side) for side in zip(*parts))
        counts = counts.astype(np.int32)
        lengths = counts[entries]
        places = np.cumsum(lengths, dtype=np.int32)
        # Piece by piece, the distance from a place in the result to its source.
        shift = (np.cumsum(counts, dtype=np.int32) - counts)[entries]
        shift -= places - lengths
        source = np.repeat(shift, lengths)
        source += np.arange(len(source), dtype=np.int32)
        return ids[source], np.diff(places[firsts[1:] + np.arange(len(texts))], prepend=0).astype(np.int64)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a Python worker, which has one core for each."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json, end_id)


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """A file system and a path in it, for a path or URI in Hadoop's spelling."""
    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{scheme}://{rest}" if colon and not rest.startswith("//") else uri)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``BYTES_AT_ONCE`` bytes of text or a single row each."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def write_token_store(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the files under ``folder``.

    ``tokenizer_json`` is the tokenizer's definition, which travels with the
    job.  An absent text is empty.  Rows without an id come first, and rows that
    share an id follow a hash of their texts.  Returns the manifest: ``part,
    path, n_docs, n_ids``.  A repeated task writes a file of its own, and the
    manifest names the one that counts.
    """
    spark = docs.sparkSession
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json, end_id)
        width = encoder.dtype.itemsize
        part, system, out = TaskContext.get().partitionId(), None, None
        doc_ids, ends, total, without_id = [], [], 0, 0
        for batch in batches:
            for piece in slices(batch):
                if out is None:
                    system, root = _open_folder(folder)
                    system.create_dir(root)
                    name = f"{part:06d}-{uuid.uuid4().hex}.ids"
                    out = system.open_output_stream(f"{root}/{name}")
                ids, counts = encoder.encode(piece.column("text"))
                out.write(ids.tobytes())
                ends.append(total + np.cumsum(counts))
                total += len(ids)
                without_id += piece.column("doc_id").null_count
                doc_ids.append(piece.column("doc_id").drop_null().to_numpy())
        if out is None:
            return
        ends, doc_ids = np.concatenate(ends), np.concatenate(doc_ids)
        first_id = int(doc_ids[0]) if len(doc_ids) else 0
        footer = {"width": width, "without_id": without_id, "first_id": first_id, "lists": []}
        at = total * width
        for values in (ends.astype(np.uint64), doc_ids.view(np.uint64) - np.int64(first_id).view(np.uint64)):
            packed = EliasFano.encode(values)
            entry = {"n": packed.n, "low_bits": packed.low_bits, "parts": []}
            for piece in packed.parts():
                out.write(piece.tobytes())
                entry["parts"].append([at, piece.nbytes, piece.dtype.str])
                at += piece.nbytes
            footer["lists"].append(entry)
        tail = json.dumps(footer).encode()
        out.write(tail + len(tail).to_bytes(4, "little") + MARK)
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "n_docs": [len(ends)],
                                          "n_ids": [total]})

    order = ["doc_id", F.xxhash64("text")]
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                   .repartitionByRange(*order).sortWithinPartitions(*order))
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long").write.parquet(manifest)
    return spark.read.parquet(manifest)


class TokenFile:
    """One file of a store, for reading single documents or all."""

    def __init__(self, path: str):
        system, place = _open_folder(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        length, mark = self.file.read_at(8, size - 8)[:4], self.file.read_at(4, size - 4)
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        length = int.from_bytes(length, "little")
        footer = json.loads(self.file.read_at(length, size - 8 - length))
        self.width = np.dtype(f"<u{footer['width']}")
        self.without_id, self.first_id = footer["without_id"], footer["first_id"]
        self.ends, self.id_steps = [
            EliasFano(entry["n"], entry["low_bits"],
                      *[np.frombuffer(self.file.read_at(n, at), kind) for at, n, kind in entry["parts"]])
            for entry in footer["lists"]]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The token ids from place ``start`` to ``end`` of the file."""
        data = self.file.read_at((end - start) * self.width.itemsize, start * self.width.itemsize)
        return np.frombuffer(data, self.width)

    def doc_ids(self) -> pa.Array:
        """The documents' ids in order, absent ones first."""
        return pa.concat_arrays([pa.nulls(self.without_id, pa.int64()), pa.array(self.id_steps.decode() + self.first_id)])

    def document(self, i: int) -> np.ndarray:
        """The token ids of the ``i``-th document."""
        return self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it in the whole store, and
    the checksum covers its ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)   # one row per file
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                stored = TokenFile(path)
                ends, doc_ids = stored.ends.decode(), stored.doc_ids()
                starts = np.concatenate(([0], ends[:-1]))
                first = 0
                while first < len(ends):
                    last = max(int(np.searchsorted(ends, starts[first] + IDS_AT_ONCE, "right")), first + 1)
                    ids = stored.ids(int(starts[first]), int(ends[last - 1])).astype("<u4")
                    base = starts[first]
                    sums = [zlib.crc32(ids[s:e]) for s, e in zip(starts[first:last] - base, ends[first:last] - base)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": doc_ids[first:last], "start": starts[first:last] + offset,
                        "n_tokens": ends[first:last] - starts[first:last], "ids_crc32": pa.array(sums, pa.int64())})
                    first = last

    return (files.repartition(spark.sparkContext.defaultParallelism)
                 .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
