"""Documents packed into as few training sequences of fixed length as possible.

Every text becomes token ids with an end id; only texts longer than a sequence
are cut.  The pieces are dealt to groups that are packed on their own, each
longest piece first into the fullest sequence with room.  Lower bounds from
dual-feasible functions show how far a group can be from the best packing.

A group that meets its bound is certified and gives up only its few emptiest
sequences, whose room other groups can use.  A group above its bound gives up the
emptier half of its sequences.  What is given up is dealt anew to fewer groups and
packed again, until a single group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.token_store import shared_encoder, slices
from tidemark.session import new_output_dir, shared_dir

PIECES_PER_GROUP = 50_000
EMPTIEST = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place of every length; ``lengths`` must descend and fit ``capacity``."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0                                    # bit r is set if a bin has exactly r left
    bins, places, used = [], [], 0
    for length in lengths.tolist():
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, used
            used += 1
        bins.append(chosen)
        places.append(capacity - room)
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return np.array(bins, np.int64), np.array(places, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can go below.

    A dual-feasible function maps lengths so that what fits one bin still does;
    the mapped lengths' sum over the mapped capacity bounds the number of bins.
    Two families are tried with every threshold: one counts long pieces as full
    bins and short ones as nothing, the other rounds to parts of a bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int((counts * sizes).sum()) // capacity)
    for least in range(1, capacity // 2 + 1):
        full = np.where(sizes > capacity - least, capacity, np.where(sizes >= least, sizes, 0))
        best = max(best, -(-int((counts * full).sum()) // capacity))
        parts = capacity // least
        rounded = np.where(2 * sizes > capacity, parts - (capacity - sizes) // least, sizes >= least)
        best = max(best, -(-int((counts * rounded).sum()) // parts))
    return best


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``row_id, piece, sequence_id, offset`` for pieces of ``length`` up to ``capacity``.

    ``row_id`` and ``piece`` identify a piece and must stay the same when the
    frame is read again.
    """
    shared_dir(pieces.sparkSession)

    def pack(round_number: int, last: bool):
        def pack_group(key: tuple, group: pa.Table) -> pa.Table:
            columns = {name: group.column(name).to_numpy() for name in ("row_id", "piece", "length")}
            order = np.lexsort((columns["piece"], columns["row_id"], -columns["length"]))
            row_id, piece, lengths = (columns[name][order] for name in ("row_id", "piece", "length"))
            bins, places = best_fit_decreasing(lengths, capacity)
            filled = np.bincount(bins, lengths)
            given_up = 0 if last else -(-len(filled) // 2)
            if len(filled) == fewest_bins(lengths, capacity):
                given_up = min(given_up, EMPTIEST)
            settled = np.ones(len(filled), bool)
            settled[np.argsort(filled, kind="stable")[:given_up]] = False
            settled |= filled == capacity
            first = (round_number << 56) + (key[0].as_py() << 24)
            return pa.table({"row_id": row_id, "piece": piece, "length": lengths, "sequence_id": first + bins,
                             "offset": places, "settled": settled[bins]})
        return pack_group

    waiting, results, number = pieces.select("row_id", "piece", "length"), [], 0
    while True:
        groups = max(-(-waiting.count() // PIECES_PER_GROUP), 1)
        group = F.pmod(F.xxhash64("row_id", "piece", F.lit(number)), F.lit(groups)).alias("group")
        packed = (waiting.groupBy(group).applyInArrow(
            pack(number, groups == 1),
            "row_id long, piece int, length int, sequence_id long, offset long, settled boolean")).checkpoint()
        results.append(packed.where("settled").select("row_id", "piece", "sequence_id", "offset"))
        if groups == 1:
            break
        waiting, number = packed.where("not settled").select("row_id", "piece", "length"), number + 1
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """``row_id, doc_id, piece, start, length, ids, ids_crc32`` of every piece of ``doc_id, text`` rows.

    ``ids`` are little-endian integers of two bytes, or four for vocabularies
    above 65,536.  The checksum covers them as four-byte integers.  The pieces
    are stored, so that row ids stay.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json, end_id)
        for batch in batches:
            for part in slices(batch):
                ids, counts = encoder.encode(part.column("text"))
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # Counted from the end, every piece but the first is full.
                start = np.maximum(counts[row] - (pieces[row] - piece) * capacity, 0)
                end = counts[row] - (pieces[row] - piece - 1) * capacity
                first = (np.cumsum(counts) - counts)[row]
                wide = ids.astype("<u4")
                sums = [zlib.crc32(wide[a:b]) for a, b in zip((first + start).tolist(), (first + end).tolist())]
                offsets = (np.append(first + start, len(ids)) * ids.itemsize).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id").take(taken), part.column("doc_id").take(taken), pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(end - start, pa.int32()), packed, pa.array(sums, pa.int64())],
                    ["row_id", "doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    path = new_output_dir(docs.sparkSession, "document_pieces")
    (docs.withColumn("row_id", F.monotonically_increasing_id()).select("row_id", "doc_id", "text")
         .mapInArrow(cut, "row_id long, doc_id long, piece int, start long, length int, ids binary, ids_crc32 long")
         .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` token ids.

    Every text ends with ``end_id``; an absent text is empty.  A text that is
    longer than a sequence is cut into full pieces, of which the first may be
    shorter.  Rows may lack an id or share one.  Returns one row for each piece:
    ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``, where
    ``start`` counts the document's ids before the piece and ``offset`` those
    before it in its sequence.
    """
    pieces = cut_documents(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                       F.coalesce(F.col(text_col), F.lit("")).alias("text")), tokenizer_json, end_id, capacity)
    return pieces.join(pack_pieces(pieces, capacity), ["row_id", "piece"]).drop("row_id")


def join_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the ids of every sequence in one value, for writing training files."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))
