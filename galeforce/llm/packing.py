"""Packing token pieces into as few training sequences of a fixed capacity as possible.

Pieces are dealt to groups of bounded size, and each group is packed by best-fit decreasing.  A
lower bound from dual-feasible functions says how many sequences a group needs at least.  Groups give
up their loosest sequence, and more of them where they lie above that bound; the pieces of all
given-up sequences meet in new, fewer groups and are packed again, until one group is left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.config import new_run_dir
from galeforce.llm.bpe import SLICE_BYTES, WordEncoder, binary_runs
from galeforce.llm.texts import text_slices

GROUP_PIECES = 50_000


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    Each dual-feasible function weighs lengths so that no full sequence weighs over 1; the summed weight
    is then a lower bound.  Two families are tried: one rounds large pieces up to a whole sequence and
    leaves out equally small ones, the other rounds to multiples of 1/k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    number, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * size)])
    small = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - small + 1]
    partly = total[capacity - small + 1] - total[small]
    best = int((whole + -(-partly // capacity)).max())
    for k in range(1, 50):
        exact = size * (k + 1) % capacity == 0
        weight = np.where(exact, size * k, size * (k + 1) // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int((weight * counts).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each piece the number of its sequence, and its offset there."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set if a sequence has r tokens of room
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number, made = capacity, made, made + 1
        bins[i], offsets[i] = number, capacity - room
        if room > length:
            open_bins[room - length].append(number)
            rooms |= 1 << (room - length)
    return bins, offsets


def cut_documents(docs: DataFrame, encoder: WordEncoder, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every document with ``end_id`` after its last, cut where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``token_ids`` (binary: little-endian unsigned 32-bit ids).  A null or empty text is just its end.
    Repeated rows each keep their pieces; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, starts = encoder.encode(part.column("text"))
            starts = starts + np.arange(len(starts))
            closed = np.full(starts[-1], end_id, dtype="<u4")
            inner = np.ones(len(closed), dtype=bool)
            inner[starts[1:] - 1] = False
            closed[inner] = ids
            pieces = -(-(starts[1:] - starts[:-1]) // capacity)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = np.concatenate([starts[doc] + piece * capacity, starts[-1:]])
            columns = [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(np.diff(ends)), binary_runs(closed, ends)]
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])
        pa.default_memory_pool().release_unused()  # later steps use the same worker

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, token_ids binary")


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every row of ``pieces`` in a sequence: adds ``sequence_id`` and ``offset`` (gapless from 0).

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns are carried along, so keep them
    few.  Each round is written to the shared folder, and no group holds more than about
    ``group_pieces`` rows.  Equal lengths and repeated rows are placed like any others; no rows give none.
    """
    spark, folder = pieces.sparkSession, new_run_dir(pieces.sparkSession, "packing")
    fields = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, settled boolean"
    waiting_path = os.path.join(folder, "pieces")
    pieces.write.parquet(waiting_path)
    waiting = spark.read.parquet(waiting_path)
    done: list[DataFrame] = []
    groups = None
    while groups != 1:
        most = max(1, -(-waiting.count() // group_pieces))
        groups = most if groups is None else min(most, groups // 2)
        path = os.path.join(folder, f"round-{len(done)}")
        waiting.repartition(groups).mapInArrow(_packer(capacity, len(done), last=groups == 1), schema).write.parquet(path)
        placed = spark.read.schema(schema).parquet(path)
        done.append(placed.where("settled").drop("settled"))
        waiting = placed.where("not settled").select(fields)
    result = done[0]
    for placed in done[1:]:
        result = result.unionByName(placed)
    return result


def _packer(capacity: int, turn: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        group = pa.concat_batches(held)
        lengths = group.column("length").to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        settled = np.ones(len(filled), dtype=bool)
        if not last:
            above = len(filled) - least_sequences(lengths, capacity)
            settled[np.argsort(filled, kind="stable")[: 1 + 8 * above]] = False
        first = ((turn << 24) + TaskContext.get().partitionId()) << 32
        yield pa.record_batch([*group.columns, pa.array(first + bins), pa.array(offsets), pa.array(settled[bins])], [*group.schema.names, "sequence_id", "offset", "settled"])

    return run


def pack_documents(docs: DataFrame, encoder: WordEncoder, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each piece of each document goes: :func:`cut_documents` with ``ids_crc32`` in place of the ids, and :func:`pack`."""
    pieces = cut_documents(docs, encoder, capacity, end_id)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), capacity)
