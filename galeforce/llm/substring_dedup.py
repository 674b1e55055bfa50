"""Removal of word passages that an earlier document already has.

Documents are packed into slices.  Every window of words belongs to the shard of its *anchor*, the
least of its short word groups by hash, so equal windows meet in one shard, and neighbouring windows
with one anchor travel as one passage.  Windows of an anchor that very many passages share are dealt by a
hash of all their words instead, so no shard gets them all.  Slices first compare anchors alone, because a
passage whose anchor only one document has repeats nothing, and most are such.  Of the others a slice sends each distinct one
once, with the smallest and largest id that has it, however many copies there are.  A shard indexes its
passages, streams them through the index to find the windows that occur more than once, and answers
with the smallest document id of each.  Slices then mark what is covered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.config import new_run_dir
from galeforce.llm.fm_index import FmIndex
from galeforce.llm.slices import pack_rows, unpack_rows, write_slices
from galeforce.llm.texts import Words, sorted_groups, split_words, word_hashes

SLICE_BYTES = 8 << 20
COMPARED_BYTES = 32 << 20  # text whose anchors are compared at once
SHARD_PASSAGES = 32_000  # distinct ones of a slice count once for each slice
ANCHOR_WORDS = 4
CROWD = 16_000  # passages of one anchor, half a shard's worth, from which its windows are dealt singly
MOST_CROWDED = 1 << 20  # anchors dealt so: any other has less than a millionth of all passages; results do not depend on it
COUNTED = 16  # one in so many slices is counted to find such anchors; results do not depend on it
MARKED_AT_ONCE = 1 << 16  # windows; bounds the memory of marking
NO_ID = np.iinfo(np.int64).max


class Passages(NamedTuple):
    """The passages of a slice by place, and its distinct ones in the order in which shards get them."""

    words: Words
    begins: np.ndarray  # first word of each passage
    docs: np.ndarray  # its row in the slice
    windows: np.ndarray  # how many windows start in it
    which: np.ndarray  # its distinct passage
    texts: pa.Array  # of each distinct passage
    anchors: np.ndarray


def _pack(columns: dict[str, np.ndarray | pa.Array]) -> bytes:
    return pack_rows(pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns)))


def _ids(rows: pa.RecordBatch, missing: int) -> np.ndarray:
    return pc.fill_null(rows.column("doc_id").cast(pa.int64()), missing).to_numpy(zero_copy_only=False)


def find_passages(texts: pa.Array, window: int, crowded: np.ndarray | None = None) -> Passages:
    """Cut texts into passages of windows with the same anchor.  The result depends on the arguments alone.

    Windows whose anchor is in ``crowded`` get a hash of all their words as anchor.
    """
    words = split_words(texts)
    hashes, starts = word_hashes(words)[words.codes], words.starts
    size = len(hashes)
    group = min(ANCHOR_WORDS, window)
    anchors = np.zeros(size, dtype=np.uint64)
    for k in range(group):
        anchors[: size - k] = (anchors[: size - k] ^ hashes[k:]) * np.uint64(0x9E3779B97F4A7C15)
        anchors ^= anchors >> np.uint64(31)
    reach, known = window - group + 1, 1
    while known < reach:  # the least anchor of every window
        step = min(known, reach - known)
        anchors[: size - step] = np.minimum(anchors[: size - step], anchors[step:])
        known += step
    anchors *= np.uint64(0xD6E8FEB86659FD93)  # least hashes are small ones; spread them, as shards are ranges of anchors
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole = np.repeat(starts[1:], np.diff(starts)) - np.arange(size) >= window
    if crowded is not None and len(crowded):
        single = np.flatnonzero(np.isin(anchors, crowded) & whole)
        mixed = np.zeros(len(single), dtype=np.uint64)
        for k in range(window):
            mixed = (mixed ^ hashes[single + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
        anchors[single] = mixed
    new = np.ones(size, dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
    begins = np.flatnonzero(new & whole)
    ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) if size else begins
    lengths = ends - begins + window
    places = np.concatenate([[0], np.cumsum(lengths)])
    every = np.repeat(begins - places[:-1], lengths) + np.arange(places[-1])
    lists = pa.ListArray.from_arrays(places.astype(np.int32), words.vocabulary.take(pa.array(words.codes[every])))
    coded = pc.binary_join(lists, " ").dictionary_encode()
    which = coded.indices.to_numpy()
    found = np.zeros(len(coded.dictionary), dtype=np.uint64)
    found[which] = anchors[begins]
    order = np.argsort(found, kind="stable")
    back = np.empty(len(order), dtype=np.int64)
    back[order] = np.arange(len(order))
    return Passages(words, begins, doc[begins], ends - begins + 1, back[which], coded.dictionary.take(pa.array(order)), found[order])


def _anchor_counter(window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("rows"):
                anchors, passages = np.unique(find_passages(unpack_rows(data.as_py()).column("text"), window).anchors, return_counts=True)
                yield pa.record_batch([pa.array(anchors.view(np.int64)), pa.array(passages)], ["anchor", "passages"])

    return count


def _crowded_anchors(slices: DataFrame, window: int) -> np.ndarray:
    some = slices.where(F.pmod(F.hash("slice"), F.lit(COUNTED)) == 0).select("rows")
    counts = some.mapInArrow(_anchor_counter(window), "anchor long, passages long").groupBy("anchor").agg(F.sum("passages").alias("passages"))
    found = counts.where(F.col("passages") * COUNTED >= CROWD).orderBy(F.desc("passages"), "anchor").limit(MOST_CROWDED).select("anchor").collect()
    return np.array([r.anchor for r in found], dtype=np.int64).view(np.uint64)


def _shares(anchors: np.ndarray, shares: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of each stretch of the sorted ``anchors`` that lies in one of so many equal ranges."""
    share = ((anchors >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
    cuts = (np.flatnonzero(np.diff(share)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(share)], strict=True):
        if b > a:
            yield int(share[a]), a, b


def _by_weight(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress better."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _from_weights(data: bytes, kind: type, size: int, start: int = 0) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8, size * width, start).reshape(width, size).T.copy().view(kind).ravel()


def _anchor_sender(window: int, ranges: int, crowded: np.ndarray):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("slice").to_pylist(), batch.column("rows"), strict=True):
                found = find_passages(unpack_rows(data.as_py()).column("text"), window, crowded)
                _, group = np.unique(found.anchors, return_inverse=True)
                least, most = np.full(len(group), NO_ID), np.full(len(group), -1)
                np.minimum.at(least, group[found.which], found.docs)
                np.maximum.at(most, group[found.which], found.docs)
                # 31 bits of the place in the range tell anchors apart, and the last bit tells whether several rows here have it.
                marks = (found.anchors * np.uint64(ranges) >> np.uint64(32)).astype(np.uint32) & ~np.uint32(1) | (least < most)[group]
                for share, a, b in _shares(found.anchors, ranges):
                    steps = np.diff(marks[a:b], prepend=np.uint32(0))
                    yield pa.record_batch([pa.array([share]), pa.array([number]), pa.array([a]), pa.array([b - a]), pa.array([zstandard.compress(_by_weight(steps))])], ["range", "slice", "first", "size", "marks"])
        pa.default_memory_pool().release_unused()  # later steps use the same worker

    return send


def _compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which passages have an anchor that other rows have too, as bits.  A few others may pass for such."""
    for part in sorted_groups(batches, "range"):
        sizes = part.column("size").to_numpy()
        steps = [_from_weights(zstandard.decompress(m.as_py()), np.uint32, n) for m, n in zip(part.column("marks"), sizes.tolist(), strict=True)]
        marks = np.concatenate([np.cumsum(s, dtype=np.uint32) for s in steps])
        origin = np.repeat(np.arange(len(sizes)), sizes)
        _, group = np.unique(marks >> np.uint32(1), return_inverse=True)
        least, most = np.full(len(group), NO_ID), np.full(len(group), -1)
        np.minimum.at(least, group, origin)
        np.maximum.at(most, group, origin)
        shared = (least < most)[group] | (marks & np.uint32(1)).astype(bool)
        pieces = np.split(shared, np.cumsum(sizes)[:-1])
        counts, bits = pa.array([int(p.sum()) for p in pieces]), pa.array([np.packbits(p).tobytes() for p in pieces])
        yield pa.record_batch([part.column("slice"), part.column("first"), part.column("size"), counts, bits], ["slice", "first", "size", "passages", "bits"])


def _pack_passages(texts: pa.Array, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> bytes:
    """Small packets are many, so they hold nothing but the data: no word has a line break."""
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")[0].as_buffer()
    numbers = [_by_weight(n) for n in (place.astype(np.uint32), low, high - low)]
    return zstandard.compress(b"".join([np.uint32(len(texts)).tobytes(), *numbers, text]))


def _unpack_passages(packet: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.decompress(packet)
    size = int(np.frombuffer(data, np.uint32, 1)[0])
    place, low, more = (_from_weights(data, kind, size, 4 + size * before) for kind, before in ((np.uint32, 0), (np.int64, 4), (np.int64, 12)))
    texts = pc.split_pattern(pa.array([data[4 + 20 * size :]]).cast(pa.string()), "\n").flatten()
    return texts, place.astype(np.int64), low, low + more


def _sender(window: int, shards: int, crowded: np.ndarray):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data, told in zip(batch.column("slice").to_pylist(), batch.column("rows"), batch.column("shared"), strict=True):
                rows = unpack_rows(data.as_py())
                found = find_passages(rows.column("text"), window, crowded)
                low, high = np.full(len(found.texts), NO_ID), np.full(len(found.texts), np.iinfo(np.int64).min)
                np.minimum.at(low, found.which, _ids(rows, NO_ID)[found.docs])  # rows without an id come after all
                np.maximum.at(high, found.which, _ids(rows, np.iinfo(np.int64).min)[found.docs])  # and lose nothing
                shared = np.zeros(len(found.texts), dtype=bool)
                for t in told.as_py():
                    shared[t["first"] : t["first"] + t["size"]] = np.unpackbits(np.frombuffer(t["bits"], np.uint8), count=t["size"])
                place = np.flatnonzero(shared)
                texts, low, high = found.texts.take(pa.array(place)), low[place], high[place]
                for shard, a, b in _shares(found.anchors[place], shards):
                    packet = _pack_passages(texts[a:b], place[a:b], low[a:b], high[a:b])
                    yield pa.record_batch([pa.array([shard]), pa.array([number]), pa.array([packet])], ["shard", "slice", "passages"])
        pa.default_memory_pool().release_unused()  # later steps use the same worker

    return send


def _answerer(window: int):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in sorted_groups(batches, "shard"):
            texts, places, lows, highs = zip(*(_unpack_passages(p.as_py()) for p in shard.column("passages")), strict=True)
            place, low, high = np.concatenate(places), np.concatenate(lows), np.concatenate(highs)
            origin = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            coded = pa.concat_arrays(texts).dictionary_encode()
            del texts, places, lows, highs
            which = coded.indices.to_numpy()
            first = np.full(len(coded.dictionary), NO_ID)
            np.minimum.at(first, which, low)
            counts, earliest = _earliest(coded.dictionary, first, window)
            starts = np.concatenate([[0], np.cumsum(counts)])
            told = np.minimum.reduceat(earliest, starts[:-1])[which] < high
            which, place, origin = which[told], place[told], origin[told]
            edges = [*np.flatnonzero(np.diff(origin, prepend=-1)).tolist(), len(origin)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part, mine = int(origin[a]), slice(a, b)
                sizes = counts[which[mine]]
                stops = np.concatenate([[0], np.cumsum(sizes)])
                values = earliest[np.repeat(starts[which[mine]] - stops[:-1], sizes) + np.arange(stops[-1])]
                data = _pack({"passage": place[mine], "earliest": pa.ListArray.from_arrays(stops.astype(np.int32), values)})
                yield pa.record_batch([shard.column("slice")[part : part + 1], pa.array([data])], ["slice", "answer"])
        pa.default_memory_pool().release_unused()  # later steps use the same worker

    return answer


def _earliest(passages: pa.Array, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows per distinct passage, and the smallest document id that has each of them."""
    words = split_words(passages)
    sizes = np.diff(words.starts)
    text = np.zeros(len(words.codes) + len(sizes) + 1, dtype=np.int32)  # a 0 before each passage and at the end
    position = np.arange(len(words.codes)) + np.repeat(np.arange(len(sizes)), sizes) + 1
    text[position] = words.codes + 1
    ids = np.full(len(text), NO_ID)
    ids[position] = np.repeat(first, sizes)
    counts = sizes - window + 1
    starts = np.concatenate([[0], np.cumsum(counts)])
    windows = np.repeat(words.starts[:-1] + np.arange(len(sizes)) + 1 - starts[:-1], counts) + np.arange(starts[-1])
    index = FmIndex(text, len(words.vocabulary) + 1, window)
    earliest = np.repeat(first, counts)
    again, row = index.search(text, windows, window)
    earliest[again] = index.least(ids)[row]
    return counts, earliest


def _marker(window: int, crowded: np.ndarray, finish: Callable[[pa.RecordBatch, Words, np.ndarray], pa.RecordBatch]):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, answers in zip(batch.column("rows"), batch.column("answers"), strict=True):
                rows = unpack_rows(data.as_py())
                words, begins, docs, windows, which, texts, _ = find_passages(rows.column("text"), window, crowded)
                at = np.full(len(texts), -1, dtype=np.int32)
                del texts, _
                covered = np.zeros(len(words.codes) + 1, dtype=np.int32)
                told = [unpack_rows(a) for a in answers.as_py() or []]
                if told:  # all shards' answers at once: there are more shards the more documents there are
                    passage = np.concatenate([t.column("passage").to_numpy() for t in told])
                    lists = pa.concat_arrays([t.column("earliest") for t in told])
                    del told
                    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
                    at[passage] = np.arange(len(passage))
                    own = _ids(rows, np.iinfo(np.int64).min)
                    hits = np.flatnonzero(at[which] >= 0)
                    for hit in np.array_split(hits, int(windows[hits].sum()) // MARKED_AT_ONCE + 1):
                        counts = windows[hit]
                        stops = np.concatenate([[0], np.cumsum(counts)])
                        step = np.arange(stops[-1]) - np.repeat(stops[:-1], counts)
                        earliest = values[np.repeat(offsets[at[which[hit]]], counts) + step]
                        begin = (np.repeat(begins[hit], counts) + step)[earliest < np.repeat(own[docs[hit]], counts)]
                        covered[begin] += 1  # a window is in one passage only, so no place comes twice
                        covered[begin + window] -= 1
                    del passage, lists, values, offsets, hits
                del begins, docs, windows, which, at
                yield finish(rows, words, np.cumsum(covered[:-1], dtype=np.int32) > 0)
        pa.default_memory_pool().release_unused()  # later steps use the same worker

    return mark


def _kept_texts(words: Words, removed: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Words removed per text, and the other words joined by single spaces."""
    before = np.concatenate([[0], np.cumsum(removed)])[words.starts]
    lists = pa.ListArray.from_arrays((words.starts - before).astype(np.int32), words.vocabulary.take(pa.array(words.codes[~removed])))
    return np.diff(before), pc.binary_join(lists, " ")


def _report(rows: pa.RecordBatch, words: Words, removed: np.ndarray) -> pa.RecordBatch:
    gone, text = _kept_texts(words, removed)
    return pa.record_batch([rows.column("doc_id"), pa.array(np.diff(words.starts)), pa.array(gone), text], ["doc_id", "n_words", "n_removed", "text"])


def _rewrite(rows: pa.RecordBatch, words: Words, removed: np.ndarray) -> pa.RecordBatch:
    gone, text = _kept_texts(words, removed)
    place = rows.schema.get_field_index("text")
    return rows.set_column(place, rows.schema.field(place), pc.if_else(pa.array(gone > 0), text.cast(rows.schema.field(place).type), rows.column("text")))


def _run(docs: DataFrame, window: int, finish: Callable, schema) -> DataFrame:
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "substring-dedup")
    slices = write_slices(docs, f"{folder}/slices", SLICE_BYTES)
    ranges = max(1, -(-(slices.agg(F.sum("size")).first()[0] or 0) // COMPARED_BYTES))
    crowded = _crowded_anchors(slices, window)
    anchors = slices.select("slice", "rows").mapInArrow(_anchor_sender(window, ranges, crowded), "range long, slice long, first long, size long, marks binary")
    compared = anchors.repartition("range").sortWithinPartitions("range").mapInArrow(_compare_anchors, "slice long, first long, size long, passages long, bits binary")
    shared = compared.groupBy("slice").agg(F.sum("passages").alias("passages"), F.collect_list(F.struct("first", "size", "bits")).alias("shared"))
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.schema(shared.schema).parquet(f"{folder}/shared").where("passages > 0")
    shards = max(1, -(-(shared.agg(F.sum("passages")).first()[0] or 0) // SHARD_PASSAGES))
    asked = slices.join(shared, "slice").select("slice", "rows", "shared")
    sent = asked.mapInArrow(_sender(window, shards, crowded), "shard long, slice long, passages binary")
    answers = sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(_answerer(window), "slice long, answer binary")
    answers.groupBy("slice").agg(F.collect_list("answer").alias("answers")).write.parquet(f"{folder}/answers")
    told = spark.read.schema("slice long, answers array<binary>").parquet(f"{folder}/answers")
    return slices.join(told, "slice", "left").select("rows", "answers").mapInArrow(_marker(window, crowded, finish), schema)


def measure_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the kept words, joined by single spaces) for
    every row.  Words are runs without white space, and a window is ``window`` of them in a row.  Windows are
    judged on the input, not on what is left.  Null texts have no words.  Rows with the same id do not
    count as earlier than each other; rows without an id lose nothing and take nothing from others.
    """
    return _run(docs.select("doc_id", "text"), window, _report, "doc_id long, n_words long, n_removed long, text string")


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with all its columns and the text :func:`measure_repeats` leaves; untouched texts keep their white space."""
    return _run(docs, window, _rewrite, docs.schema)
