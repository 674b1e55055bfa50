"""Join of documents whose sets of word n-grams overlap: MinHash bands, then the full sets.

Documents with the same words in a row are one *text*.  Texts that agree on a whole band of MinHashes
meet in a bucket.  There all are first compared with a few of them, on their full n-gram sets, which is
enough where a bucket holds near copies of one thing.  In buckets that do not hang together after that,
all texts are compared with all, block by block, and a block tells only which of its texts hang together,
never its pairs.  Links are counted last, within each class and again in blocks.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.config import new_run_dir
from galeforce.llm.components import connected_components
from galeforce.llm.scratch import write_and_tidy
from galeforce.llm.texts import sorted_groups, split_words, text_slices, word_hashes

ROWS = 5  # MinHashes in a band
HUBS = 4  # texts of a bucket that all others are compared with first
SLICE_BYTES = 2 << 20  # text that a task works on at once, on either side of a comparison
BLOCK = 512  # texts that are compared with each other, or with another block, at once


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands of ``rows`` MinHashes that a pair of exactly ``similarity`` shares at least one of with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word n-grams and where each text's begin; then the word hashes likewise.

    A text of fewer than n words has one n-gram, all of it; a text without words has none.
    """
    words = split_words(texts)
    hashes, starts = word_hashes(words)[words.codes], words.starts
    sizes = np.diff(starts)
    grams = np.zeros(max(len(hashes), 1), dtype=np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    padded = np.concatenate([hashes, np.zeros(n, dtype=np.uint64)])
    room = np.repeat(starts[1:], sizes) - np.arange(len(hashes))  # words from here to the text's end
    for k in range(n):
        part = padded[k : k + len(hashes)]
        grams[: len(hashes)] = (grams[: len(hashes)] ^ np.where(room > k, part, np.uint64(0))) * odd
        grams ^= grams >> np.uint64(29)
    counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
    kept = np.arange(len(hashes)) - np.repeat(starts[:-1], sizes) < np.repeat(counts, sizes)
    return grams[: len(hashes)][kept], np.concatenate([[0], np.cumsum(counts)]), hashes, starts


def _buckets(grams: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket number per text and band; texts must have n-grams."""
    draws = np.random.default_rng(7).integers(0, 2**64, size=(2, bands * rows), dtype=np.uint64)
    buckets = np.zeros((len(starts) - 1, bands), dtype=np.uint64)
    for k, (flip, factor) in enumerate(draws.T):
        least = np.minimum.reduceat((grams ^ flip) * (factor | np.uint64(1)), starts[:-1])
        band = buckets[:, k // rows]
        band += np.uint64(k // rows + 1) if k % rows == 0 else np.uint64(0)
        band ^= least
        band *= np.uint64(0xD6E8FEB86659FD93)
        band ^= band >> np.uint64(32)
    return buckets


def _signer(n: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            texts = part.column("text")
            grams, starts, hashes, places = ngram_hashes(texts, n)
            some = np.diff(starts) > 0
            buckets = _buckets(grams, np.append(starts[:-1][some], len(grams)), bands, rows) if some.any() else np.zeros((0, bands), np.uint64)
            ends = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
            keys = [xxhash.xxh3_128_digest(hashes[a:b]) if b > a else None for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]
            lists = pa.ListArray.from_arrays(ends, pa.array(buckets.ravel().view(np.int64)))
            yield pa.record_batch([part.column("doc_id"), pa.array(keys, pa.binary()), lists, texts], ["doc_id", "key", "buckets", "text"])

    return sign


def _comparer(n: int, least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in text_slices(text_slices(batches, "text_a", SLICE_BYTES), "text_b", SLICE_BYTES):
            sets = []
            for side in ("text_a", "text_b"):
                grams, starts, _, _ = ngram_hashes(pairs.column(side), n)
                sets.append([np.unique(grams[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)])
            shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets, strict=True)])
            total = np.array([len(a) + len(b) for a, b in zip(*sets, strict=True)]) - shared
            yield pairs.select(["a", "b"]).filter(pa.array(shared >= least * total - 1e-9))

    return compare


def _linked(group: pa.RecordBatch, n: int, least: float) -> np.ndarray:
    """Which texts are linked, as a matrix: those of one block, or of the two ``side`` s of a pair of blocks."""
    grams, starts, _, _ = ngram_hashes(group.column("text"), n)
    row = np.repeat(np.arange(group.num_rows), np.diff(starts))
    order = np.lexsort((row, grams))
    grams, row = grams[order], row[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1]))
    grams, row = grams[new], row[new]
    sizes = np.bincount(row, minlength=group.num_rows)
    gram = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
    common = np.bincount(gram)[gram] > 1  # n-grams of one text alone are in no intersection
    gram, row = np.unique(gram[common], return_inverse=True)[1], row[common]
    shared = np.zeros((group.num_rows, group.num_rows), dtype=np.float32)
    bounds = np.searchsorted(gram, np.arange(0, (gram[-1] + 1 if len(gram) else 0) + 4096, 4096))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high > low:
            has = np.zeros((group.num_rows, 4096), dtype=np.float32)
            has[row[low:high], gram[low:high] % 4096] = 1
            shared += has @ has.T
    linked = shared >= least * (sizes[:, None] + sizes - shared) - 1e-4
    side = group.column("side").to_numpy()
    linked &= side[:, None] != side if side[0] else ~np.eye(group.num_rows, dtype=bool)
    return linked


def _counter(n: int, least: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "group"):
            linked, copies = _linked(group, n, least), group.column("copies").to_numpy()
            yield pa.record_batch([group.column("key"), pa.array(linked.sum(axis=1)), pa.array((linked * copies).sum(axis=1))], ["key", "texts", "documents"])

    return count


def _joiner(n: int, least: float):
    """Each text of a block with the first one it hangs together with, by any number of links."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "group"):
            linked = _linked(group, n, least)
            np.fill_diagonal(linked, True)
            first, before = np.arange(len(linked)), None
            while before is None or (first != before).any():
                before, first = first, np.where(linked, first, len(linked)).min(axis=1)
            moved = np.flatnonzero(first != np.arange(len(linked)))
            yield pa.record_batch([group.column("key").take(pa.array(moved)), group.column("key").take(pa.array(first[moved]))], ["a", "b"])

    return join


def _blocks(members: DataFrame, by: str) -> DataFrame:
    """Rows of ``members`` (``key`` and more) dealt so that any two with the same ``by`` meet in some ``group``."""
    blocks = members.groupBy(by).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = members.join(blocks, by).withColumn("own", F.pmod(F.hash("key"), "blocks"))
    each = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64(by, F.least("own", "other"), F.greatest("own", "other"))
    dealt = each.select(group.alias("group"), F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "key", "copies", "text")
    return dealt.repartition("group").sortWithinPartitions("group")


def near_copies(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``similarity`` or more of their word n-grams.

    Returns for every row ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class), ``n_links`` (other
    documents linked to it, exact copies too), ``n_linked_texts`` (different texts among them), ``class_key`` and
    ``text_hash``.  Words are runs without white space.  Null texts and texts without words are classes of
    their own without links or key.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """
    return _near_copies(docs, new_run_dir(docs.sparkSession, "near-join"), similarity, n, recall)


def _near_copies(docs: DataFrame, folder: str, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    spark = docs.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(os.path.join(folder, name))
        return spark.read.schema(frame.schema).parquet(os.path.join(folder, name))

    signed = docs.select("doc_id", "text").mapInArrow(_signer(n, bands_for(similarity, recall), ROWS), "doc_id long, key binary, buckets array<long>, text string")
    signed = written(signed, "signed")
    entries = signed.where("key is not null").select("key", F.explode("buckets").alias("bucket")).distinct()
    busy = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    entries = written(entries.join(busy, "bucket"), "entries")
    met = entries.select("key").distinct()
    texts = written(signed.select("key", "text").join(met, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies")), "texts")

    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
    hubs = entries.select("bucket", F.col("key").alias("hub"), rank.alias("rank")).where(F.col("rank") <= HUBS)
    pairs = entries.join(hubs, "bucket").where("key <> hub").select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()
    sides = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    links = written(sides.mapInArrow(_comparer(n, similarity), "a binary, b binary"), "hub-links")

    def clustered(links: DataFrame, name: str) -> DataFrame:
        found = connected_components(links, os.path.join(folder, name)).withColumnRenamed("node", "key")
        return met.join(found, "key", "left").select("key", F.coalesce("component", "key").alias("cluster"))

    placed = entries.join(clustered(links, "hub-clusters"), "key")
    apart = placed.groupBy("bucket").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), F.count("*").alias("n")).where(F.col("low") != F.col("high"))
    # A bucket of no more texts than hubs and one has had all its comparisons.
    open_entries = entries.join(apart.where(F.col("n") > HUBS + 1).select("bucket"), "bucket").join(texts, "key")
    links = links.union(written(_blocks(open_entries, "bucket").mapInArrow(_joiner(n, similarity), "a binary, b binary"), "block-links"))
    clusters = clustered(links, "clusters")
    members = texts.join(clusters, "key")
    shared = members.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1").select("cluster")
    counts = _blocks(members.join(shared, "cluster"), "cluster").mapInArrow(_counter(n, similarity), "key binary, texts long, documents long")
    counts = counts.groupBy("key").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))

    copies = signed.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    found = copies.join(clusters, "key", "left").join(counts, "key", "left").withColumn("cluster", F.coalesce("cluster", "key"))
    least = found.groupBy("cluster").agg(F.min("first").alias("class_id"))
    found = found.join(least, "cluster").select("key", "class_id", (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"), F.coalesce("texts", F.lit(0)).alias("n_linked_texts"), F.col("cluster").alias("class_key"))
    rows = signed.select("doc_id", "key", F.xxhash64("text").alias("text_hash"))
    none = F.lit(0).cast("long")
    empty = rows.where("key is null").select("doc_id", F.col("doc_id").alias("class_id"), none.alias("n_links"), none.alias("n_linked_texts"), F.lit(None).cast("binary").alias("class_key"), "text_hash")
    return rows.join(found, "key").select(empty.columns).union(empty)


def drop_near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class of :func:`near_copies` the smallest ``doc_id`` stays.

    Null ids come last.  Texts without words all stay, and repeated rows stay or go together.
    """

    def choose(folder: str) -> DataFrame:
        found = _near_copies(docs, folder, similarity)
        alone = F.when(F.col("class_key").isNull(), F.struct("doc_id", "text_hash"))
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("row")
        return found.groupBy("class_key", alone.alias("alone")).agg(first).select(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"))

    stays = write_and_tidy(docs.sparkSession, "near-join", choose)
    return docs.join(stays, docs["doc_id"].eqNullSafe(stays["_id"]) & (F.xxhash64(docs["text"]) == stays["_hash"]), "left_semi")
