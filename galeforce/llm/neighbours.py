"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

A sample of the vectors is halved again and again into leaves of equal size, whose means are the
centroids.  A vector goes to the list of its nearest centroid, and to others that are almost as near, so
that vectors at a border are found from both sides.  Near centroids are found by a walk over a graph that links
each centroid with those around it.  A query reads the lists whose centroid is not much
further than the nearest, up to a share of all lists, so that it finds as much in a large table as in a
small one.  Long lists are split into parts and their queries into blocks, so no task holds more than a
part's vectors and a block's queries.  Every step sees all rows; only the
centroids come from a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.config import new_run_dir
from galeforce.llm.texts import gather_runs, sorted_groups

SHARE = 8  # a query reads up to one in so many lists
LEAST_READ = 64  # or up to so many, if that is more
LINKS = 16  # nearest centroids that each one is linked with
ENTRIES = 16  # centroids at which a walk over the graph starts
WALKED = 48  # a walk ends when its nearest so many centroids, or all it looks for, lead to no nearer one
PAIRS_AT_ONCE = 1 << 16  # distances computed at once
PART_ROWS = 20_000  # vectors of a list, and queries that read it, that one task compares at once


class Index(NamedTuple):
    """Centroids of the lists and the links between them.  ``radius`` is the largest norm of any vector.

    One more coordinate gives all vectors the norm ``radius``; nearest by distance is then largest by product.
    """

    centroids: np.ndarray
    links: np.ndarray
    link_starts: np.ndarray
    radius: float


def _lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _halved(vectors: np.ndarray, leaf: int, draw: np.random.Generator) -> Iterator[np.ndarray]:
    """Means of equal leaves, cut where two means of a cluster are about equally far."""
    if len(vectors) <= leaf:
        yield vectors.mean(axis=0)
        return
    means = vectors[draw.choice(len(vectors), 2, replace=False)]
    for _ in range(8):
        side = vectors @ (means[1] - means[0])
        right = side > np.median(side)
        if right.all() or not right.any():
            break
        means = np.stack([vectors[~right].mean(axis=0), vectors[right].mean(axis=0)])
    order = np.argsort(vectors @ (means[1] - means[0]), kind="stable")
    for half in (order[: len(order) // 2], order[len(order) // 2 :]):
        yield from _halved(vectors[half], leaf, draw)


def _linked(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each centroid, in both directions, as runs and where each begins.

    They lead to its nearest ones, and to those before and after it, which hold the graph together.
    """
    total, norms = len(centroids), (centroids**2).sum(axis=1)
    place = np.arange(total)
    near = [np.argpartition(norms - 2 * centroids[i : i + 512] @ centroids.T, min(LINKS, total - 1), axis=1)[:, : LINKS + 1] for i in range(0, total, 512)]
    ends = np.column_stack([(place + 1) % total, np.concatenate(near)])
    starts, ends = np.repeat(place, ends.shape[1]), ends.ravel()
    pairs = np.unique(np.concatenate([starts * total + ends, ends * total + starts]))
    return pairs % total, np.searchsorted(pairs, np.arange(total + 1) * total)


def build_index(sample: np.ndarray, radius: float, lists: int) -> Index:
    draw = np.random.default_rng(7)
    centroids = np.stack(list(_halved(_lifted(sample, radius), max(1, -(-len(sample) // lists)), draw)))
    return Index(centroids, *_linked(centroids), radius)


def near_centroids(points: np.ndarray, index: Index, number: int) -> tuple[np.ndarray, np.ndarray]:
    """For each lifted point about its ``number`` nearest centroids, in any order, and their distances.

    All points walk the graph at once.  Each step follows the links of the nearest centroids met so far.
    """
    total = len(index.centroids)
    number = min(number, total)
    walked = min(max(number, WALKED), total)
    squares = np.full((len(points), total), np.inf)
    followed = np.zeros(squares.shape, dtype=bool)
    fresh = np.zeros(squares.shape, dtype=bool)
    fresh[:, np.linspace(0, total - 1, ENTRIES).astype(int)] = True
    while fresh.any():
        point, centroid = np.nonzero(fresh)
        for start in range(0, len(point), PAIRS_AT_ONCE):
            at = point[start : start + PAIRS_AT_ONCE], centroid[start : start + PAIRS_AT_ONCE]
            apart = points[at[0]] - index.centroids[at[1]]
            squares[at] = np.einsum("ij,ij->i", apart, apart)
        limit = np.partition(squares, walked - 1, axis=1)[:, walked - 1, None]
        follow = (squares <= limit) & (squares < np.inf) & ~followed
        followed |= follow
        point, centroid = np.nonzero(follow)
        fresh[:] = False
        linked, starts = gather_runs(index.links, index.link_starts, centroid)
        fresh[np.repeat(point, np.diff(starts)), linked] = True
        fresh &= squares == np.inf
    lists = np.argpartition(squares, number - 1, axis=1)[:, :number]
    return lists, np.sqrt(np.take_along_axis(squares, lists, axis=1))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _router(index: Index, ratio: float, most: int, query: bool):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                vectors = _matrix(part.column("vector"))
                points = np.column_stack([vectors, np.zeros(len(vectors))]) if query else _lifted(vectors, index.radius)
                if query:  # a query's length does not change its order of products
                    points *= index.radius / np.linalg.norm(points, axis=1, keepdims=True)
                lists, distance = near_centroids(points, index, most)
                near = distance <= ratio * distance.min(axis=1, keepdims=True) + 1e-12
                ends = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
                yield pa.record_batch([pa.ListArray.from_arrays(ends, lists[near]), part.column("id"), part.column("vector")], ["lists", "id", "vector"])

    return route


def _largest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest finite scores of each row; of equal ones the first count."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else -np.inf
    row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows, summed in order: a matrix product's last bits depend on its shape."""
    return np.cumsum(left * right, axis=1)[:, -1]


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "list", "part", "block"):
            asks = group.column("query").to_numpy(zero_copy_only=False)
            ids, vectors = group.column("id").to_numpy(), _matrix(group.column("vector"))
            if asks.all() or not asks.any():
                continue
            order = np.argsort(ids[~asks], kind="stable")
            candidates, found = ids[~asks][order], vectors[~asks][order]
            different, which = np.unique(found, axis=0, return_inverse=True)  # equal vectors must tie
            for start in range(0, int(asks.sum()), 256):
                own, asked = ids[asks][start : start + 256], vectors[asks][start : start + 256]
                scores = (asked @ different.T)[:, which]
                scores[own[:, None] == candidates] = -np.inf
                row, best = _largest(scores, k)
                yield pa.record_batch([pa.array(own[row]), pa.array(candidates[best]), pa.array(_products(asked[row], found[best]))], ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, asks: Column, k: int = 20, sample_rows: int = 20_000, list_rows: int = 256, copies: int = 4, border: float = 1.06, reach: float = 1.5) -> DataFrame:
    """The ``k`` nearest other vectors of every row of ``vectors`` (``vec_id``, ``embedding``) for which ``asks`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision; ties
    go to the smaller ``vec_id``.  The centroids are fitted on ``sample_rows`` vectors, about one for every
    ``list_rows`` vectors of the table but at least 8 of the sample to each.  A vector is kept in up to
    ``copies`` lists within ``border`` times its nearest distance; a query reads lists within ``reach`` times,
    the nearest eighth of all lists at most (64 if that is more).
    A query whose lists hold too few others is compared with every vector.  With ``list_rows`` above the number of
    vectors there is one list, and the search is exact.

    Null ids, and vectors that are null, zero or of another length than most, or hold a null or non-finite
    component, take no part.  Of rows with the same id, the one with the least vector counts.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "neighbours")
    components = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(components, lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = usable.where(F.size("embedding") == lengths.length).groupBy("vec_id").agg(F.min(F.struct("embedding")).alias("row"), F.max(asks).alias("asks"))
    rows.select(F.col("vec_id").cast("long").alias("id"), F.transform("row.embedding", lambda x: x.cast("double")).alias("vector"), "asks").write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, radius = rows.agg(F.count("*"), F.max(norm)).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    lists = max(1, min(total // list_rows, sample.num_rows // 8))
    index = build_index(_matrix(sample.column("vector").combine_chunks()), radius, lists)

    shape = "lists array<long>, id long, vector array<double>"
    posted = rows.select("id", "vector").mapInArrow(_router(index, border, copies, query=False), shape)
    posted.select(F.explode("lists").alias("list"), "id", "vector").write.parquet(f"{folder}/lists")
    posted = spark.read.parquet(f"{folder}/lists")
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    queries = rows.where("asks").select("id", "vector")

    def best(found: DataFrame) -> DataFrame:
        """Each query's ``k`` nearest, once each.  A vector found in two lists has one rank, so tasks send few more than ``k``."""
        rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).distinct()

    def compare(asked: DataFrame) -> DataFrame:
        """Best candidates of each (lists, id, vector) of ``asked`` in each part of its lists."""
        asked = asked.select(F.explode("lists").alias("list"), "id", "vector")
        blocks = asked.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("blocks"))
        sizes = F.broadcast(parts.join(blocks, "list"))
        part, block = F.pmod(F.hash("id"), "parts").alias("part"), F.pmod(F.hash("id"), "blocks").alias("block")
        every = {name: F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1)).alias(name) for name in ("part", "block")}
        kept = posted.join(sizes, "list").select("list", part, every["block"], F.lit(False).alias("query"), "id", "vector")
        sent = asked.join(sizes, "list").select("list", every["part"], block, F.lit(True).alias("query"), "id", "vector")
        groups = kept.union(sent).repartition("list", "part", "block").sortWithinPartitions("list", "part", "block")
        return best(groups.mapInArrow(_searcher(k), schema))

    read = min(len(index.centroids), max(LEAST_READ, len(index.centroids) // SHARE))
    queries.mapInArrow(_router(index, reach, read, query=True), shape).write.parquet(f"{folder}/asked")
    compare(spark.read.parquet(f"{folder}/asked")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1)).select(F.col("query_id").alias("id"))
    short = queries.join(enough, "id", "left_anti")
    if total > 1 and not short.isEmpty():
        everywhere = short.select(F.sequence(F.lit(0).cast("long"), F.lit(len(index.centroids) - 1).cast("long")).alias("lists"), "id", "vector")
        found = best(found.union(compare(everywhere)).drop("rank"))
    return found.select("query_id", "rank", "vec_id", "score")
