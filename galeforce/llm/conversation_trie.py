"""The trie of all conversations: which openings they share, and what computing those once would save.

Turns are cut at half depth again and again, all halves of a level at the same time.  A shared opening up
to a cut gets a name, made from the names of its two halves; below the cut, that name stands for all that
came before.  So the upper trie and the forests under it never wait for each other, and a conversation of n
turns is settled after log2(n) steps, each over half as many rows as the one before.  Totals of
subtrees go back up over the same cuts: each node's own figures are put down once, on the smallest
conversation that has it, and what lies below a cut is grafted onto the half above.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.config import new_run_dir


def number_turns(turns: DataFrame, folder: str) -> DataFrame:
    """Adds ``place``: 0, 1, ... within each ``conv_id`` by ``turn`` (nulls first), then by the other columns.

    Rows are sorted over all conversations and written under ``folder``, so that one conversation may fill
    many tasks.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), *(c for c in turns.columns if c not in ("conv_id", "turn"))]
    path = os.path.join(folder, "sorted")
    turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = turns.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    parts = rows.groupBy("conv_id", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("conv_id", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(parts, ["conv_id", "_part"]).select(*turns.columns, (F.col("_at") + F.col("_shift")).alias("place"))


def _beyond(rows: DataFrame, longest: int, join: Callable[[Column, Column], Column], none: Column, folder: str, upwards: bool = False) -> DataFrame:
    """``conv_id``, ``place`` and ``value`` of ``rows`` with ``beyond``: the joined values of all places before, or after if ``upwards``.

    Places run from 0 to below ``longest``, without gaps; ``none`` is what lies beyond the last one.  The halves of
    each level are written under ``folder``.
    """
    if longest <= 1:
        return rows.select("conv_id", "place", "value", none.alias("beyond"))
    side = F.col("place") % 2
    cut = rows.groupBy("conv_id", F.shiftright("place", 1).alias("place")).agg(
        F.max(F.when(side == 0, F.col("value"))).alias("left"), F.max(F.when(side == 1, F.col("value"))).alias("right")
    )
    cut = _written(cut, os.path.join(folder, f"halves-{longest}"))
    left, right, beyond = F.col("left"), F.col("right"), F.col("beyond")
    whole = cut.select("conv_id", "place", F.when(right.isNull(), left).otherwise(join(left, right)).alias("value"))
    found = _beyond(whole, (longest + 1) // 2, join, none, folder, upwards).drop("value").join(cut, ["conv_id", "place"])
    above = F.when(right.isNull(), beyond).otherwise(join(right, beyond)) if upwards else beyond
    below = beyond if upwards else join(beyond, left)
    first, second = ((F.col("place") * 2 + i).alias("place") for i in (0, 1))
    halves = F.array(F.struct(first, left.alias("value"), above.alias("beyond")), F.struct(second, right.alias("value"), below.alias("beyond")))
    return found.select("conv_id", F.inline(halves)).where("value is not null")


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _name(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists, joined by commas in order, one list in memory at a time."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        for here, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if here != node:
                if node is not None:
                    yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
                node, digest = here, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of a node as texts of many ids each."""
    for batch in batches:
        rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
        lists = [(node, [conv for _, conv in group]) for node, group in groupby(rows, key=itemgetter(0))]
        ids = [",".join(map(str, convs)) for _, convs in lists]
        yield pa.record_batch([pa.array([n for n, _ in lists], pa.binary()), pa.array([c[0] for _, c in lists], pa.int64()), pa.array(ids, pa.string())], ["node", "first", "ids"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of a conversation, from the empty one (``depth`` 0) to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, nulls first, then by role
    and text.  A null role or text counts as empty, a repeated row as a turn of its own; rows without a
    ``conv_id`` are left out, and so are other columns.  ``conversations`` may list ids that have no turns.  No conversations
    give no rows.

    Returns ``conv_id`` (the smallest with this opening), ``depth``, ``parent_conv_id`` (that of the opening one turn
    shorter), ``n_convs``, ``n_children`` (different next turns), ``n_leaves`` (openings from here on that nothing follows),
    ``saved_tokens`` (characters of last turns that copies repeat, from here on) and ``ends_sha256`` (of the ids of
    conversations that end here, in order, joined by commas).
    """
    folder = new_run_dir(turns.sparkSession, "conversation-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turn = _name(F.char_length("role").cast("string"), F.lit(":"), "role", "text")
    places = number_turns(said, folder).select("conv_id", "place", turn.alias("value"), F.char_length("text").cast("long").alias("size"))
    places = _written(places, f"{folder}/turns")
    # One place more for each conversation: what comes before its end is the whole of it.
    end, nothing = F.lit(b""), F.lit(0).cast("long")
    ends = places.groupBy("conv_id").agg(F.count("*").alias("place"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        ends = ids.join(ends, "conv_id", "full").select("conv_id", F.coalesce("place", nothing).alias("place"))
    places = places.union(ends.select("conv_id", "place", end, nothing))
    longest = (ends.agg(F.max("place")).first()[0] or 0) + 1

    openings = _beyond(places.drop("size"), longest, _name, end, f"{folder}/names").withColumnRenamed("beyond", "node")
    openings = _written(openings.join(places.drop("value"), ["conv_id", "place"]), f"{folder}/openings")
    # A node is known by its name and also by where it is in its smallest conversation, which never has many rows.
    nodes = openings.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("place").alias("place"), F.count("*").alias("n_convs"))
    shorter = openings.select("conv_id", (F.col("place") + 1).alias("place"), F.col("node").alias("parent"), "size")
    nodes = _written(nodes.join(shorter, ["conv_id", "place"], "left"), f"{folder}/nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = _written(nodes.join(children, "node", "left").fillna(0, ["n_children", "size"]), f"{folder}/families")

    def totals(leaves: Column, saved: Column) -> Column:
        return F.struct(leaves.cast("long").alias("leaves"), saved.cast("long").alias("saved"))

    none = totals(nothing, nothing)
    own = nodes.select("conv_id", "place", totals(F.col("n_children") == 0, (F.col("n_convs") - 1) * F.col("size")).alias("value"))
    own = openings.select("conv_id", "place").join(own, ["conv_id", "place"], "left").withColumn("value", F.coalesce("value", none))
    grafted = _beyond(own, longest, lambda a, b: totals(a["leaves"] + b["leaves"], a["saved"] + b["saved"]), none, f"{folder}/totals", upwards=True)
    subtrees = openings.select("conv_id", "place", "node").join(grafted, ["conv_id", "place"]).groupBy("node").agg(
        F.sum(F.expr("value.leaves + beyond.leaves")).alias("n_leaves"), F.sum(F.expr("value.saved + beyond.saved")).alias("saved_tokens")
    )

    ended = openings.where(F.col("value") == end).select("node", "conv_id")
    lists = ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_lists, "node binary, first long, ids string")
    digests = lists.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(subtrees, "node").join(digests, "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(end, 256)).alias("ends_sha256"),
    )
