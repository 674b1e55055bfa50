"""Exact deduplication as a stream with keyed state that never expires.

Arriving documents are appended to a log with a digest of their normalised text.  A stream reads the
log and keeps, per digest and on disk, which document stays, where its content lies in the log, and
how many share the digest.  A later run with the same folder goes on from that state.  Where documents
share a digest, their whole texts are compared, so a collision never joins different texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.config import new_run_dir
from galeforce.llm.scratch import write_and_tidy

# White space that does not count: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = "\t\n\x0b\x0c\r "
# State lives on disk; many small stores would waste most of the room RocksDB sets aside for each.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def append_arrivals(docs: DataFrame, folder: str, digest_length: int = 64) -> None:
    """Log ``docs`` under ``folder``: the whole row, its digest, its code points and a place of its own."""
    rank = F.struct(
        F.char_length(F.coalesce("text", F.lit(""))).alias("n_points"),
        F.bitwise_not("doc_id").alias("id_order"),  # smaller ids rank higher, null ids lowest
        F.concat_ws("/", F.lit(uuid.uuid4().hex[:12]), F.monotonically_increasing_id()).alias("place"),
    )
    digest = F.substring(F.sha2(normalised(F.col("text")), 256), 1, digest_length)
    docs.select(digest.alias("digest"), rank.alias("rank"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")).write.mode("append").parquet(os.path.join(folder, "log"))


def update_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream what is new in the log into the state, and return the state: ``digest``, ``best`` and ``copies``."""
    log, state = os.path.join(folder, "log"), os.path.join(folder, "state")
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        arrivals = spark.readStream.schema(spark.read.parquet(log).schema).parquet(log)
        kept = arrivals.groupBy("digest").agg(F.max("rank").alias("best"), F.count("*").alias("copies"))
        kept.writeStream.format("noop").outputMode("update").option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.format("statestore").load(state).select("key.digest", F.col("value.max").alias("best"), F.col("value.count").alias("copies"))


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged document with the one that stays for its text.

    Returns ``doc`` (the logged row), ``digest``, ``keep_id``, ``group_size`` and ``kept``.  Texts are equal
    if they agree in all but white space, and a null text counts as empty.  Of equal texts the one with most
    code points stays, then the smallest ``doc_id``, then one of the repeated rows; null ids come last.
    """
    log, state = spark.read.parquet(os.path.join(folder, "log")), update_state(spark, folder)
    run = uuid.uuid4().hex[:12]
    # Only texts whose digest came more than once are compared, each with the text that stays.
    repeated = log.join(state.where("copies > 1"), "digest").select("digest", "rank.place", F.col("best.place").alias("stays"), F.col("doc.text").alias("text"))
    repeated = _written(repeated, os.path.join(folder, f"repeated-{run}"))
    stays = repeated.where("place = stays").select("stays", F.col("text").alias("kept_text"))
    differs = normalised(F.col("text")) != normalised(F.col("kept_text"))
    collided = _written(repeated.where("place <> stays").join(stays, "stays").where(differs).select("digest").distinct(), os.path.join(folder, f"collided-{run}"))
    found = log.join(state, "digest").select("doc", "digest", "rank", "best", F.col("copies").alias("group_size"))
    if not collided.isEmpty():
        again = log.join(collided, "digest", "left_semi").withColumn("whole", normalised(F.col("doc.text")))
        apart = again.groupBy("digest", "whole").agg(F.max("rank").alias("best"), F.count("*").alias("group_size"))
        again = again.join(apart, ["digest", "whole"]).select("doc", "digest", "rank", "best", "group_size")
        found = found.join(collided, "digest", "left_anti").unionByName(again)
    return found.select("doc", "digest", F.bitwise_not("best.id_order").alias("keep_id"), "group_size", (F.col("rank.place") == F.col("best.place")).alias("kept"))


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def deduplicate(docs: DataFrame) -> DataFrame:
    """:func:`find_copies` of one table, with a state of its own in the shared folder."""
    folder = new_run_dir(docs.sparkSession, "exact-dedup")
    append_arrivals(docs, folder)
    return find_copies(docs.sparkSession, folder)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`find_copies` keeps, one for each text; of repeated rows one."""

    def choose(folder: str) -> DataFrame:
        append_arrivals(docs.select("doc_id", "text"), folder)
        same = find_copies(docs.sparkSession, folder).select("doc.doc_id", F.xxhash64("doc.text").alias("hash"), "kept")
        return same.groupBy(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash")).agg(F.count("*").alias("rows"), F.max("kept").alias("kept")).where("kept").drop("kept")

    stays = write_and_tidy(docs.sparkSession, "exact-dedup", choose)

    def rows_of(some: DataFrame) -> DataFrame:
        return docs.join(some, docs["doc_id"].eqNullSafe(some["_id"]) & (F.xxhash64(docs["text"]) == some["_hash"]), "left_semi")

    repeated = stays.where("rows > 1")
    left = rows_of(stays.where("rows = 1"))
    return left if repeated.isEmpty() else left.union(rows_of(repeated).dropDuplicates(["doc_id", "text"]))
