"""Streaming ingest: decode the message feed, with corrupt bodies sent to a quarantine output.

Each micro-batch is written by ``foreachBatch`` into its own ``batch_id=<n>``
folder in overwrite mode, so a batch replayed after a failure replaces its
own earlier output: together with the checkpoint, a restart neither loses nor
repeats input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.sources.messages import decode_messages


def _write_batch(batch: DataFrame, batch_id: int, decoded_path: str, quarantine_path: str) -> None:
    decoded = decode_messages(batch, keep=["body"]).persist()
    try:
        decoded.drop("body").write.mode("overwrite").parquet(f"{decoded_path}/batch_id={batch_id}")
        decoded.where("is_corrupt").select("partitionId", "sequenceNumber", "body").write.mode("overwrite").json(
            f"{quarantine_path}/batch_id={batch_id}"
        )
    finally:
        decoded.unpersist()


def start_ingest(
    messages: DataFrame,
    decoded_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start the ingest query over a streaming ``messages`` frame; returns the ``StreamingQuery``."""
    writer = (
        messages.writeStream.foreachBatch(lambda b, i: _write_batch(b, i, decoded_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_decoded(spark: SparkSession, decoded_path: str) -> DataFrame:
    """All decoded rows written so far (the ``batch_id`` folder column dropped)."""
    return spark.read.parquet(decoded_path).drop("batch_id")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema("partitionId string, sequenceNumber bigint, body string").json(quarantine_path).select(
        "partitionId", "sequenceNumber", "body", F.lit(True).alias("is_corrupt")
    )
