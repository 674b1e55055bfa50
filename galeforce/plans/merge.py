"""Loading the message feed into the stored readings, each reading once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.config import new_run_dir
from galeforce.schemas import MEASURES
from galeforce.sources.messages import decode_messages


def merge_messages(readings: DataFrame, messages: DataFrame, merged_path: str, quarantine_path: str) -> None:
    """Write all ``readings`` and the messages that no reading covers, and quarantine those without turbine or time.

    ``is_new`` marks what the messages add: for each turbine and time the message enqueued last.  Merging the
    same feed into the result again adds nothing.  The decoded feed is written to the work folder, as it is needed twice.
    """
    lacks_key = F.col("turbine_id").isNull() | F.col("timestamp").isNull()
    decoded = decode_messages(messages, keep=["body"]).withColumn("body", F.when(lacks_key, F.col("body"))).drop("is_corrupt")
    path = f"{new_run_dir(messages.sparkSession, 'decoded_messages')}/decoded"
    decoded.write.parquet(path)
    decoded = messages.sparkSession.read.schema(decoded.schema).parquet(path)
    latest = F.max(F.struct("enqueuedTimeUtc", "partitionId", "sequenceNumber", *MEASURES)).alias("m")
    found = decoded.where(~lacks_key).groupBy("turbine_id", "timestamp").agg(latest)
    new = found.join(readings.select("turbine_id", "timestamp"), ["turbine_id", "timestamp"], "left_anti").select("turbine_id", "timestamp", *[F.col("m")[c].alias(c) for c in MEASURES])
    stored = readings.withColumn("is_new", F.lit(False))
    stored.unionByName(new.withColumn("is_new", F.lit(True)), allowMissingColumns=True).write.mode("overwrite").parquet(merged_path)
    lost = decoded.where(lacks_key).select("partitionId", "sequenceNumber", "body")
    lost.dropDuplicates(["partitionId", "sequenceNumber"]).write.mode("overwrite").json(quarantine_path)
