"""Ten-minute production figures from the message stream, every message counted once.

The stream appends each message it has not seen before to a table; seen messages stay in keyed state on disk
without expiry, so a replay or a very late message is judged like any other.  The figures are an
aggregate of that table, and do not depend on how the feed was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.functions.numeric import nan_to_null
from galeforce.sources.messages import decode_messages
from galeforce.streaming.state import state_on_disk


def start_power_messages(messages: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start appending new messages under ``out_dir``; returns the ``StreamingQuery``."""
    new = decode_messages(messages.dropDuplicates(["partitionId", "sequenceNumber"])).select("turbine_id", "timestamp", "output_power")
    writer = new.writeStream.format("parquet").option("path", f"{out_dir}/messages").option("checkpointLocation", f"{out_dir}/_checkpoint")
    with state_on_disk(messages.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_power_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages, known powers, and their mean and maximum per turbine and ten minutes of event time."""
    rows = spark.read.parquet(f"{out_dir}/messages").where("turbine_id is not null and timestamp is not null")
    width = 600_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / width) * width)
    power = nan_to_null("output_power")
    return rows.groupBy("turbine_id", start.alias("window_start")).agg(
        F.count("*").alias("messages"), F.count(power).alias("known_power"), F.avg(power).alias("mean_power_kw"), F.max(power).alias("max_power_kw")
    )
