"""Messages with the weather at their turbine, while both still arrive as streams.

Either stream may run ahead, and rows of both count however late they are, so no watermark can say when a match
is final.  Each stream therefore appends to a table of its own, and the match is made whenever it is read: a
message has the best observation that has arrived by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.operators.asof import asof_weather
from galeforce.operators.neighbour_weather import MAX_AGE_SECONDS, one_observation_per_time
from galeforce.schemas import TABLES, WEATHER_FIELDS
from galeforce.sources.messages import decode_messages
from galeforce.streaming.state import state_on_disk

MESSAGE_COLUMNS = ["partitionId", "sequenceNumber", "turbine_id", "timestamp", "output_power"]


def start_messages_and_weather(messages: DataFrame, observations: DataFrame, out_dir: str, trigger: dict | None = None) -> list:
    """Start both streams and return their queries; copies of a message are told by keys that never expire."""
    decoded = decode_messages(messages.dropDuplicates(["partitionId", "sequenceNumber"])).select(*MESSAGE_COLUMNS)
    queries = []
    with state_on_disk(messages.sparkSession):
        for name, rows in (("messages", decoded), ("observations", observations)):
            writer = rows.writeStream.format("parquet").option("path", f"{out_dir}/{name}").option("checkpointLocation", f"{out_dir}/_checkpoint/{name}")
            queries.append(writer.trigger(**(trigger or {"availableNow": True})).start())
    return queries


def read_messages_with_weather(spark: SparkSession, out_dir: str, max_age_seconds: int = MAX_AGE_SECONDS) -> DataFrame:
    """One row per message so far, with its turbine's latest observation at most ``max_age_seconds`` before it, if any."""
    observed = one_observation_per_time(spark.read.schema(TABLES["weather_observations"]).parquet(f"{out_dir}/observations"))
    matched = asof_weather(spark.read.parquet(f"{out_dir}/messages"), observed)
    recent = F.unix_micros("timestamp") - F.unix_micros("weather_observed_at") <= max_age_seconds * 1_000_000
    return matched.select(*MESSAGE_COLUMNS, *(F.when(recent, F.col(c)).alias(c) for c in ("weather_observed_at", *WEATHER_FIELDS)))
