"""Step, cadence and ordering checks on the message stream.

A turbine's messages count in the order in which they were enqueued.  A reading is out of order if an
earlier arrival of its turbine has a later event time; any other is compared with the latest reading
that arrived before it.  So the flags of a feed do not depend on how it is split into micro-batches.

The latest reading before a message is a running maximum.  It is taken within (turbine, hour of arrival),
over the hours of the batch, and over what earlier batches left: one row per turbine, written anew with
each batch, so a batch that is run again starts from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions.numeric import nan_to_null
from galeforce.operators.series import CADENCE_MAX_S, CADENCE_MIN_S, CADENCE_SLACK_S, STEP_MAX_RATIO, STEP_SLACK
from galeforce.schemas import MEASURES
from galeforce.sources.messages import decode_messages

ARRIVAL = ["enqueuedTimeUtc", "partitionId", "sequenceNumber"]


def check_arrivals(decoded: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Flags of ``decoded`` messages, and the latest reading of each turbine after them.

    ``state`` is what the batch before returned.  Messages without turbine or time are left out.
    """
    latest = F.struct("timestamp", *ARRIVAL, *[nan_to_null(m).alias(m) for m in MEASURES])
    rows = decoded.where("turbine_id is not null and timestamp is not null")
    rows = rows.select("turbine_id", "timestamp", *MEASURES, *ARRIVAL, latest.alias("_r"), F.date_trunc("hour", "enqueuedTimeUtc").alias("_hour"))
    hours = rows.groupBy("turbine_id", "_hour").agg(F.max("_r").alias("_last"))
    before = Window.partitionBy("turbine_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("turbine_id", "_hour", F.max("_last").over(before).alias("_carried"))
    after = hours.select("turbine_id", "_last")
    if state is None:
        carried = carried.withColumn("_state", F.lit(None).cast(hours.schema["_last"].dataType))
    else:
        carried = carried.join(state.withColumnRenamed("_last", "_state"), "turbine_id", "left")
        after = after.unionByName(state)
    inside = Window.partitionBy("turbine_id", "_hour").orderBy(*ARRIVAL, "timestamp", *[nan_to_null(m) for m in MEASURES]).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_in", F.max("_r").over(inside)).join(carried, ["turbine_id", "_hour"], "left")
    seen = seen.withColumn("_prev", F.greatest("_in", "_carried", "_state"))
    late = F.coalesce(F.col("_prev.timestamp") > F.col("timestamp"), F.lit(False))
    steps = []
    for m in MEASURES:
        now, then = nan_to_null(m), F.col("_prev")[m]
        steps.append(F.when(~late, F.abs(now - then) > STEP_MAX_RATIO * F.abs(then) + STEP_SLACK[m]).alias(f"step_{m}"))
    gap = F.when(~late, (F.unix_micros("timestamp") - F.unix_micros("_prev.timestamp")) / 1e6)
    flagged = seen.select("turbine_id", "timestamp", *MEASURES, *steps, gap.alias("gap_seconds"), late.alias("out_of_order"))
    low, high = CADENCE_MIN_S - CADENCE_SLACK_S, CADENCE_MAX_S + CADENCE_SLACK_S
    flagged = flagged.withColumn("out_of_cadence", (F.col("gap_seconds") < low) | (F.col("gap_seconds") > high))
    return flagged, after.groupBy("turbine_id").agg(F.max("_last").alias("_last"))


def start_step_checks(messages: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the checks over a stream of raw messages; flags go to ``out_dir/checks``.  Returns the ``StreamingQuery``."""

    def check(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist()  # read for the flags and for the state
        try:
            state = batch.sparkSession.read.parquet(f"{out_dir}/state/{batch_id - 1}") if batch_id else None
            flagged, after = check_arrivals(decoded, state)
            after.write.mode("overwrite").parquet(f"{out_dir}/state/{batch_id}")
            flagged.write.mode("overwrite").parquet(f"{out_dir}/checks/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(check).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_step_checks(spark, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/checks").drop("batch_id")
