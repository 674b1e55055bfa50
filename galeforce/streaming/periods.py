"""Periods in which turbines report, and the silences between them, kept up to date from the message stream.

A period is a stretch of event times in which each follows the one before within a given gap.  Each
micro-batch joins its messages to the periods that earlier ones left, and writes all periods anew, so a
batch that is run again starts from the same state.  A late message may start a period, widen one or join two;
the result is that of the whole feed, however it was split or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce.sources.messages import decode_messages
from galeforce.streaming.state import state_on_disk

SESSION_GAP_SECONDS = 30 * 60
SILENCE_SECONDS = 6 * 3600
LATE_SECONDS = 60


def _seconds(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def join_periods(periods: DataFrame, keys: list[str], gap_seconds: float) -> DataFrame:
    """Periods of equal ``keys`` that overlap or follow within ``gap_seconds``, as one."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    until = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(_seconds(F.col("started_at"), until) > gap_seconds, F.lit(True))
    numbered = periods.withColumn("_begins", begins.cast("int"))
    numbered = numbered.withColumn("_number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("messages").alias("messages"), F.sum("late_messages").alias("late_messages")
    ).drop("_number")


def reported_periods(decoded: DataFrame, gap_seconds: float) -> DataFrame:
    """Periods of each turbine in a batch of decoded messages; first within days, so that no task gets all of a busy turbine."""
    late = _seconds(F.col("enqueuedTimeUtc"), F.col("timestamp")) > LATE_SECONDS
    points = decoded.where("turbine_id is not null and timestamp is not null").select(
        "turbine_id", F.date_trunc("day", "timestamp").alias("_day"), F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"),
        F.lit(1).cast("long").alias("messages"), F.coalesce(late, F.lit(False)).cast("long").alias("late_messages"),
    )
    return join_periods(join_periods(points, ["turbine_id", "_day"], gap_seconds).drop("_day"), ["turbine_id"], gap_seconds)


def silences(periods: DataFrame, silence_seconds: float = SILENCE_SECONDS) -> DataFrame:
    """Alarms for times without messages: ``resumed_at`` is NULL while the turbine is silent.

    A turbine is silent now if the latest message of all turbines came more than ``silence_seconds`` after its own.
    """
    latest = periods.agg(F.max("ended_at")).first()[0]
    resumed = F.lead("started_at").over(Window.partitionBy("turbine_id").orderBy("started_at"))
    rows = periods.select("turbine_id", F.col("ended_at").alias("silent_from"), resumed.alias("resumed_at"))
    until = F.coalesce("resumed_at", F.lit(latest).cast("timestamp"))
    return rows.withColumn("silent_seconds", _seconds(until, F.col("silent_from"))).where(F.col("silent_seconds") > silence_seconds)


def _start(messages: DataFrame, out_dir: str, gap_seconds: float, alarms: bool, trigger: dict | None):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        periods = reported_periods(decode_messages(batch), gap_seconds)
        before = spark.read.schema(periods.schema).parquet(f"{out_dir}/periods/batch_id={batch_id - 1}") if batch_id else None
        if before is not None:
            periods = join_periods(periods.unionByName(before), ["turbine_id"], gap_seconds)
        path = f"{out_dir}/periods/batch_id={batch_id}"
        periods.write.mode("overwrite").parquet(path)
        if alarms:
            now = silences(spark.read.schema(periods.schema).parquet(path), gap_seconds).drop("silent_seconds")
            changes = now.withColumn("change", F.lit("raised"))
            if before is not None:
                then = silences(before, gap_seconds).drop("silent_seconds")
                changes = now.exceptAll(then).withColumn("change", F.lit("raised")).unionByName(then.exceptAll(now).withColumn("change", F.lit("withdrawn")))
            changes.write.mode("overwrite").parquet(f"{out_dir}/alarms/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/_checkpoint")
    with state_on_disk(messages.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_sessions(messages: DataFrame, out_dir: str, gap_seconds: float = SESSION_GAP_SECONDS, trigger: dict | None = None):
    """Start keeping reporting sessions under ``out_dir``; each message counts once, however late its copies come."""
    return _start(messages.dropDuplicates(["partitionId", "sequenceNumber"]), out_dir, gap_seconds, False, trigger)


def start_silence_alarms(messages: DataFrame, out_dir: str, silence_seconds: float = SILENCE_SECONDS, trigger: dict | None = None):
    """Start raising alarms for silent turbines.

    ``out_dir/alarms`` gets what each batch changes: alarms ``raised``, and ``withdrawn`` ones that a later message has
    closed, moved or refuted.  :func:`read_periods` and :func:`silences` give the alarms as they stand.
    """
    return _start(messages, out_dir, silence_seconds, True, trigger)


def read_periods(spark: SparkSession, out_dir: str) -> DataFrame:
    """The periods after the last batch."""
    written = spark.read.parquet(f"{out_dir}/periods")
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
