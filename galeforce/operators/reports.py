"""Summaries of tables and runs: counts per turbine, profiles, previews, run reports, lag profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions.ordering import key_order

# A message enqueued more than this long after its event time counts as late.
LATE_AFTER_MS = 60_000.0
QUANTILE_ACCURACY = 10_000


def count_by_turbine(df: DataFrame) -> DataFrame:
    """Rows per non-NULL turbine id (exact), as ``reading_count``; partial aggregation first."""
    return df.where(F.col("turbine_id").isNotNull()).groupBy("turbine_id").agg(F.count(F.lit(1)).alias("reading_count"))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, plus the table's row and column counts.

    The row count is one aggregate; the per-column rows are expanded from that
    single row, so no join is needed.
    """
    cols = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), F.lit(dtype.lower()).alias("data_type"))
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.explode(F.array(*cols)).alias("_c"), "row_count").select(
        "_c.position", "_c.column_name", "_c.data_type", "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order, numbered from 1 (a top-n: each task keeps only n)."""
    top = df.orderBy(*key_order()).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*key_order())))


def run_report(registered: DataFrame, written: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Records written per registered turbine, plus one total row.

    ``registered``: turbine_id (distinct).  ``written``: turbine_id, records --
    counted from what the sinks actually hold.  ``failed``: turbine ids whose
    write failed.  Status is ``failed``, ``processed`` (records > 0) or ``no_data``.
    """
    detail = registered.join(written, "turbine_id", "left").withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    if failed is not None:
        detail = detail.join(failed.select("turbine_id", F.lit(True).alias("_failed")).distinct(), "turbine_id", "left")
    else:
        detail = detail.withColumn("_failed", F.lit(None).cast("boolean"))
    detail = detail.withColumn(
        "status",
        F.when(F.col("_failed"), F.lit("failed")).when(F.col("records") > 0, F.lit("processed")).otherwise(F.lit("no_data")),
    ).drop("_failed")
    nulls = [F.lit(None).cast("bigint").alias(c) for c in ["processed_turbines", "no_data_turbines", "failed_turbines"]]
    rows = detail.select("turbine_id", "records", "status", *nulls)
    total = detail.agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count_if(F.col("status") == "processed").cast("bigint").alias("processed_turbines"),
        F.count_if(F.col("status") == "no_data").cast("bigint").alias("no_data_turbines"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed_turbines"),
    ).select(F.lit(None).cast("string").alias("turbine_id"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
             F.lit(None).cast("string").alias("status"), "processed_turbines", "no_data_turbines", "failed_turbines")
    return rows.unionByName(total)


def enqueue_lag_profile(decoded: DataFrame) -> DataFrame:
    """Per partition: message count, approximate median and p95 lag, exact max lag and late count."""
    lag = (F.unix_micros("enqueuedTimeUtc") - F.unix_micros("timestamp")).cast("double") / F.lit(1000.0)
    d = decoded.select("partitionId", lag.alias("lag_ms"))
    return d.groupBy("partitionId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag_ms", 0.5, QUANTILE_ACCURACY).alias("median_lag_ms"),
        F.percentile_approx("lag_ms", 0.95, QUANTILE_ACCURACY).alias("p95_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > LATE_AFTER_MS).cast("bigint").alias("late_messages"),
    )


def feed_completeness(envelopes: DataFrame) -> DataFrame:
    """Per message partition: rows, distinct sequence numbers, replayed copies and sequence gaps.

    Envelopes equal in (partitionId, sequenceNumber) are copies of one message,
    so ``replayed_copies`` is rows minus distinct sequence numbers, and
    ``missing_sequences`` counts the numbers from 0, where a partition starts,
    to the last that never arrived.  The distinct count is planned as two aggregations -- first
    on (partition, sequence number), then on the partition -- so a partition
    holding most of the feed is spread over many tasks before it is counted.
    """
    seq = F.col("sequenceNumber")
    summary = envelopes.groupBy("partitionId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(seq).alias("distinct_messages"),
        F.min(seq).alias("first_sequence"),
        F.max(seq).alias("last_sequence"),
    )
    return summary.select(
        "partitionId",
        "messages",
        "distinct_messages",
        (F.col("messages") - F.col("distinct_messages")).alias("replayed_copies"),
        "first_sequence",
        "last_sequence",
        (F.col("last_sequence") + F.lit(1) - F.col("distinct_messages")).alias("missing_sequences"),
    )
