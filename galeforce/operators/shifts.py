"""The moment from which a turbine's output was lastingly higher or lower than before.

The best split of a series into two parts with a mean each follows from running counts and sums.  These are taken
within time buckets and carried from bucket to bucket, so a busy turbine is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions.numeric import nan_to_null

LEAST_DAYS = 3  # that each part must span
BUCKET_SECONDS = 86_400


def lasting_power_shifts(readings: DataFrame, folder: str, least_days: int = LEAST_DAYS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """For each turbine the split in time that leaves the least squared deviation of ``output_power`` from the parts' means.

    ``shift_at`` is the time of the first reading after it, ``explained_share`` the share of the squared deviations that the
    split removes.  Each part spans at least ``least_days``; a shorter series has no row.  Of equally good splits the
    first counts.  Readings without id, time or power are left out and repeats count each time.  Sums per time are
    written under ``folder``.
    """
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000))
    known = readings.select("turbine_id", "timestamp", nan_to_null("output_power").alias("power"), bucket.alias("bucket")).dropna()
    whole = Window.partitionBy("turbine_id")
    # Power is counted from the turbine's least value: sums stay exact where all values are high, or equal.
    buckets = known.groupBy("turbine_id", "bucket").agg(F.min("power").alias("least"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    buckets = buckets.select("turbine_id", "bucket", F.min("least").over(whole).alias("base"), F.min("first").over(whole).alias("first"), F.max("last").over(whole).alias("last"))
    above = F.col("power") - F.col("base")
    times = known.join(buckets, ["turbine_id", "bucket"]).groupBy("turbine_id", "bucket", "timestamp", "base", "first", "last").agg(
        F.count("*").alias("n"), F.sum(above).alias("total"), F.sum(above * above).alias("squares")
    )
    times.write.parquet(f"{folder}/times")
    times = readings.sparkSession.read.schema(times.schema).parquet(f"{folder}/times")

    earlier = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = times.groupBy("turbine_id", "bucket").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    carried = sums.select(
        "turbine_id", "bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "total")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "total", "squares")],
    )
    inside = Window.partitionBy("turbine_id", "bucket").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    running = times.join(carried, ["turbine_id", "bucket"]).withColumns({f"{c}_before": F.col(f"{c}_earlier") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in ("n", "total")})
    margin = F.make_dt_interval(F.lit(least_days))
    splits = running.where((F.col("timestamp") >= F.col("first") + margin) & (F.col("timestamp") <= F.col("last") - margin) & (F.col("n_before") > 0))
    mean_before, mean_after = F.col("total_before") / F.col("n_before"), (F.col("total_all") - F.col("total_before")) / F.col("n_after")
    removed = F.col("n_before") * F.col("n_after") / F.col("n_all") * (mean_after - mean_before) ** 2
    deviations = F.col("squares_all") - F.col("total_all") ** 2 / F.col("n_all")
    split = F.struct(
        removed.alias("removed"), (-F.unix_micros("timestamp")).alias("order"), F.col("timestamp").alias("shift_at"),
        F.col("n_before").alias("readings_before"), F.col("n_after").alias("readings_after"),
        (F.col("base") + mean_before).alias("mean_before_kw"), (F.col("base") + mean_after).alias("mean_after_kw"),
        F.when(deviations > 0, F.least(removed / deviations, F.lit(1.0))).otherwise(0.0).alias("explained_share"),
    )
    best = splits.withColumn("n_after", F.col("n_all") - F.col("n_before")).groupBy("turbine_id").agg(F.max(split).alias("_s"))
    return best.select("turbine_id", "_s.*").drop("removed", "order")
