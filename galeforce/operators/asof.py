"""As-of joins: attach to each reading the latest weather observation / maintenance record.

Spark has no native as-of join.  Both joins here are built from an equi-join
on (turbine, time bucket) plus a carry-forward over a small per-bucket table,
so no turbine's history is ever processed by a single task and no reading is
compared with more than its own bucket's candidates.  The freshness summaries
(:func:`weather_staleness`, :func:`maintenance_overdue`) run the same joins over
key and time columns only and reduce them per turbine and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions.timefmt import utc_date
from galeforce.schemas import MAINTENANCE_FIELDS, WEATHER_FIELDS

# Width of the time buckets.  Results do not depend on it; one task holds a turbine's rows of one bucket.
DEFAULT_WEATHER_BUCKET_SECONDS = 3600
UNKEYED_BUCKETS = 10_000


def asof_weather(
    readings: DataFrame,
    weather: DataFrame,
    bucket_seconds: int = DEFAULT_WEATHER_BUCKET_SECONDS,
    prefix: str = "",
    fields: list[str] | None = None,
) -> DataFrame:
    """Readings plus ``weather_observed_at`` and the weather fields of the match.

    ``fields`` names the weather fields to attach (all seven by default); only
    those columns are read and carried through the shuffle.

    The match is the same turbine's observation with the greatest ``observed_at``
    at or before the reading time (same instant included); no tolerance.
    Readings with a NULL id or time get NULL weather.  One output row per reading.
    """
    bucket_us = int(bucket_seconds) * 1_000_000
    cols = readings.columns
    fields = WEATHER_FIELDS if fields is None else fields
    wx = F.struct(F.col("observed_at").alias("weather_observed_at"), *[F.col(c) for c in fields])
    wx_type = weather.select(wx.alias("w")).schema["w"].dataType

    valid = F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull()
    r = readings.select(
        *[F.col(c) for c in cols],
        F.when(valid, F.col("turbine_id")).alias("_k"),
        F.when(valid, F.col("timestamp")).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(wx_type).alias("_w"),
    )
    w = weather.where(F.col("turbine_id").isNotNull() & F.col("observed_at").isNotNull()).select(
        *[F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in cols],
        F.col("turbine_id").alias("_k"),
        F.col("observed_at").alias("_t"),
        F.lit(0).alias("_kind"),
        wx.alias("_w"),
    )
    bucket = F.floor(F.unix_micros("_t") / F.lit(bucket_us))
    # Readings without id or time match nothing; they go through the same shuffle, spread by their content.
    spread = F.when(F.col("_k").isNull(), F.pmod(F.xxhash64(*cols), F.lit(UNKEYED_BUCKETS)))
    u = r.unionByName(w).withColumn("_b", F.coalesce(spread, bucket))

    # Latest observation inside the bucket, up to and including the reading's instant.
    win = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    inside = u.withColumn("_in", F.last("_w", ignorenulls=True).over(win)).where(F.col("_kind") == 1)

    # Latest observation of all earlier buckets, via the per-bucket last observation.
    lasts = w.withColumn("_b", bucket).groupBy("_k", "_b").agg(F.max("_w").alias("_wl"))
    rb = r.where("_k is not null").withColumn("_b", bucket).select("_k", "_b").distinct().withColumn("_wl", F.lit(None).cast(wx_type))
    keys = rb.unionByName(lasts)
    wb = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carry = keys.select("_k", "_b", F.last("_wl", ignorenulls=True).over(wb).alias("_carry")).groupBy("_k", "_b").agg(
        F.max("_carry").alias("_carry")
    )

    matched = inside.join(carry, ["_k", "_b"], "left").withColumn("_m", F.coalesce("_in", "_carry"))
    out_fields = [F.col("_m")[f].alias(prefix + f) for f in ["weather_observed_at", *fields]]
    return matched.select(*[F.col(c) for c in cols], *out_fields)


def latest_maintenance_per_day(maintenance: DataFrame) -> DataFrame:
    """One record per (turbine_id, last_maintenance_date): latest recorded_at, then highest id.

    Records without a date are ignored.
    """
    rec = F.struct("recorded_at", "maintenance_id", *MAINTENANCE_FIELDS)
    best = (
        maintenance.where(F.col("last_maintenance_date").isNotNull() & F.col("turbine_id").isNotNull())
        .groupBy("turbine_id", "last_maintenance_date")
        .agg(F.max(rec).alias("_r"))
    )
    return best.select("turbine_id", "last_maintenance_date", "_r")


def asof_maintenance(readings: DataFrame, maintenance: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Readings plus ``maintenance_id`` and the seven maintenance fields.

    The match is the turbine's kept record (see :func:`latest_maintenance_per_day`)
    with the greatest ``last_maintenance_date`` on or before the reading's UTC date.
    The search runs on a (turbine, day) table -- one row per day with readings or
    records -- and readings join it on equal keys.  ``times`` may give the turbines
    and times of ``readings`` from a cheaper source than ``readings`` itself.
    """
    cols = readings.columns
    kept = latest_maintenance_per_day(maintenance)
    rec_type = kept.schema["_r"].dataType
    valid = F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull()
    r = readings.withColumn("_day", F.when(valid, utc_date(F.col("timestamp"))))
    keyed = (readings if times is None else times).where(valid)
    days = keyed.select("turbine_id", utc_date(F.col("timestamp")).alias("_day")).distinct().withColumn("_r", F.lit(None).cast(rec_type)).withColumn("_kind", F.lit(1))
    recs = kept.select("turbine_id", F.col("last_maintenance_date").alias("_day"), "_r", F.lit(0).alias("_kind"))
    keys = days.unionByName(recs)
    w = Window.partitionBy("turbine_id").orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, 0)
    resolved = (
        keys.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select(F.col("turbine_id").alias("_tid"), F.col("_day").alias("_d"), "_m")
    )
    joined = r.join(resolved, (F.col("turbine_id") == F.col("_tid")) & (F.col("_day") == F.col("_d")), "left")
    return joined.select(
        *[F.col(c) for c in cols],
        F.col("_m")["maintenance_id"].alias("maintenance_id"),
        *[F.col("_m")[f].alias(f) for f in MAINTENANCE_FIELDS],
    )


# A weather match older than this is stale: 1.5 times the usual two-hour observation interval.
DEFAULT_STALE_AFTER_SECONDS = 3 * 3600


def weather_staleness(readings: DataFrame, weather: DataFrame, stale_after_s: float = DEFAULT_STALE_AFTER_SECONDS) -> DataFrame:
    """Per turbine and UTC day of the reading: how fresh the as-of weather match is.

    Readings with a NULL id or time are left out.  ``matched`` counts readings
    with an observation at or before their time, ``stale`` those whose match is
    more than ``stale_after_s`` seconds older, and ``max_age_seconds`` is the
    oldest match's age.  Only the key and time columns reach the as-of join,
    and the final counts are partial aggregates, so a busy turbine-day is
    reduced map-side before its shuffle.
    """
    keyed = readings.where(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull()).select("turbine_id", "timestamp")
    matched = asof_weather(keyed, weather, fields=[])
    age = (F.unix_micros("timestamp") - F.unix_micros("weather_observed_at")).cast("double") / F.lit(1e6)
    return (
        matched.select("turbine_id", utc_date(F.col("timestamp")).alias("day"), age.alias("_age"))
        .groupBy("turbine_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("_age").alias("matched"),
            F.count(F.when(F.col("_age") > F.lit(float(stale_after_s)), True)).alias("stale"),
            F.max("_age").alias("max_age_seconds"),
        )
    )


def maintenance_overdue(readings: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per turbine and UTC day of the reading: readings taken after their maintenance was due.

    Each reading is matched as in :func:`asof_maintenance`; it is overdue when its
    day is after the matched record's ``next_maintenance_date``.  Readings with a
    NULL id or time are left out; a match without a due date is never overdue.
    ``max_days_overdue`` is NULL for a day without overdue readings.  Only key
    and time columns of the readings reach the join, and the counts are partial
    aggregates.
    """
    keyed = readings.where(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull()).select("turbine_id", "timestamp")
    matched = asof_maintenance(keyed, maintenance)
    day = utc_date(F.col("timestamp"))
    late = F.datediff(day, F.col("next_maintenance_date"))
    return (
        matched.select("turbine_id", day.alias("day"), "maintenance_id", late.alias("_late"))
        .groupBy("turbine_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("maintenance_id").alias("matched"),
            F.count(F.when(F.col("_late") > 0, True)).alias("overdue"),
            F.max(F.when(F.col("_late") > 0, F.col("_late"))).alias("max_days_overdue"),
        )
    )
