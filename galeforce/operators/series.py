"""Per-turbine time-series operators: latest N, previous-reading checks.

Previous-reading logic (step and cadence checks) must see each turbine's rows
in time order.  A plain window partitioned by turbine sends a whole turbine's
history to one task, which breaks down when one turbine holds a large share of
all rows.  :func:`with_previous` therefore windows over (turbine, time bucket)
and carries the last row of each bucket into the next non-empty bucket through
a small per-bucket table, so the work for a hot turbine spreads over buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions.numeric import nan_to_null
from galeforce.functions.ordering import newest_first, order_struct
from galeforce.schemas import MEASURES

# Width of the time buckets.  Results do not depend on it; one task holds a turbine's rows of one bucket.
DEFAULT_BUCKET_SECONDS = 3600

# Half a unit of each measure's reporting precision: the slack of the step check.
STEP_SLACK = {
    "output_power": 0.05,
    "rotor_rpm": 0.005,
    "max_power_limit": 0.05,
    "voltage": 0.5,
    "current": 0.05,
    "power_factor": 0.0005,
}
# Share of the previous value a measure may move before the step check flags it.
STEP_MAX_RATIO = 0.1
# Reporting interval of a turbine (seconds) and the slack allowed on either side.
CADENCE_MIN_S = 6.0
CADENCE_MAX_S = 56.0
CADENCE_SLACK_S = 1.0


def latest_n_per_turbine(readings: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows of every non-NULL turbine id, with ``rank`` from 1.

    Planned as a window group limit: each map task keeps only its top ``n`` per
    turbine before the shuffle, so a hot turbine costs no more shuffle than a cold one.
    """
    w = Window.partitionBy("turbine_id").orderBy(*newest_first())
    return (
        readings.where(F.col("turbine_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def top_n_for_turbine(readings: DataFrame, turbine_id: str, n: int) -> DataFrame:
    """The ``n`` newest rows of one turbine (exact id match), with ``rank`` from 1."""
    return latest_n_per_turbine(readings.where(F.col("turbine_id") == F.lit(turbine_id)), n)


def turbine_ordinals(latest: DataFrame, positions: DataFrame) -> DataFrame:
    """Zero-based turbine index (register order) and newest-first row index.

    ``latest`` comes from :func:`latest_n_per_turbine`; ``positions`` from
    ``distinct_turbine_ids``.  Unregistered ids drop out.
    """
    return latest.join(positions, "turbine_id").withColumn("turbine_index", (F.col("position") - 1).cast("int")).withColumn(
        "row_index", (F.col("rank") - 1).cast("int")
    )


def with_previous(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a non-NULL id and time, plus ``_prev``: the turbine's preceding row.

    ``_prev`` is a struct in the comparison order of ``order_struct`` (``k0`` is
    the time, ``k1``..``k6`` the measures with NaN as NULL), NULL on a turbine's
    first row.  It also holds the columns named in ``keep``.

    Rows are dealt out by turbine and bucket before they get their order, so that the window and the last row of each
    bucket share one read and one shuffle.
    """
    bucket_us = int(bucket_seconds) * 1_000_000
    keyed = readings.where(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "_bucket", F.floor(F.unix_micros("timestamp") / F.lit(bucket_us))
    ).repartition("turbine_id", "_bucket").withColumn("_ord", order_struct(*keep))
    w = Window.partitionBy("turbine_id", "_bucket").orderBy("_ord")
    inside = keyed.withColumn("_prev_in", F.lag("_ord").over(w))
    last_of_bucket = keyed.groupBy("turbine_id", "_bucket").agg(F.max("_ord").alias("_last"))
    wb = Window.partitionBy("turbine_id").orderBy("_bucket")
    carry = last_of_bucket.select("turbine_id", "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = inside.join(carry, ["turbine_id", "_bucket"], "left")
    return joined.withColumn("_prev", F.coalesce("_prev_in", "_carry")).drop("_prev_in", "_carry", "_bucket", "_ord")


def _prev_measure(m: str):
    return F.col("_prev")[f"k{MEASURES.index(m) + 1}"]


def step_change_check(readings: DataFrame, max_ratio: float = STEP_MAX_RATIO, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Flag measures that moved more than ``max_ratio`` of the previous value (plus slack)."""
    prev = with_previous(readings, bucket_seconds)
    flags = []
    for m in MEASURES:
        x = nan_to_null(m)
        p = _prev_measure(m)
        flags.append((F.abs(x - p) > F.lit(max_ratio) * F.abs(p) + F.lit(STEP_SLACK[m])).alias(f"step_{m}"))
    return prev.select("turbine_id", "timestamp", *MEASURES, *flags)


def cadence_check(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Seconds since the turbine's previous reading, and whether the gap is off-cadence."""
    prev = with_previous(readings, bucket_seconds)
    gap = (F.unix_micros("timestamp") - F.unix_micros(F.col("_prev")["k0"])).cast("double") / F.lit(1e6)
    lo, hi = CADENCE_MIN_S - CADENCE_SLACK_S, CADENCE_MAX_S + CADENCE_SLACK_S
    return prev.select("turbine_id", "timestamp", "output_power", gap.alias("gap_seconds")).withColumn(
        "out_of_cadence", (F.col("gap_seconds") < lo) | (F.col("gap_seconds") > hi)
    )
