"""Seeded augmentation of stored readings: bounded relative noise and re-timing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.functions.noise import uniform, uniform_int
from galeforce.functions.numeric import nan_to_null, round2

# Relative noise (percent of the value) applied to each stored measure of a varied copy.
JITTER_PERCENTS = {
    "output_power": 10.0,
    "rotor_rpm": 10.0,
    "voltage": 10.0,
    "current": 10.0,
    "power_factor": 3.0,
    "wind_speed_ms": 10.0,
    "humidity_percent": 10.0,
    "calculated_power_kw": 10.0,
    "temperature_celsius": 5.0,
    "efficiency_percent": 5.0,
    "air_pressure_hpa": 2.0,
}
READING_JITTER = {k: JITTER_PERCENTS[k] for k in ["output_power", "rotor_rpm", "voltage", "current", "power_factor"]}

# Re-timing layout: series end up spread over the hours before the run time.
RETIME_START_OFFSET = dt.timedelta(hours=3)
RETIME_TURBINE_STEP = dt.timedelta(minutes=30)
RETIME_ROW_STEP = dt.timedelta(minutes=10)
RETIME_MINUTE_NOISE = (-2, 2)
RETIME_SECOND_NOISE = (0, 59)


def jittered(x: Column, percent: float, u: Column) -> Column:
    """``round2(x + x * percent/100 * (2u - 1))``; zero stays zero, NULL and NaN give NULL."""
    v = nan_to_null(x)
    return round2(v + v * F.lit(percent / 100.0) * (F.lit(2.0) * u - F.lit(1.0)))


def jitter_columns(df: DataFrame, percents: dict[str, float], seed: int, key: list[Column], prefix: str = "j_") -> DataFrame:
    """Add ``prefix + name`` for every column in ``percents``.

    ``u`` is hashed from the seed, the column name and ``key`` (by default the
    whole row), so the result does not depend on partitioning, and replayed
    copies of a row are perturbed identically.
    """
    return df.withColumns({prefix + c: jittered(F.col(c), p, uniform(seed, c, *key)) for c, p in percents.items()})


def jitter_measures(readings: DataFrame, seed: int, percents: dict[str, float] | None = None) -> DataFrame:
    """Readings with ``j_<measure>`` noise columns, keyed by the whole stored row."""
    percents = percents or READING_JITTER
    key = [F.col(c) for c in readings.columns]
    return jitter_columns(readings, percents, seed, key)


def retimed(turbine_index: Column, row_index: Column, run_ts: dt.datetime, seed: int, key: list[Column]) -> Column:
    """New time: run_ts - 3 h + 30 min * turbine + 10 min * row, plus seeded minutes and seconds."""
    base_us = int((run_ts - RETIME_START_OFFSET).timestamp() * 1_000_000)
    minutes = uniform_int(seed, "retime_minutes", *RETIME_MINUTE_NOISE, *key)
    seconds = uniform_int(seed, "retime_seconds", *RETIME_SECOND_NOISE, *key)
    step_t = int(RETIME_TURBINE_STEP.total_seconds()) * 1_000_000
    step_r = int(RETIME_ROW_STEP.total_seconds()) * 1_000_000
    us = (
        F.lit(base_us)
        + turbine_index.cast("long") * F.lit(step_t)
        + row_index.cast("long") * F.lit(step_r)
        + minutes.cast("long") * F.lit(60_000_000)
        + seconds.cast("long") * F.lit(1_000_000)
    )
    return F.timestamp_micros(us)


def retime_series(ordinals: DataFrame, run_ts: dt.datetime, seed: int) -> DataFrame:
    """``ordinals`` (turbine_ordinals rows) plus ``new_timestamp``."""
    key = [F.col("turbine_id"), F.col("row_index")]
    return ordinals.withColumn("new_timestamp", retimed(F.col("turbine_index"), F.col("row_index"), run_ts, seed, key))
