"""Plausibility checks on stored readings: ranges, implied current, power limit, precision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.functions.metrics import blended_current, implied_current
from galeforce.functions.numeric import nan_to_null, round_exact
from galeforce.operators.dimensions import catalogue_fallback, map_by_turbine, sensor_map_entries
from galeforce.schemas import MEASURES

# Reporting precision of each measure, in decimals.
MEASURE_DECIMALS = {
    "output_power": 1,
    "rotor_rpm": 2,
    "max_power_limit": 1,
    "voltage": 0,
    "current": 1,
    "power_factor": 3,
}


def range_check(readings: DataFrame, bridge: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """One row per reading and measure with its sensor bounds, a flag and the clamped value.

    Bounds come from the turbine's own sensor for that exact parameter, else
    from the lowest catalogue type with that parameter name.  A NULL bound
    never flags or clamps its side.
    """
    bound = F.struct("sensor_type_id", "min_value", "max_value")
    bounds = sensor_types.select("sensor_type_id", bound.alias("_bound"))
    own = sensor_map_entries(bridge, sensor_types).select("turbine_id", "parameter_name", "sensor_type_id").join(bounds, "sensor_type_id")
    own = map_by_turbine(own, "_bound")
    cat = catalogue_fallback(sensor_types).select("parameter_name", "sensor_type_id").join(bounds, "sensor_type_id")
    cat = cat.select(F.col("parameter_name").alias("_cp"), F.col("_bound").alias("_cat"))
    stack = F.explode(
        F.array(*[F.struct(F.lit(m).alias("parameter_name"), nan_to_null(m).alias("value"), F.col("_own")[m].alias("_own")) for m in MEASURES])
    ).alias("_m")
    j = readings.join(own, F.col("turbine_id") == F.col("_tid"), "left").select("turbine_id", "timestamp", stack)
    j = j.select("turbine_id", "timestamp", "_m.*").join(cat, F.col("parameter_name") == F.col("_cp"), "left")
    b = F.coalesce("_own", "_cat")
    v, lo, hi = F.col("value"), F.col("min_value"), F.col("max_value")
    flagged = j.select(
        "turbine_id",
        "timestamp",
        "parameter_name",
        "value",
        b["sensor_type_id"].alias("bound_sensor_type_id"),
        b["min_value"].alias("min_value"),
        b["max_value"].alias("max_value"),
    )
    below = F.coalesce(v < lo, F.lit(False))
    above = F.coalesce(v > hi, F.lit(False))
    return flagged.withColumn("out_of_range", F.when(v.isNotNull(), below | above)).withColumn(
        "clamped_value", F.when(below, lo).when(above, hi).otherwise(v)
    )


def implied_current_check(readings: DataFrame) -> DataFrame:
    """Current implied by power, voltage and power factor, and its mean with the reported one."""
    p, v, i, pf = (nan_to_null(c) for c in ["output_power", "voltage", "current", "power_factor"])
    out = readings.select(
        "turbine_id", "timestamp", "output_power", "voltage", "current", "power_factor", implied_current(p, v, pf).alias("implied_current"), i.alias("_i")
    )
    return out.withColumn("blended_current", blended_current(F.col("implied_current"), F.col("_i"))).drop("_i")


def power_limit_check(readings: DataFrame) -> DataFrame:
    """Flag readings whose output power exceeds their maximum power limit."""
    return readings.select(
        "turbine_id",
        "timestamp",
        "output_power",
        "max_power_limit",
        (nan_to_null("output_power") > nan_to_null("max_power_limit")).alias("over_limit"),
    )


def quantize_measures(readings: DataFrame) -> DataFrame:
    """Each measure rounded to its reporting precision (exact binary value, ties to even)."""
    base = readings.select("turbine_id", "timestamp", *MEASURES, *[nan_to_null(m).alias(f"_n_{m}") for m in MEASURES])
    return base.select(
        "turbine_id", "timestamp", *MEASURES, *[round_exact(F.col(f"_n_{m}"), MEASURE_DECIMALS[m]).alias(f"q_{m}") for m in MEASURES]
    )
