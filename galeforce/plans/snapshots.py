"""Dimension snapshots: three full lists and three keyed lookups, each with a manifest.

A lookup is stored as rows keyed by its id (JSON Lines), not as one big
object, so writing and reading it are ordinary distributed scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeforce import config
from galeforce.operators import dimensions
from galeforce.sinks import writers
from galeforce.sources.files import find_tables

REQUIRED = ["turbines", "sensor_types", "turbine_sensors"]


def snapshot_frames(turbines: DataFrame, sensor_types: DataFrame, bridge: DataFrame) -> dict[str, tuple[DataFrame, str, str]]:
    """name -> (rows, description, cache type) for the six snapshots."""
    types = dimensions.normalize_sensor_types(sensor_types)
    assignments = dimensions.sensor_assignments(bridge, turbines, sensor_types)
    return {
        "turbines_all": (dimensions.normalize_turbines(turbines), "All turbines", "list"),
        "sensors_all": (types, "All sensor types", "list"),
        "turbine_sensors_all": (assignments, "All turbine sensor assignments", "list"),
        "turbines_lookup": (dimensions.turbine_lookup(turbines), "Turbines by turbine_id", "lookup"),
        "sensors_lookup": (dimensions.one_row_per_key(types, "sensor_type_id"), "Sensor types by sensor_type_id", "lookup"),
        "turbine_sensors_lookup": (dimensions.turbine_sensor_arrays(assignments), "Sensors by turbine_id", "lookup"),
    }


def refresh_dimension_snapshots(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    run_ts: dt.datetime = config.DEFAULT_RUN_TS,
    source: str = "turbine register",
) -> DataFrame:
    """Validate the required tables, then (over)write the six snapshots; one row per snapshot.

    A missing table raises before anything is written.
    """
    found = find_tables(spark, tables_dir, REQUIRED)
    dimensions.validate_required_tables(found)
    frames = snapshot_frames(found["turbines"], found["sensor_types"], found["turbine_sensors"])
    written = []
    for name, (df, description, kind) in frames.items():
        n = writers.write_snapshot(df, f"{out_dir}/{name}", description, f"{source}:{name}", run_ts, kind)
        written.append((name, n))
    return spark.createDataFrame(written, T.StructType([T.StructField("snapshot", T.StringType()), T.StructField("row_count", T.LongType())]))


def snapshot_entries(lookups: dict[str, DataFrame]) -> DataFrame:
    """The loaded lookups as (snapshot, key, entry_json) rows."""
    keys = {"turbines_lookup": "turbine_id", "sensors_lookup": "sensor_type_id", "turbine_sensors_lookup": "turbine_id"}
    parts = [
        df.select(F.lit(name).alias("snapshot"), F.col(keys[name]).cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("entry_json"))
        for name, df in lookups.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
