"""Loading the keyed dimension lookups back from their JSON snapshots."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeforce.schemas import SENSOR_TYPES

_TURBINE_ROW = T.StructType(
    [
        T.StructField("turbine_id", T.StringType()),
        T.StructField("turbine_name", T.StringType()),
        T.StructField("location_lat", T.DoubleType()),
        T.StructField("location_lng", T.DoubleType()),
        T.StructField("installation_date", T.DateType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("nominal_power_kw", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("hub_height_m", T.DoubleType()),
        T.StructField("rotor_diameter_m", T.DoubleType()),
    ]
)
_SENSOR_ENTRY = T.StructType(
    [
        T.StructField("sensor_type_id", T.LongType()),
        T.StructField("turbine_sensor_id", T.LongType()),
        T.StructField("turbine_name", T.StringType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("parameter_name", T.StringType()),
        T.StructField("unit_of_measurement", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
SNAPSHOT_SCHEMAS = {
    "turbines_lookup": _TURBINE_ROW,
    "sensors_lookup": SENSOR_TYPES,
    "turbine_sensors_lookup": T.StructType(
        [T.StructField("turbine_id", T.StringType()), T.StructField("sensors", T.ArrayType(_SENSOR_ENTRY))]
    ),
}
LOOKUPS = list(SNAPSHOT_SCHEMAS)


def _load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    manifest = json.loads(spark.read.text(f"{folder}/{name}/manifest").head()[0])
    df = spark.read.schema(SNAPSHOT_SCHEMAS[name]).option("mode", "FAILFAST").json(f"{folder}/{name}/data")
    # A plain count would read no column, and a damaged value would only show later.
    n = df.agg(F.count(F.lit(1)), F.max(F.xxhash64(*df.columns))).first()[0]
    if n != int(manifest["count"]):
        raise ValueError(f"snapshot {name}: {n} rows, manifest says {manifest['count']}")
    return df


def read_dimension_snapshots(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], str | None]:
    """The three lookups, all loaded and checked against their manifests, or all empty.

    Returns the frames and the error that emptied them (``None`` on success).
    """
    try:
        return {n: _load(spark, folder, n) for n in LOOKUPS}, None
    except Exception as e:  # any failure empties all three, by design
        empty = {n: spark.createDataFrame([], SNAPSHOT_SCHEMAS[n]) for n in LOOKUPS}
        return empty, f"{type(e).__name__}: {e}"
