"""Shaping the turbine register, the sensor catalogue and the turbine-sensor bridge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeforce.operators.positions import with_position

TURBINE_FIELDS = [
    "turbine_name",
    "location_lat",
    "location_lng",
    "installation_date",
    "manufacturer",
    "model",
    "nominal_power_kw",
    "status",
]
SENSOR_ENTRY_FIELDS = ["sensor_name", "unit_of_measurement", "description", "sensor_type_id", "turbine_sensor_id"]
# parameter name -> describing sensor of one turbine
SENSOR_MAP_TYPE = T.MapType(
    T.StringType(),
    T.StructType(
        [
            T.StructField("sensor_name", T.StringType()),
            T.StructField("unit_of_measurement", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("sensor_type_id", T.LongType()),
            T.StructField("turbine_sensor_id", T.LongType()),
        ]
    ),
)


def normalize_turbines(turbines: DataFrame) -> DataFrame:
    """Register rows under the enrichment's field names; zero values stay zero."""
    return turbines.select(
        "turbine_id",
        F.col("location_name").alias("turbine_name"),
        F.col("latitude").cast("double").alias("location_lat"),
        F.col("longitude").cast("double").alias("location_lng"),
        F.col("installation_date").cast("date").alias("installation_date"),
        "manufacturer",
        "model",
        F.col("nominal_power_kw").cast("bigint").alias("nominal_power_kw"),
        "status",
        F.lit(None).cast("double").alias("hub_height_m"),
        F.lit(None).cast("double").alias("rotor_diameter_m"),
    )


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one whole row per ``key``: the greatest row by value, so the pick is stable.

    The aggregate is partial (map-side), so a key repeated many times is reduced
    before the shuffle.
    """
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max(F.struct(*rest)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in rest])


def turbine_lookup(turbines: DataFrame) -> DataFrame:
    """One normalized row per turbine id; a repeated id keeps one registration whole."""
    return one_row_per_key(normalize_turbines(turbines), "turbine_id")


def normalize_sensor_types(sensor_types: DataFrame) -> DataFrame:
    """The catalogue with bounds as doubles; zero and NULL bounds are kept as they are."""
    return sensor_types.select(
        F.col("sensor_type_id").cast("bigint").alias("sensor_type_id"),
        "sensor_name",
        "parameter_name",
        "description",
        "unit_of_measurement",
        F.col("min_value").cast("double").alias("min_value"),
        F.col("max_value").cast("double").alias("max_value"),
        "manufacturer",
        "sensor_model",
    )


def sensor_assignments(bridge: DataFrame, turbines: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Bridge rows named by turbine and sensor type; dangling rows drop out (inner joins)."""
    t = turbines.select("turbine_id", F.col("location_name").alias("turbine_name"))
    s = sensor_types.select("sensor_type_id", "sensor_name", "parameter_name", "unit_of_measurement", "description")
    joined = bridge.select("turbine_sensor_id", "turbine_id", "sensor_type_id").join(t, "turbine_id").join(s, "sensor_type_id")
    return joined.select(
        "turbine_sensor_id",
        "turbine_id",
        "sensor_type_id",
        "turbine_name",
        "sensor_name",
        "parameter_name",
        "unit_of_measurement",
        "description",
    )


def _sensor_list_order() -> list[Column]:
    return [F.col("sensor_type_id").asc_nulls_last(), F.col("turbine_sensor_id").asc_nulls_last(), F.col("turbine_name").asc_nulls_last()]


def turbine_sensor_lists(assignments: DataFrame) -> DataFrame:
    """Each turbine's assignments as numbered list elements, in sensor type order."""
    w = Window.partitionBy("turbine_id").orderBy(*_sensor_list_order())
    return assignments.select(
        "turbine_id",
        F.row_number().over(w).alias("position"),
        "turbine_sensor_id",
        "sensor_type_id",
        "turbine_name",
        "sensor_name",
        "parameter_name",
        "unit_of_measurement",
        "description",
    )


def turbine_sensor_arrays(assignments: DataFrame) -> DataFrame:
    """One row per turbine with its sensors as an ordered array (the snapshot form).

    A turbine carries a handful of sensors, so the list is small; the sort runs
    on the collected array rather than on a window.
    """
    entry = F.struct(
        "sensor_type_id", "turbine_sensor_id", "turbine_name", "sensor_name", "parameter_name", "unit_of_measurement", "description"
    )
    return assignments.groupBy("turbine_id").agg(F.array_sort(F.collect_list(entry)).alias("sensors"))


def sensor_map_entries(bridge: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """One describing sensor per (turbine_id, parameter_name): the lowest (type id, bridge id).

    The turbine need not be registered.  Names compare exactly.
    """
    s = sensor_types.select("sensor_type_id", "parameter_name", "sensor_name", "unit_of_measurement", "description")
    joined = bridge.select("turbine_sensor_id", "turbine_id", "sensor_type_id").join(s, "sensor_type_id")
    best = joined.groupBy("turbine_id", "parameter_name").agg(
        F.min(F.struct("sensor_type_id", "turbine_sensor_id", "sensor_name", "unit_of_measurement", "description")).alias("_s")
    )
    return best.select("turbine_id", "parameter_name", *[F.col("_s")[c].alias(c) for c in SENSOR_ENTRY_FIELDS])


def sensor_map_by_turbine(bridge: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """One row per turbine with ``sensor_metadata``: parameter -> describing sensor struct."""
    entries = sensor_map_entries(bridge, sensor_types)
    entry = F.struct(*SENSOR_ENTRY_FIELDS)
    return entries.groupBy("turbine_id").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter_name", entry))).alias("sensor_metadata"),
        F.count(F.lit(1)).cast("int").alias("sensor_count"),
    )


def map_by_turbine(entries: DataFrame, value: str) -> DataFrame:
    """``_tid`` and ``_own``: per turbine a map from parameter name to ``value``, for a join before measures are expanded."""
    pairs = F.collect_list(F.struct("parameter_name", value))
    return entries.groupBy(F.col("turbine_id").alias("_tid")).agg(F.map_from_entries(pairs).alias("_own"))


def catalogue_fallback(sensor_types: DataFrame) -> DataFrame:
    """Per parameter name, the catalogue entry with the lowest sensor_type_id."""
    best = sensor_types.groupBy("parameter_name").agg(
        F.min(F.struct("sensor_type_id", "sensor_name", "unit_of_measurement", "description")).alias("_s")
    )
    return best.select("parameter_name", *[F.col("_s")[c].alias(c) for c in ["sensor_type_id", "sensor_name", "unit_of_measurement", "description"]])


def sorted_dimension(turbines: DataFrame) -> DataFrame:
    """Register rows with their 1-based ``position``, by id and then by the other columns in table order.

    Text is ordered by its bytes; NULL comes first and NaN last.
    """
    order = [F.col(c).asc_nulls_first() for c in turbines.columns]
    return with_position(turbines, order).select(F.col("position").cast("long").alias("position"), *turbines.columns)


def distinct_turbine_ids(turbines: DataFrame) -> DataFrame:
    """Distinct register ids with their 1-based position in ascending (byte) order."""
    ids = turbines.select("turbine_id").distinct()
    return with_position(ids, [F.col("turbine_id").asc_nulls_last()]).select("turbine_id", "position")


def turbine_data_coverage(turbines: DataFrame, readings: DataFrame) -> DataFrame:
    """Registered ids with their exact-match reading count and a has-data flag."""
    ids = turbines.select("turbine_id").distinct()
    counts = readings.where(F.col("turbine_id").isNotNull()).groupBy("turbine_id").agg(F.count(F.lit(1)).alias("reading_count"))
    out = ids.join(counts, "turbine_id", "left").select(
        "turbine_id", F.coalesce("reading_count", F.lit(0)).cast("bigint").alias("reading_count")
    )
    return out.withColumn("has_data", F.col("reading_count") > 0)


def validate_required_tables(counts: dict[str, DataFrame | None]) -> DataFrame:
    """Row counts of required tables; raise, naming them, if any is missing.

    ``counts`` maps each required name to its DataFrame, or ``None`` when the
    table could not be found.
    """
    missing = [n for n, df in counts.items() if df is None]
    if missing:
        raise LookupError(f"required tables missing: {', '.join(sorted(missing))}")
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
