"""Declared schemas of every input table and of the message envelope.

Reading a table with its declared schema (instead of inferring one) keeps the
types stable across files and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = ["output_power", "rotor_rpm", "max_power_limit", "voltage", "current", "power_factor"]

SENSOR_TYPES = T.StructType(
    [
        T.StructField("sensor_type_id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("parameter_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("unit_of_measurement", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("sensor_model", T.StringType()),
    ]
)

TURBINES = T.StructType(
    [
        T.StructField("turbine_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("installation_date", T.DateType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("nominal_power_kw", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

TURBINE_SENSORS = T.StructType(
    [
        T.StructField("turbine_sensor_id", T.LongType()),
        T.StructField("turbine_id", T.StringType()),
        T.StructField("sensor_type_id", T.LongType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("turbine_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("output_power", T.DoubleType()),
        T.StructField("rotor_rpm", T.DoubleType()),
        T.StructField("max_power_limit", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("current", T.DoubleType()),
        T.StructField("power_factor", T.DoubleType()),
        T.StructField("data_quality_score", T.DoubleType()),
        T.StructField("sensor_status", T.StringType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("body", T.StringType()),
        T.StructField("offset", T.StringType()),
        T.StructField("sequenceNumber", T.LongType()),
        T.StructField("enqueuedTimeUtc", T.TimestampType()),
        T.StructField("contentType", T.StringType()),
        T.StructField("partitionId", T.StringType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("turbine_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("wind_speed_ms", T.DoubleType()),
        T.StructField("wind_direction_degrees", T.LongType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("air_pressure_hpa", T.DoubleType()),
        T.StructField("visibility_km", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
    ]
)

MAINTENANCE = T.StructType(
    [
        T.StructField("maintenance_id", T.LongType()),
        T.StructField("turbine_id", T.StringType()),
        T.StructField("maintenance_status", T.StringType()),
        T.StructField("last_maintenance_date", T.DateType()),
        T.StructField("next_maintenance_date", T.DateType()),
        T.StructField("efficiency_rating", T.DoubleType()),
        T.StructField("operating_hours", T.DoubleType()),
        T.StructField("maintenance_notes", T.StringType()),
        T.StructField("technician_name", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "sensor_types": SENSOR_TYPES,
    "turbines": TURBINES,
    "turbine_sensors": TURBINE_SENSORS,
    "telemetry_readings": READINGS,
    "telemetry_messages": MESSAGES,
    "weather_observations": WEATHER,
    "maintenance_log": MAINTENANCE,
}

WEATHER_FIELDS = [
    "wind_speed_ms",
    "wind_direction_degrees",
    "temperature_celsius",
    "humidity_percent",
    "air_pressure_hpa",
    "visibility_km",
    "precipitation_mm",
]

MAINTENANCE_FIELDS = [
    "maintenance_status",
    "last_maintenance_date",
    "next_maintenance_date",
    "efficiency_rating",
    "operating_hours",
    "maintenance_notes",
    "technician_name",
]

# The 42 columns of the enriched view, in their published order.
ENRICHED_VIEW = T.StructType(
    [
        T.StructField("turbine_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("output_power", T.DoubleType()),
        T.StructField("rotor_rpm", T.DoubleType()),
        T.StructField("max_power_limit", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("current_amperage", T.DoubleType()),
        T.StructField("power_factor", T.DoubleType()),
        T.StructField("data_quality_score", T.DoubleType()),
        T.StructField("sensor_status", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("nominal_power_kw", T.LongType()),
        T.StructField("turbine_status", T.StringType()),
        T.StructField("installation_date", T.DateType()),
        *[f for f in WEATHER.fields if f.name in WEATHER_FIELDS],
        *[f for f in MAINTENANCE.fields if f.name in MAINTENANCE_FIELDS],
        T.StructField("efficiency_percent", T.DoubleType()),
        T.StructField("operational_status", T.StringType()),
        T.StructField("calculated_power_kw", T.DoubleType()),
        T.StructField("load_factor", T.DoubleType()),
        T.StructField("partition_year", T.IntegerType()),
        T.StructField("partition_month", T.IntegerType()),
        T.StructField("partition_day", T.IntegerType()),
        T.StructField("enrichment_version", T.StringType()),
        T.StructField("enrichment_source", T.StringType()),
        T.StructField("processed_by", T.StringType()),
    ]
)
