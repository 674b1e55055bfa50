"""Dimension lookups on facts: turbine metadata and per-measure sensor descriptions.

Dimension sides are joined with plain equi-joins: Spark broadcasts them when
their estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE
re-plans to a broadcast at runtime once the real size is known, falling back
to a shuffle join when a dimension is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.operators.dimensions import TURBINE_FIELDS, catalogue_fallback, map_by_turbine, sensor_map_entries
from galeforce.schemas import MEASURES

CATALOGUE_SOURCE = "SQL SensorTypes table"


def join_turbine_metadata(facts: DataFrame, lookup: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Facts plus turbine fields from ``lookup`` (one row per id) and ``matched``.

    A left join on the exact id: row count is unchanged; unknown, variant and
    NULL ids get NULL fields and ``matched`` false.
    """
    fields = fields or TURBINE_FIELDS
    side = lookup.select(F.col("turbine_id").alias("_tid"), *fields, F.lit(True).alias("_hit"))
    joined = facts.join(side, facts["turbine_id"] == side["_tid"], "left")
    return joined.withColumn("matched", F.coalesce("_hit", F.lit(False))).drop("_tid", "_hit")


def resolve_sensor_metadata(decoded: DataFrame, bridge: DataFrame, sensor_types: DataFrame, keys: list[str]) -> DataFrame:
    """Describe the sensor of every present measure: the turbine's own, else the catalogue's.

    Own entries come from :func:`sensor_map_entries` (``source`` NULL); the
    fallback is the lowest catalogue type for the exact parameter name, tagged
    with its source.  Measures with neither give no row.
    """
    # Corrupt bodies decode to NULL measures, so they give no rows here.
    own = sensor_map_entries(bridge, sensor_types)
    entry = F.struct("sensor_name", "unit_of_measurement", "description", "sensor_type_id", "turbine_sensor_id")
    own = map_by_turbine(own.select("turbine_id", "parameter_name", entry.alias("_entry")), "_entry")
    cat = catalogue_fallback(sensor_types).select(
        F.col("parameter_name").alias("_cp"),
        F.struct(
            "sensor_name",
            "unit_of_measurement",
            "description",
            "sensor_type_id",
            F.lit(None).cast("bigint").alias("turbine_sensor_id"),
        ).alias("_cat"),
    )
    measures = F.array(*[F.struct(F.lit(m).alias("parameter_name"), F.col(m).isNotNull().alias("_present"), F.col("_own")[m].alias("_own")) for m in MEASURES])
    j = decoded.join(own, F.col("turbine_id") == F.col("_tid"), "left").select(*keys, F.explode(measures).alias("_m")).select(*keys, "_m.*").where("_present")
    j = j.join(cat, F.col("parameter_name") == F.col("_cp"), "left")
    chosen = F.coalesce("_own", "_cat")
    out = j.where(chosen.isNotNull()).select(
        *keys,
        "parameter_name",
        *[chosen[f].alias(f) for f in ["sensor_name", "unit_of_measurement", "description", "sensor_type_id", "turbine_sensor_id"]],
        F.when(F.col("_own").isNull(), F.lit(CATALOGUE_SOURCE)).alias("source"),
    )
    return out


COVERAGE_OWN = "own"
COVERAGE_CATALOGUE = "catalogue"
COVERAGE_NONE = "none"


def sensor_coverage(registered: DataFrame, bridge: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Per registered turbine and measure: is it described by an own sensor, the catalogue, or nothing?

    ``registered`` holds distinct turbine ids.  Each id is paired with the six
    measures (a fixed six-fold expansion, not a join), then looked up the same
    way :func:`resolve_sensor_metadata` describes a present measure: the
    turbine's own sensor (lowest type id, then bridge id), else the catalogue's
    lowest type id for the exact parameter name.  Both lookup sides are
    aggregates over the dimensions, joined on equal keys.
    """
    grid = registered.select("turbine_id", F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("parameter_name"))
    own = sensor_map_entries(bridge, sensor_types).select(
        F.col("turbine_id").alias("_tid"),
        F.col("parameter_name").alias("_pn"),
        F.struct("sensor_type_id", "sensor_name", "turbine_sensor_id").alias("_own"),
    )
    cat = catalogue_fallback(sensor_types).select(
        F.col("parameter_name").alias("_cp"), F.struct("sensor_type_id", "sensor_name").alias("_cat")
    )
    j = grid.join(own, (grid["turbine_id"] == own["_tid"]) & (grid["parameter_name"] == own["_pn"]), "left")
    j = j.join(cat, j["parameter_name"] == cat["_cp"], "left")
    coverage = (
        F.when(F.col("_own").isNotNull(), F.lit(COVERAGE_OWN))
        .when(F.col("_cat").isNotNull(), F.lit(COVERAGE_CATALOGUE))
        .otherwise(F.lit(COVERAGE_NONE))
    )
    return j.select(
        "turbine_id",
        "parameter_name",
        coverage.alias("coverage"),
        F.coalesce(F.col("_own.sensor_type_id"), F.col("_cat.sensor_type_id")).alias("sensor_type_id"),
        F.coalesce(F.col("_own.sensor_name"), F.col("_cat.sensor_name")).alias("sensor_name"),
        F.col("_own.turbine_sensor_id").alias("turbine_sensor_id"),
    )
