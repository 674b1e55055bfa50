"""Latest-N exports of enriched readings in three profiles.

* ``clean``  -- nested JSON records with maintenance text overwritten, partition
  values taken from the reading (``_delta_metadata``), sensor map included.
* ``full``   -- the 47-column table plus the JSON archive, sensor map and presence flags.
* ``varied`` -- a perturbed, re-timed copy: the 45-column table plus the archive.

The plan is one pass: registered turbines (semi-join) -> latest N per turbine
(a window group limit, trimmed before its shuffle) -> enrichment of only those
rows -> shaping -> sinks.  The run report counts what the sinks actually hold.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce import config
from galeforce.functions import text as tx
from galeforce.operators import augment, dimensions, records, reports, series
from galeforce.plans.enriched_view import build_enriched_view
from galeforce.sinks import writers

PROFILES = ("clean", "full", "varied")
VARIED_N = 12


@dataclass
class Labels:
    version: str = config.ENRICHMENT_VERSION
    source: str = config.ENRICHMENT_SOURCE
    processed_by: str = config.PROCESSED_BY


# What the flat tables of all readings say about where their rows come from.
LAYOUT_LABELS = {
    "full": Labels("8.0_NewTable_Full", "Azure SQL Database + New Delta Table", "New Table Processor"),
    "varied": Labels("varied_timestamps_v1", "Azure SQL Database + Time Variation", "Telemetry Generator"),
}


@dataclass
class ExportResult:
    outcomes: list[writers.SinkOutcome]
    report: DataFrame
    table_path: str | None
    archive_path: str
    extra: dict = field(default_factory=dict)


def enriched_records(
    view: DataFrame,
    profile: str,
    run_ts: dt.datetime,
    seed: int = config.DEFAULT_SEED,
    sensor_maps: DataFrame | None = None,
    positions: DataFrame | None = None,
    labels: Labels | None = None,
) -> DataFrame:
    """Shape view rows (42 columns, plus ``rank`` for varied) into one profile's flat record fields.

    Returns the columns :func:`records.nest_for_export` needs: reading fields,
    view groups, metrics, provenance, partitions, presence flags, sensor map and
    ``record_id``.
    """
    labels = labels or Labels()
    df = records.presence_flags(view)
    df = df.withColumns({f"_view_{c}": F.col(c) for c in ["partition_year", "partition_month", "partition_day"]})
    # Stand-ins for text and id go by what is missing, so they come before the defaults.
    df = df.withColumn("turbine_id", F.coalesce("turbine_id", F.lit(records.UNKNOWN_TURBINE)))
    df = records.maintenance_text(df, profile)
    df = records.fill_view_defaults(df, run_ts)
    if positions is not None:  # a varied copy: new times and noise by turbine and row
        df = df.join(positions, "turbine_id").withColumns(
            {"turbine_index": (F.col("position") - 1).cast("int"), "row_index": (F.col("rank") - 1).cast("int")}
        )
        key = [F.col("turbine_id"), F.col("row_index")]
        df = df.withColumn("timestamp", augment.retimed(F.col("turbine_index"), F.col("row_index"), run_ts, seed, key))
        df = augment.jitter_columns(df, augment.JITTER_PERCENTS, seed, key, prefix="_j_")
        df = df.withColumns({c: F.col(f"_j_{c}") for c in augment.JITTER_PERCENTS}).drop(*[f"_j_{c}" for c in augment.JITTER_PERCENTS])
    if "sensor_metadata" in records.PROFILE_GROUPS[profile]:
        if sensor_maps is None:
            df = df.withColumns({"sensor_metadata": F.lit(None).cast(dimensions.SENSOR_MAP_TYPE), "sensor_count": F.lit(0)})
        else:
            df = df.join(sensor_maps, "turbine_id", "left")
        df = df.withColumn("sensor_count", F.coalesce("sensor_count", F.lit(0)))
    df = records.stamp_provenance(df, run_ts, labels.version, labels.source, labels.processed_by, quality=F.col("data_quality_score"))
    if profile == "clean":
        df = df.withColumns(
            {c: F.when(F.col(f"_view_{c}") > 0, F.col(f"_view_{c}")).otherwise(F.col(c)) for c in ["partition_year", "partition_month", "partition_day"]}
        )
    return df.withColumn("record_id", tx.record_id_full(F.col("turbine_id"), F.col("timestamp")))


def _archive_parts():
    p = F.col("_part")
    return writers.parts_from_values(p["partition_year"], p["partition_month"], p["partition_day"], p["partition_turbine"])


def latest_readings(readings: DataFrame, turbines: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Registered turbines' latest ``n`` readings (with ``rank``), and the registered ids."""
    registered = turbines.select("turbine_id").distinct()
    return series.latest_n_per_turbine(readings.join(registered, "turbine_id", "left_semi"), n), registered


def latest_view(readings, turbines, weather, maintenance, n: int, labels: Labels, latest: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Registered turbines' latest ``n`` readings, enriched into view rows (with ``rank``)."""
    picked, registered = latest_readings(readings, turbines, n)
    latest = picked if latest is None else latest
    view = build_enriched_view(latest, turbines, weather, maintenance, labels.version, labels.source, labels.processed_by, keep=["rank"])
    return view, registered


def export_latest(
    profile: str,
    readings: DataFrame,
    turbines: DataFrame,
    weather: DataFrame,
    maintenance: DataFrame,
    out_dir: str,
    n: int = 1,
    bridge: DataFrame | None = None,
    sensor_types: DataFrame | None = None,
    run_ts: dt.datetime = config.DEFAULT_RUN_TS,
    seed: int = config.DEFAULT_SEED,
    labels: Labels | None = None,
    table_format: str = "parquet",
) -> ExportResult:
    """Export each registered turbine's latest ``n`` enriched readings in ``profile``."""
    if profile not in PROFILES:
        raise ValueError(profile)
    labels = labels or Labels()
    spark = readings.sparkSession
    # The picked rows (n per turbine) feed the lookups and both as-of joins; keep them for the run.
    picked, _ = latest_readings(readings, turbines, n)
    picked = picked.persist()
    try:
        return _export_picked(profile, picked, readings, turbines, weather, maintenance, out_dir, n, bridge, sensor_types,
                              run_ts, seed, labels, table_format, spark)
    finally:
        picked.unpersist()


def _export_picked(profile, picked, readings, turbines, weather, maintenance, out_dir, n, bridge, sensor_types, run_ts, seed, labels,
                   table_format, spark) -> ExportResult:
    view, registered = latest_view(readings, turbines, weather, maintenance, n, labels, latest=picked)
    maps = dimensions.sensor_map_by_turbine(bridge, sensor_types) if bridge is not None and sensor_types is not None else None
    positions = dimensions.distinct_turbine_ids(turbines) if profile == "varied" else None
    rows = enriched_records(view, profile, run_ts, seed, maps, positions, labels)
    nested = records.nest_for_export(rows, profile)
    table_path, archive_path = f"{out_dir}/table", f"{out_dir}/archive"
    parts = _archive_parts()
    if profile == "clean":
        try:
            n_written = writers.archive_json(nested.withColumns(parts).drop("_part"), archive_path, {k: F.col(k) for k in parts})
            outcomes = [writers.SinkOutcome("archive", archive_path, True, n_written)]
        except Exception as e:  # reported, like the dual sink
            outcomes = [writers.SinkOutcome("archive", archive_path, False, 0, f"{type(e).__name__}: {e}")]
        table_path = None
        written = (
            spark.read.schema("turbine_id string").json(archive_path).groupBy("turbine_id").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
            if outcomes[0].ok
            else None
        )
    else:
        layout = profile
        outcomes = writers.dual_sink(
            nested, lambda b: records.flatten_record(b, layout), table_path, archive_path, parts, table_format, archive_drop=["_part"]
        )
        written = (
            spark.read.format(table_format).load(table_path).groupBy("turbine_id").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
            if outcomes[0].ok
            else None
        )
    if written is None:
        written = spark.createDataFrame([], "turbine_id string, records bigint")
    failed = None
    if not all(o.ok for o in outcomes):
        failed = rows.select("turbine_id").distinct()
    report = reports.run_report(registered, written, failed)
    return ExportResult(outcomes, report, table_path, archive_path, {"archive_schema": nested.drop("_part").schema})
