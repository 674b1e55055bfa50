"""Named jobs: each reads the input tables of one folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per input table, and works over the whole tables.  Jobs
that write output (archives, tables, snapshots, streams) put it in a fresh
folder under :func:`galeforce.config.work_dir` and return what was written, read
back.  Parameters the jobs fix (N, seeds, the run time, the sample turbine) are
module constants so that reruns agree.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce import config
from galeforce.functions import metrics as mx
from galeforce.functions import text as tx
from galeforce.functions.numeric import nan_to_null
from galeforce.functions.timefmt import iso_date_or_empty, iso_utc_micros
from galeforce.operators import asof, augment, checks, dimensions, lookups, production, profiles, records, reports, series, shifts, similar_days, slots, unknown_ids
from galeforce.plans import enriched_view as ev
from galeforce.schemas import READINGS
from galeforce.sources import commit_log
from galeforce.sources.messages import decode_messages as decode
from galeforce.sources.tables import Tables

LATEST_N = 12
EXPORT_N = 1
PREVIEW_N = 5
# The expected-power model learns from readings before this time and scores the later ones.
LEARN_BEFORE = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)
SAMPLE_TURBINE = "TURBINE_000001"
REQUIRED_DIMENSIONS = ["turbines", "sensor_types", "turbine_sensors"]
READING_COLUMNS = [f.name for f in READINGS.fields]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- plausibility checks on stored readings -------------------------------------------------


def step_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag measures that moved more than 10% since the turbine's previous reading."""
    return series.step_change_check(_t(spark, tables_dir).readings)


def cadence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap to the turbine's previous reading, flagged outside the 6-56 s reporting interval."""
    return series.cadence_check(_t(spark, tables_dir).readings)


def range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored measure against its sensor's bounds, with the clamped value."""
    t = _t(spark, tables_dir)
    return checks.range_check(t.readings, t.turbine_sensors, dimensions.normalize_sensor_types(t.sensor_types))


def implied_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current implied by power, voltage and power factor, and its mean with the reported current."""
    return checks.implied_current_check(_t(spark, tables_dir).readings)


def power_limit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose output power exceeds their maximum power limit."""
    return checks.power_limit_check(_t(spark, tables_dir).readings)


def quantize_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored measures rounded to their reporting precision."""
    return checks.quantize_measures(_t(spark, tables_dir).readings)


def jitter_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored measures with seeded, bounded relative noise (a varied copy of the data)."""
    r = _t(spark, tables_dir).readings
    return augment.jitter_measures(r, config.DEFAULT_SEED).select(
        "turbine_id", "timestamp", "output_power", "rotor_rpm", "voltage", "current", "power_factor",
        *[f"j_{m}" for m in ["output_power", "rotor_rpm", "voltage", "current", "power_factor"]],
    )


# --- dimensions ----------------------------------------------------------------------------------


def normalize_turbines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The turbine register under the enrichment's field names."""
    return dimensions.normalize_turbines(_t(spark, tables_dir).turbines)


def turbine_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalized register row per turbine id."""
    return dimensions.turbine_lookup(_t(spark, tables_dir).turbines)


def normalize_sensor_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor catalogue with bounds as doubles."""
    return dimensions.normalize_sensor_types(_t(spark, tables_dir).sensor_types)


def sensor_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge rows named by turbine and sensor type."""
    t = _t(spark, tables_dir)
    return dimensions.sensor_assignments(t.turbine_sensors, t.turbines, t.sensor_types)


def turbine_sensor_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine's sensor assignments as numbered list elements."""
    t = _t(spark, tables_dir)
    return dimensions.turbine_sensor_lists(dimensions.sensor_assignments(t.turbine_sensors, t.turbines, t.sensor_types))


def sensor_map_by_turbine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and parameter, the describing fields of one assigned sensor."""
    t = _t(spark, tables_dir)
    return dimensions.sensor_map_entries(t.turbine_sensors, t.sensor_types)


def sensor_coverage_by_turbine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered turbine and measure: described by an own sensor, the catalogue, or nothing."""
    t = _t(spark, tables_dir)
    registered = t.turbines.select("turbine_id").distinct()
    return lookups.sensor_coverage(registered, t.turbine_sensors, t.sensor_types)


def distinct_turbine_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ids in ascending order with their position."""
    return dimensions.distinct_turbine_ids(_t(spark, tables_dir).turbines)


def turbine_data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered turbines with and without stored readings."""
    t = _t(spark, tables_dir)
    return dimensions.turbine_data_coverage(t.turbines, t.readings)


def validate_required_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three required dimension tables; fails if one is missing."""
    from galeforce.sources.files import find_tables

    return dimensions.validate_required_tables(find_tables(spark, tables_dir, REQUIRED_DIMENSIONS))


# --- time series -----------------------------------------------------------------------------------


def latest_n_per_turbine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12 newest stored readings of each turbine id."""
    return series.latest_n_per_turbine(_t(spark, tables_dir).readings, LATEST_N)


def top_n_for_turbine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12 newest stored readings of the sample turbine."""
    return series.top_n_for_turbine(_t(spark, tables_dir).readings, SAMPLE_TURBINE, LATEST_N)


def readings_for_turbine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored readings of the sample turbine (exact key; the filter reaches the scan)."""
    return _t(spark, tables_dir).readings.where(F.col("turbine_id") == F.lit(SAMPLE_TURBINE))


def _ordinals(t: Tables, n: int = LATEST_N) -> DataFrame:
    latest = series.latest_n_per_turbine(t.readings, n)
    return series.turbine_ordinals(latest, dimensions.distinct_turbine_ids(t.turbines))


def turbine_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine index (register order) and newest-first row index of each turbine's latest readings."""
    return _ordinals(_t(spark, tables_dir)).select("turbine_id", "timestamp", "output_power", "turbine_index", "row_index")


def retime_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest readings moved to fresh, seeded times before the run time."""
    o = _ordinals(_t(spark, tables_dir))
    return augment.retime_series(o, config.DEFAULT_RUN_TS, config.DEFAULT_SEED).select(
        "turbine_id", "timestamp", "turbine_index", "row_index", "new_timestamp"
    )


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five stored readings in key order."""
    return reports.preview_rows(_t(spark, tables_dir).readings, PREVIEW_N)


def count_readings_by_turbine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings per non-NULL turbine id."""
    return reports.count_by_turbine(_t(spark, tables_dir).readings)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column types of the stored readings."""
    return reports.table_profile(_t(spark, tables_dir).readings)


# --- lookups and as-of joins ------------------------------------------------------------------------


def join_turbine_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with its turbine's metadata (left lookup)."""
    t = _t(spark, tables_dir)
    r = t.readings.select("turbine_id", "timestamp", "output_power")
    return lookups.join_turbine_metadata(r, dimensions.turbine_lookup(t.turbines))


def asof_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with the turbine's latest weather observation at or before it."""
    t = _t(spark, tables_dir)
    return asof.asof_weather(t.readings.select("turbine_id", "timestamp", "output_power"), t.weather)


def fill_weather_from_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with weather at most 3 hours old: its own turbine's, else the nearest turbine's that has some."""
    from galeforce.operators.neighbour_weather import fill_weather_from_neighbours as fill

    t = _t(spark, tables_dir)
    return fill(t.readings.select("turbine_id", "timestamp", "output_power"), t.turbines, t.weather, config.new_run_dir(spark, "neighbour_weather"))


def stale_weather_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and day: readings whose as-of weather match is missing or more than 3 hours old."""
    t = _t(spark, tables_dir)
    return asof.weather_staleness(t.readings, t.weather)


def asof_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with the turbine's latest maintenance record on or before its day."""
    t = _t(spark, tables_dir)
    return asof.asof_maintenance(t.readings.select("turbine_id", "timestamp", "output_power"), t.maintenance)


def overdue_maintenance_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and day: readings taken after the matched maintenance record's next due date."""
    t = _t(spark, tables_dir)
    return asof.maintenance_overdue(t.readings, t.maintenance)


def build_enriched_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 42-column enriched view over all stored readings."""
    t = _t(spark, tables_dir)
    return ev.build_enriched_view(t.readings, t.turbines, t.weather, t.maintenance)


def scan_enriched_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched view for the sample turbine, the key filter applied at every input's scan."""
    t = _t(spark, tables_dir)
    return ev.build_enriched_view(t.readings, t.turbines, t.weather, t.maintenance, turbine_id=SAMPLE_TURBINE)


# --- metrics and record fields ----------------------------------------------------------------------


def reading_power_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efficiency, operational status and single- and three-phase power of every reading."""
    t = _t(spark, tables_dir)
    lk = dimensions.turbine_lookup(t.turbines).select("turbine_id", "nominal_power_kw")
    r = t.readings.select(
        "turbine_id", "timestamp", *[nan_to_null(c).alias(c) for c in ["output_power", "voltage", "current", "power_factor"]]
    )
    j = lookups.join_turbine_metadata(r, lk, ["nominal_power_kw"]).drop("matched")
    p, v, i, pf = (F.col(c) for c in ["output_power", "voltage", "current", "power_factor"])
    return j.select(
        "turbine_id", "timestamp", "output_power", "voltage", "current", "power_factor", "nominal_power_kw",
        mx.efficiency_percent(p, F.col("nominal_power_kw")).alias("efficiency_percent"),
        mx.operational_status(p).alias("operational_status"),
        mx.power_single_phase_kw(v, i, pf).alias("power_single_phase_kw"),
        mx.power_three_phase_kw(v, i, pf).alias("power_three_phase_kw"),
    )


def latest_readings_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine's latest 12 readings with name, efficiency, status and three-phase power."""
    t = _t(spark, tables_dir)
    latest = series.latest_n_per_turbine(t.readings, LATEST_N)
    lk = dimensions.turbine_lookup(t.turbines).select("turbine_id", "turbine_name", "nominal_power_kw")
    j = lookups.join_turbine_metadata(latest, lk, ["turbine_name", "nominal_power_kw"])
    p, v, i, pf = (nan_to_null(c) for c in ["output_power", "voltage", "current", "power_factor"])
    return j.select(
        "turbine_id", "rank", "timestamp", "output_power", "turbine_name",
        mx.efficiency_percent(p, F.col("nominal_power_kw")).alias("efficiency_percent"),
        mx.operational_status(p).alias("operational_status"),
        mx.power_three_phase_kw(v, i, pf).alias("calculated_power_kw"),
    )


def clean_maintenance_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance notes and technician names as each export profile stores them."""
    m = _t(spark, tables_dir).maintenance
    n, tech, tid = F.col("maintenance_notes"), F.col("technician_name"), F.col("turbine_id")
    return m.select(
        "maintenance_id",
        tx.notes_full(n).alias("notes_full"),
        tx.technician_full(tech, tid).alias("technician_full"),
        tx.notes_clean(n).alias("notes_clean"),
        tx.technician_clean(tech, tid).alias("technician_clean"),
        tx.notes_varied(n).alias("notes_varied"),
        tx.technician_varied(tech, tid).alias("technician_varied"),
    )


def record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids of stored readings in the basic (seconds) and full (milliseconds) precision."""
    r = _t(spark, tables_dir).readings
    tid, ts = F.col("turbine_id"), F.col("timestamp")
    return r.select("turbine_id", "timestamp", tx.record_id_basic(tid, ts).alias("record_id_basic"), tx.record_id_full(tid, ts).alias("record_id_full"))


def iso_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance dates and record times as ISO-8601 text."""
    m = _t(spark, tables_dir).maintenance
    return m.select(
        "maintenance_id",
        iso_date_or_empty(F.col("last_maintenance_date")).alias("last_maintenance_text"),
        iso_date_or_empty(F.col("next_maintenance_date")).alias("next_maintenance_text"),
        iso_utc_micros(F.col("recorded_at")).alias("recorded_at_text"),
    )


def presence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether turbine metadata, sensors, weather and maintenance were found for each reading."""
    t = _t(spark, tables_dir)
    r = t.readings.select("turbine_id", "timestamp", "output_power")
    ids = t.turbines.select(F.col("turbine_id").alias("_tid")).distinct().withColumn("sql_metadata_loaded", F.lit(True))
    smap = dimensions.sensor_map_entries(t.turbine_sensors, t.sensor_types).groupBy("turbine_id").agg(
        F.count(F.lit(1)).cast("int").alias("sensor_count")
    ).withColumnRenamed("turbine_id", "_sid")
    j = r.join(ids, r["turbine_id"] == ids["_tid"], "left").drop("_tid")
    j = j.join(smap, j["turbine_id"] == smap["_sid"], "left").drop("_sid")
    j = asof.asof_weather(j, t.weather)
    j = asof.asof_maintenance(j, t.maintenance)
    j = records.presence_flags(j)
    return j.select(
        "turbine_id", "timestamp", "output_power",
        F.coalesce("sql_metadata_loaded", F.lit(False)).alias("sql_metadata_loaded"),
        F.coalesce("sensor_count", F.lit(0)).cast("int").alias("sensor_count"),
        "has_environmental_data", "has_maintenance_data",
    )


def provenance_and_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading stamped with processing time, labels and partition values."""
    r = _t(spark, tables_dir).readings
    s = records.stamp_provenance(r, config.DEFAULT_RUN_TS, config.ENRICHMENT_VERSION, config.ENRICHMENT_SOURCE, config.PROCESSED_BY)
    return s.select(
        "turbine_id", "timestamp", "processing_timestamp", "data_quality_score", "enrichment_version", "source", "processed_by",
        "partition_year", "partition_month", "partition_day", "partition_turbine",
    )


# --- messages -------------------------------------------------------------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings decoded from the message feed; undecodable bodies flagged, not dropped."""
    return decode(_t(spark, tables_dir).messages)


def message_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing required fields and the resulting quality score of each decoded message."""
    d = decode(_t(spark, tables_dir).messages)
    req = [F.col("turbine_id"), F.col("timestamp"), F.col("output_power")]
    return d.select("partitionId", "sequenceNumber", mx.missing_count(*req).alias("missing_fields"), mx.quality_score(*req).alias("data_quality_score"))


def enqueue_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message partition: counts, approximate median / p95 and exact max enqueue lag, late messages."""
    return reports.enqueue_lag_profile(decode(_t(spark, tables_dir).messages))


def message_feed_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message partition: replayed copies and sequence numbers that never arrived."""
    return reports.feed_completeness(_t(spark, tables_dir).messages)


def resolve_sensor_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The describing sensor of each measure present in each decoded message."""
    t = _t(spark, tables_dir)
    return lookups.resolve_sensor_metadata(decode(t.messages), t.turbine_sensors, t.sensor_types, ["partitionId", "sequenceNumber"])


def union_reading_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings and decoded messages in one frame, aligned by column name."""
    t = _t(spark, tables_dir)
    return t.readings.unionByName(decode(t.messages), allowMissingColumns=True)


# --- record shaping over the enriched view ---------------------------------------------------------------


def _view_all(t: Tables) -> DataFrame:
    return ev.build_enriched_view(t.readings, t.turbines, t.weather, t.maintenance)


def fill_view_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched view with NULL and NaN values replaced by their per-column defaults."""
    return records.fill_view_defaults(_view_all(_t(spark, tables_dir)), config.DEFAULT_RUN_TS)


def _records(view: DataFrame, profile: str, sensor_maps: DataFrame | None = None) -> DataFrame:
    from galeforce.plans.exports import LAYOUT_LABELS, enriched_records

    rows = enriched_records(view, profile, config.DEFAULT_RUN_TS, sensor_maps=sensor_maps, labels=LAYOUT_LABELS[profile])
    return records.nest_for_export(rows, profile)


def nest_enriched_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading as a nested record of the full export profile."""
    from galeforce.plans.exports import enriched_records

    t = _t(spark, tables_dir)
    maps = dimensions.sensor_map_by_turbine(t.turbine_sensors, t.sensor_types)
    return records.nest_for_export(enriched_records(_view_all(t), "full", config.DEFAULT_RUN_TS, sensor_maps=maps), "full").drop("_part")


def flatten_export_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading in both flat table layouts, written; the 47-column one is read back.

    Both layouts are shaped from one written view.  The sensors of each turbine are written too: Spark then knows that they
    are few and need not deal out and sort the whole view by turbine to join them.
    """
    t, out = _t(spark, tables_dir), config.new_run_dir(spark, "flat_layouts")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{out}/{name}")

    view = written(_view_all(t), "view")
    sensors = written(dimensions.sensor_map_by_turbine(t.turbine_sensors, t.sensor_types), "sensors")
    for layout, maps in (("varied", None), ("full", sensors)):
        records.flatten_record(_records(view, layout, maps), layout).write.parquet(f"{out}/{layout}")
    return spark.read.parquet(f"{out}/full")


def flatten_export_layouts_varied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading in the 45-column layout of varied copies, itself unvaried."""
    return records.flatten_record(_records(_view_all(_t(spark, tables_dir)), "varied"), "varied")


# --- message feed ------------------------------------------------------------------------------------------


def encode_readings_as_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings serialised as JSON message bodies."""
    from galeforce.plans.messages import encode_readings

    return encode_readings(_t(spark, tables_dir).readings)


def _basic_run(spark: SparkSession, tables_dir: str):
    from galeforce.plans.messages import enrich_messages_basic as run

    from galeforce.sinks.writers import require_written

    t = _t(spark, tables_dir)
    result = run(t.messages, t.turbines, config.new_run_dir(spark, "enrich_messages_basic"))
    require_written(result.outcomes)
    return result


def enrich_messages_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete messages enriched into the 27-column table (read back from the written table)."""
    res = _basic_run(spark, tables_dir)
    return spark.read.parquet(res.table_path)


def quarantine_incomplete_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become flat rows, read back from the dead-letter archive."""
    from galeforce.plans.messages import read_dead_letters

    res = _basic_run(spark, tables_dir)
    return read_dead_letters(spark, res.archive_path)


def _snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    from galeforce.plans.snapshots import refresh_dimension_snapshots as refresh

    # One folder for each folder of inputs, so that a rerun replaces its own snapshots and no others.
    out = f"{config.work_dir(spark)}/snapshots/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    return refresh(spark, tables_dir, out, config.DEFAULT_RUN_TS), out


def refresh_dimension_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six dimension snapshots with manifests; one row per snapshot with its count."""
    written, _ = _snapshots(spark, tables_dir)
    return written


def read_dimension_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the snapshots, then load the three lookups back as (snapshot, key, entry) rows."""
    from galeforce.plans.snapshots import snapshot_entries
    from galeforce.sources.snapshots import read_dimension_snapshots as load

    _, folder = _snapshots(spark, tables_dir)
    lookups_, error = load(spark, folder)
    if error:
        raise RuntimeError(error)
    path = f"{config.new_run_dir(spark, 'snapshot_entries')}/entries"
    snapshot_entries(lookups_).write.parquet(path)  # a later refresh replaces the files that the lookups read
    return spark.read.parquet(path)


def enrich_messages_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages enriched from freshly written snapshots, read back from the JSON archive."""
    from galeforce.plans.messages import enrich_messages_cached as run
    from galeforce.sinks.writers import read_archive
    from galeforce.sources.snapshots import read_dimension_snapshots as load

    t = _t(spark, tables_dir)
    _, folder = _snapshots(spark, tables_dir)
    lk, error = load(spark, folder)
    if error:
        raise RuntimeError(error)
    archive = config.new_run_dir(spark, "enrich_messages_cached") + "/archive"
    doc, _ = run(t.messages, lk, archive)
    return read_archive(spark, archive, doc.schema).drop("year", "month", "day", "turbine")


# --- exports -------------------------------------------------------------------------------------------------


def _export(spark: SparkSession, tables_dir: str, profile: str, n: int):
    from galeforce.plans.exports import export_latest

    t = _t(spark, tables_dir)
    return export_latest(
        profile, t.readings, t.turbines, t.weather, t.maintenance, config.new_run_dir(spark, f"export_{profile}"),
        n=n, bridge=t.turbine_sensors, sensor_types=t.sensor_types,
    )


def export_latest_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading of each registered turbine as nested JSON records (the archive, read back)."""
    from galeforce.sinks.writers import read_archive

    res = _export(spark, tables_dir, "clean", EXPORT_N)
    if not all(o.ok for o in res.outcomes):
        raise RuntimeError(str(res.outcomes))
    return read_archive(spark, res.archive_path, res.extra["archive_schema"])


def export_latest_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading of each registered turbine in the 47-column table (read back)."""
    res = _export(spark, tables_dir, "full", EXPORT_N)
    if not all(o.ok for o in res.outcomes):
        raise RuntimeError(str(res.outcomes))
    return spark.read.parquet(res.table_path)


def export_latest_varied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A perturbed, re-timed copy of each registered turbine's latest 12 readings (45 columns, read back)."""
    from galeforce.plans.exports import VARIED_N

    res = _export(spark, tables_dir, "varied", VARIED_N)
    if not all(o.ok for o in res.outcomes):
        raise RuntimeError(str(res.outcomes))
    return spark.read.parquet(res.table_path)


def export_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run report of a latest-1 full export: records per registered turbine and totals."""
    return _export(spark, tables_dir, "full", EXPORT_N).report


def _basic_nested(t: Tables) -> DataFrame:
    from galeforce.plans.messages import basic_records

    r = t.readings.select(*[c for c in READING_COLUMNS if c not in ("data_quality_score", "sensor_status")])
    rows = basic_records(r.withColumn("is_corrupt", F.lit(False)), t.turbines, config.DEFAULT_RUN_TS)
    return records.nest_for_export(rows, "basic")


def dual_sink_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored reading, enriched, to the flat table and the JSON archive; report each sink."""
    from galeforce.sinks import writers

    nested = _basic_nested(_t(spark, tables_dir))
    out = config.new_run_dir(spark, "dual_sink_write")
    p = F.col("_part")
    parts = writers.parts_from_values(p["partition_year"], p["partition_month"], p["partition_day"], p["partition_turbine"])
    outcomes = writers.dual_sink(
        nested, lambda b: records.flatten_record(b, "basic"), f"{out}/table", f"{out}/archive", parts, archive_drop=["_part"]
    )
    return writers.outcomes_frame(spark, outcomes)


def archive_records_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored reading as a nested JSON document; return the documents read back."""
    from galeforce.sinks import writers

    nested = _basic_nested(_t(spark, tables_dir))
    path = config.new_run_dir(spark, "archive_records_json")
    p = F.col("_part")
    parts = writers.parts_from_values(p["partition_year"], p["partition_month"], p["partition_day"], p["partition_turbine"])
    doc = nested.drop("_part")
    writers.archive_json(nested.withColumns(parts).drop("_part"), path, {k: F.col(k) for k in parts})
    return writers.read_archive(spark, path, doc.schema)


# --- reading written tables back ---------------------------------------------------------------------


def scan_parquet_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back, file-tolerantly, a table written by a full export and a basic message run."""
    from galeforce.sources.files import scan_parquet_tolerant as scan

    full = _export(spark, tables_dir, "full", EXPORT_N)
    basic = _basic_run(spark, tables_dir)
    return scan(spark, full.table_path).unionByName(scan(spark, basic.table_path), allowMissingColumns=True)


def table_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of a freshly exported table and archive, sized and classed as Parquet or JSON."""
    from galeforce.sources.files import table_file_inventory as inventory

    res = _export(spark, tables_dir, "full", EXPORT_N)
    root = res.table_path.rsplit("/", 1)[0]
    return inventory(spark, root)


def inspect_output_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export, then read the table back: files, rows per turbine, schema and first rows, as one summary."""
    from galeforce.plans.inspect import inspect_table

    res = _export(spark, tables_dir, "full", EXPORT_N)
    return inspect_table(spark, res.table_path)


# --- production -----------------------------------------------------------------------------------------


def turbine_daily_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy, known and stopped hours and capacity factor per turbine and day."""
    t = _t(spark, tables_dir)
    return production.daily_production(t.readings, dimensions.turbine_lookup(t.turbines))


def refresh_daily_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily production report, corrected for what the message feed adds, with each day's earlier energy."""
    from galeforce.plans.merge import merge_messages

    t, out = _t(spark, tables_dir), config.new_run_dir(spark, "refresh_production")
    turbine_daily_production(spark, tables_dir).write.parquet(f"{out}/report")
    merge_messages(t.readings, t.messages, f"{out}/readings", f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/report")
    current = production.refresh_production(stored, spark.read.parquet(f"{out}/readings"), dimensions.turbine_lookup(t.turbines), f"{out}/refresh")
    return current.join(stored.select("turbine_id", "day", F.col("energy_kwh").alias("previous_energy_kwh")), ["turbine_id", "day"], "left")


def power_curve_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine's mean power against its model's power curve, which is written as a table of its own."""
    t = _t(spark, tables_dir)
    by_model = production.registered_models(production.power_by_wind(t.readings, t.weather), t.turbines)
    path = config.new_run_dir(spark, "power_curves")
    production.power_curves(by_model).write.parquet(path)
    return production.curve_deviation(by_model, spark.read.parquet(path))


def downtime_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine's periods without production, and the maintenance done in them."""
    t = _t(spark, tables_dir)
    return production.downtime_episodes(t.readings, t.maintenance)


def expected_power_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the last days against the power a model of the earlier ones expects."""
    return production.expected_power(_t(spark, tables_dir).readings, LEARN_BEFORE)


def merge_messages_into_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings and what the message feed adds to them, read back from the merged table."""
    from galeforce.plans.merge import merge_messages

    t, out = _t(spark, tables_dir), config.new_run_dir(spark, "merge_messages")
    merge_messages(t.readings, t.messages, f"{out}/readings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings")


def maintenance_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power against the model's curve in the week before and after each maintenance; daily figures are written first."""
    t = _t(spark, tables_dir)
    path = config.new_run_dir(spark, "maintenance_effect")
    production.registered_models(production.power_by_wind(t.readings, t.weather, daily=True), t.turbines).write.parquet(path)
    daily = spark.read.parquet(path)
    return production.maintenance_effect(daily, production.power_curves(daily), t.maintenance)


def ten_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored readings as one gapless series of ten-minute means per turbine."""
    return slots.slot_series(_t(spark, tables_dir).readings)


def lasting_power_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment from which each turbine's output was lastingly higher or lower than before."""
    return shifts.lasting_power_shifts(_t(spark, tables_dir).readings, config.new_run_dir(spark, "power_shifts"))


# --- data quality -----------------------------------------------------------------------------------------


def similar_power_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each turbine's day the five days, of any turbine, on which power took the most similar course."""
    return similar_days.similar_days(_t(spark, tables_dir).readings, config.new_run_dir(spark, "similar_days"))


def profile_readings_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of every column of the stored readings per day, week and overall, from stored daily summaries."""
    path = config.new_run_dir(spark, "daily_profiles")
    profiles.daily_summaries(_t(spark, tables_dir).readings).write.parquet(path)
    return profiles.profile_periods(spark.read.parquet(path))


def match_unknown_turbine_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine ids in the data that the register lacks, with the registered ids they were probably meant to be."""
    t = _t(spark, tables_dir)
    uses = {"readings": t.readings, "messages": decode(t.messages), "observations": t.weather, "maintenance_records": t.maintenance, "sensors": t.turbine_sensors}
    return unknown_ids.match_unknown_ids(uses, t.turbines)


# --- commit logs and sorted tables -----------------------------------------------------------------------


def read_commit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged actions of every output table, with their commit version."""
    return commit_log.read_actions(spark.read.parquet(f"{tables_dir}/table_commit_log.parquet"))


def current_table_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data files that make up each output table now."""
    return commit_log.current_files(read_commit_log(spark, tables_dir))


def sorted_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The turbine register in order, with positions."""
    return dimensions.sorted_dimension(_t(spark, tables_dir).turbines)


# --- streaming -----------------------------------------------------------------------------------------


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from galeforce.sources.tables import table_path
    from galeforce.streaming.sources import stream_table

    return stream_table(spark, table_path(tables_dir, "telemetry_messages"), "telemetry_messages")


def stream_ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the message feed as a stream (corrupt bodies also quarantined); the decoded rows, read back."""
    from galeforce.streaming import ingest

    out = config.new_run_dir(spark, "stream_ingest")
    q = ingest.start_ingest(_message_stream(spark, tables_dir), f"{out}/decoded", f"{out}/quarantine", f"{out}/_checkpoint")
    q.awaitTermination()
    return ingest.read_decoded(spark, f"{out}/decoded")


def stream_enrich_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the message stream against the static register; the 27-column table, read back."""
    from galeforce.streaming import enrich

    out = config.new_run_dir(spark, "stream_enrich")
    q = enrich.start_enrich(_message_stream(spark, tables_dir), _t(spark, tables_dir).turbines, out, f"{out}/_checkpoint")
    q.awaitTermination()
    return enrich.read_table(spark, out)


def stream_step_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step, cadence and ordering checks over the message stream, read back from the sink."""
    from galeforce.streaming import step_checks

    out = config.new_run_dir(spark, "stream_step_checks")
    step_checks.start_step_checks(_message_stream(spark, tables_dir), out).awaitTermination()
    return step_checks.read_step_checks(spark, out)


def stream_power_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute production figures per turbine from the message stream."""
    from galeforce.streaming import power_windows

    out = config.new_run_dir(spark, "stream_power_windows")
    power_windows.start_power_messages(_message_stream(spark, tables_dir), out).awaitTermination()
    return power_windows.read_power_windows(spark, out)


def stream_reporting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each turbine reported at least every 30 minutes, with their messages and late ones."""
    from galeforce.streaming import periods

    out = config.new_run_dir(spark, "stream_sessions")
    periods.start_sessions(_message_stream(spark, tables_dir), out).awaitTermination()
    return periods.read_periods(spark, out).select("turbine_id", "started_at", "ended_at", "messages", "late_messages")


def stream_silence_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alarm for each time a turbine sent nothing for over 6 hours, open or closed."""
    from galeforce.streaming import periods

    out = config.new_run_dir(spark, "stream_silences")
    periods.start_silence_alarms(_message_stream(spark, tables_dir), out).awaitTermination()
    return periods.silences(periods.read_periods(spark, out))


def stream_messages_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once, with the weather at its turbine at most 3 hours before it; both tables are read as streams."""
    from galeforce.sources.tables import table_path
    from galeforce.streaming import weather
    from galeforce.streaming.sources import stream_table

    out = config.new_run_dir(spark, "stream_weather")
    observations = stream_table(spark, table_path(tables_dir, "weather_observations"), "weather_observations")
    for query in weather.start_messages_and_weather(_message_stream(spark, tables_dir), observations, out):
        query.awaitTermination()
    return weather.read_messages_with_weather(spark, out)
