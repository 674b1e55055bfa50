"""Message-feed plans: encoding, basic enrichment with dead-lettering, cached enrichment.

The same transforms serve batch and stream: :func:`basic_records` and
:func:`cached_records` are plain ``DataFrame -> DataFrame`` functions that the
streaming jobs apply to each micro-batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce import config
from galeforce.functions import metrics as mx
from galeforce.functions import text as tx
from galeforce.functions.numeric import nan_to_null
from galeforce.functions.timefmt import iso_utc_micros
from galeforce.operators import dimensions, lookups, records
from galeforce.schemas import MEASURES
from galeforce.sinks import writers
from galeforce.sources.messages import decode_messages

CONTENT_TYPE = "application/json"
DEAD_LETTER_COLUMNS = ["partitionId", "sequenceNumber", "enqueuedTimeUtc", "body", "reason"]


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as UTF-8 JSON message bodies (``application/json``).

    Keys in order: turbine_id, timestamp (``yyyy-MM-ddTHH:mm:ss.ffffffZ``), the
    six measures.  NULL and NaN measures are written as JSON ``null``.
    """
    body = F.to_json(
        F.struct(
            F.col("turbine_id"),
            iso_utc_micros(F.col("timestamp"), "Z").alias("timestamp"),
            *[nan_to_null(m).alias(m) for m in MEASURES],
        ),
        {"ignoreNullFields": "false"},
    )
    return readings.where(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "turbine_id", body.alias("body"), F.lit(CONTENT_TYPE).alias("contentType")
    )


def is_complete(decoded: DataFrame | None = None) -> Column:
    """A decoded message can become a flat row: not corrupt, with a time and all six measures."""
    ok = ~F.col("is_corrupt") & F.col("timestamp").isNotNull()
    for m in MEASURES:
        ok = ok & F.col(m).isNotNull()
    return ok


def dead_letter_reason() -> Column:
    return (
        F.when(F.col("is_corrupt"), F.lit("corrupt"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(~is_complete(), F.lit("missing_measure"))
        .otherwise(F.lit("append_failed"))
    )


def basic_records(decoded: DataFrame, turbines: DataFrame, run_ts: dt.datetime, version: str = config.ENRICHMENT_VERSION) -> DataFrame:
    """Decoded messages enriched with turbine metadata and three-phase metrics (basic profile fields).

    Missing turbine text becomes '', numbers 0, dates stay NULL; NULL metrics
    become 0 or ''.  Quality is fixed at 1.0 and ``sql_metadata_loaded`` says
    whether the turbine was found.
    """
    return stamp_basic(basic_enrich(decoded, turbines), run_ts, version)


def stamp_basic(rows: DataFrame, run_ts: dt.datetime, version: str = config.ENRICHMENT_VERSION) -> DataFrame:
    """Provenance of the basic profile: run time, its UTC date, quality 1.0 and the version."""
    return records.stamp_provenance(rows, run_ts, version, config.ENRICHMENT_SOURCE, config.PROCESSED_BY, quality=F.lit(1.0))


def basic_enrich(decoded: DataFrame, turbines: DataFrame) -> DataFrame:
    """The part of :func:`basic_records` that does not depend on the run time (stream-safe)."""
    lk = dimensions.turbine_lookup(turbines).select(
        "turbine_id",
        F.col("turbine_name").alias("location_name"),
        F.col("location_lat").alias("latitude"),
        F.col("location_lng").alias("longitude"),
        "manufacturer",
        "model",
        "nominal_power_kw",
        F.col("status").alias("turbine_status"),
        "installation_date",
    )
    j = lookups.join_turbine_metadata(decoded, lk, [c for c in lk.columns if c != "turbine_id"])
    p, v, i, pf = (nan_to_null(c) for c in ["output_power", "voltage", "current", "power_factor"])
    j = j.withColumns(
        {
            "efficiency_percent": F.coalesce(mx.efficiency_percent(p, F.col("nominal_power_kw")), F.lit(0.0)),
            "operational_status": F.coalesce(mx.operational_status(p), F.lit("")),
            "calculated_power_kw": F.coalesce(mx.power_three_phase_kw(v, i, pf), F.lit(0.0)),
            "sql_metadata_loaded": F.col("matched"),
        }
    ).drop("matched")
    j = j.withColumns(
        {
            **{c: F.coalesce(F.col(c), F.lit("")) for c in ["location_name", "manufacturer", "model", "turbine_status"]},
            **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["latitude", "longitude"]},
            "nominal_power_kw": F.coalesce(F.col("nominal_power_kw"), F.lit(0).cast("bigint")),
        }
    )
    return j.withColumn("record_id", tx.record_id_basic(F.col("turbine_id"), F.col("timestamp")))


def basic_flat(rows: DataFrame) -> DataFrame:
    """The 27-column basic table layout of :func:`basic_records` rows."""
    return records.flatten_record(records.nest_for_export(rows, "basic"), "basic")


def dead_letters(rows: DataFrame) -> DataFrame:
    """Dead-letter documents: message position, original body and the reason (archive folders kept)."""
    folders = [c for c in rows.columns if c in writers.ARCHIVE_PARTITIONS or c == "turbine"]
    return rows.select(*DEAD_LETTER_COLUMNS[:-1], dead_letter_reason().alias("reason"), *folders)


def _run_parts(run_ts: dt.datetime) -> dict[str, Column]:
    run = F.lit(run_ts).cast("timestamp")
    return writers.archive_columns(run, F.col("turbine_id"), "turbine")


@dataclass
class BasicResult:
    outcomes: list[writers.SinkOutcome]
    table_path: str
    archive_path: str


def enrich_messages_basic(
    messages: DataFrame,
    turbines: DataFrame,
    out_dir: str,
    run_ts: dt.datetime = config.DEFAULT_RUN_TS,
    version: str = config.ENRICHMENT_VERSION,
    table_format: str = "parquet",
    mode: str = "append",
) -> BasicResult:
    """Append complete messages to the 27-column table; archive the rest as dead letters.

    If the append fails, the whole batch goes to the archive instead.
    """
    decoded = decode_messages(messages, keep=["body"])
    rows = basic_records(decoded, turbines, run_ts, version)
    table_path, archive_path = f"{out_dir}/table", f"{out_dir}/dead_letters"
    outcomes = writers.dead_letter_sink(
        rows, is_complete(), basic_flat, dead_letters, table_path, archive_path, _run_parts(run_ts), table_format, mode
    )
    return BasicResult(outcomes, table_path, archive_path)


def read_dead_letters(spark, archive_path: str) -> DataFrame:
    schema = "partitionId string, sequenceNumber bigint, enqueuedTimeUtc timestamp, body string, reason string"
    from pyspark.sql.types import _parse_datatype_string

    return writers.read_archive(spark, archive_path, _parse_datatype_string(schema)).select(*DEAD_LETTER_COLUMNS)


SENSOR_FIELDS = {"sensor_name": "string", "unit_of_measurement": "string", "description": "string", "sensor_type_id": "bigint", "turbine_sensor_id": "bigint"}


def own_sensors() -> Column:
    """The describing sensor of each measure, from the column ``sensors`` of a turbine.

    ``sensors`` is in the order of the snapshots, so its first sensor for a parameter is the one that counts.
    """

    def own(measure: str) -> Column:
        found = F.filter("sensors", lambda s: s["parameter_name"] == measure)
        described = F.transform(found, lambda s: F.struct(*[s[f].alias(f) for f in SENSOR_FIELDS], F.lit(None).cast("string").alias("source")))
        return F.get(described, F.lit(0))

    return F.struct(*[own(m).alias(m) for m in MEASURES])


def present_sensors(sensor_types: DataFrame) -> Column:
    """(parameter, describing sensor) of the measures a message holds, over the column ``own`` of its turbine.

    Without a sensor of its own the catalogue's entry for the parameter stands in; of these there are
    at most as many as measures, and they become part of the expression.
    """
    rows = dimensions.catalogue_fallback(sensor_types).where(F.col("parameter_name").isin(MEASURES)).collect()
    catalogue = {r.parameter_name: r for r in rows}
    entries = []
    for m in MEASURES:
        described = F.col("own")[m]
        if m in catalogue:
            stand_in = [F.lit(catalogue[m].asDict().get(f)).cast(kind).alias(f) for f, kind in SENSOR_FIELDS.items()]
            described = F.coalesce(described, F.struct(*stand_in, F.lit(lookups.CATALOGUE_SOURCE).alias("source")))
        entries.append(F.struct(F.lit(m).alias("parameter_name"), F.when(F.col(m).isNotNull(), described).alias("s")))
    return F.filter(F.array(*entries), lambda e: e["s"].isNotNull())


def cached_records(
    decoded: DataFrame,
    snapshots: dict[str, DataFrame],
    run_ts: dt.datetime,
    version: str = config.ENRICHMENT_VERSION,
) -> DataFrame:
    """Decoded messages with turbine metadata, sensor map, single-phase metrics and quality score.

    ``snapshots`` holds the three dimension lookups as loaded from their files.
    """
    lk = snapshots["turbines_lookup"].select(
        "turbine_id",
        F.col("turbine_name").alias("location_name"),
        F.col("location_lat").alias("latitude"),
        F.col("location_lng").alias("longitude"),
        "manufacturer",
        "model",
        "nominal_power_kw",
        F.col("status").alias("turbine_status"),
        "installation_date",
    )
    j = lookups.join_turbine_metadata(decoded, lk, [c for c in lk.columns if c != "turbine_id"]).drop("matched")
    # A turbine's sensors are sorted out before the join: once for each turbine, not for each of its messages.
    own = snapshots["turbine_sensors_lookup"].select(F.col("turbine_id").alias("_tid"), own_sensors().alias("own"))
    j = j.join(own, F.col("turbine_id") == F.col("_tid"), "left").drop("_tid")
    j = j.withColumn("_present", present_sensors(snapshots["sensors_lookup"])).drop("own")
    j = j.withColumn("sensor_metadata", F.when(F.size("_present") > 0, F.map_from_entries("_present"))).drop("_present")
    p, v, i, pf = (F.col(c) for c in ["output_power", "voltage", "current", "power_factor"])
    req = [F.col("turbine_id"), F.col("timestamp"), F.col("output_power")]
    j = j.withColumns(
        {
            "efficiency_percent": mx.efficiency_percent(p, F.col("nominal_power_kw")),
            "operational_status": mx.operational_status(p),
            "calculated_power_kw": mx.power_single_phase_kw(v, i, pf),
        }
    )
    j = records.stamp_provenance(j, run_ts, version, config.ENRICHMENT_SOURCE, config.PROCESSED_BY, quality=mx.quality_score(*req))
    return j.withColumn("record_id", tx.record_id_full(F.col("turbine_id"), F.col("timestamp")))


def enrich_messages_cached(
    messages: DataFrame,
    snapshots: dict[str, DataFrame],
    archive_path: str,
    run_ts: dt.datetime = config.DEFAULT_RUN_TS,
) -> tuple[DataFrame, int]:
    """Enrich decodable messages from dimension snapshots and archive them by day and turbine.

    Returns the nested records (as written) and the number archived.
    """
    rows = cached_records(decode_messages(messages).where(~F.col("is_corrupt")), snapshots, run_ts)
    nested = records.nest_for_export(rows, "cached")
    parts = writers.parts_from_values(
        F.col("_part.partition_year"), F.col("_part.partition_month"), F.col("_part.partition_day"), F.col("turbine_id")
    )
    doc = nested.withColumns(parts).withColumn(
        "_delta_metadata",
        F.struct(
            "_part.partition_year", "_part.partition_month", "_part.partition_day", "_part.partition_turbine",
            F.lit(records.FILE_FORMAT).alias("file_format"), F.lit(records.SCHEMA_VERSION).alias("schema_version"),
        ),
    ).drop("_part")
    n = writers.archive_json(doc, archive_path, {k: F.col(k) for k in parts})
    return doc.drop(*parts), n
