"""Shaping enriched rows into export records: defaults, provenance, nesting and flat layouts.

One column spec drives everything: :data:`VIEW_DEFAULTS` says how each view
column is defaulted, :data:`GROUPS` which sub-object of a nested record it goes
to, and :data:`LAYOUTS` which flat columns each table layout holds, in order.
The export profiles differ only in which groups they nest and which layout
they flatten to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeforce.functions import text as tx
from galeforce.functions.numeric import nan_to_null
from galeforce.functions.timefmt import utc_wall_clock
from galeforce.schemas import ENRICHED_VIEW, MAINTENANCE_FIELDS, MEASURES, WEATHER_FIELDS

STATUS_UNKNOWN = "unknown"
UNKNOWN_TURBINE = "unknown"
DEFAULT_QUALITY = 1.0
FILE_FORMAT = "json"
SCHEMA_VERSION = "1.0"
RECORD_VERSION_FULL = "8.0"
RECORD_VERSION_VARIED = "varied_v1"


def _default_for(field: T.StructField, run_ts: dt.datetime) -> Column | None:
    name, dtype = field.name, field.dataType
    if name == "turbine_status":
        return F.lit(STATUS_UNKNOWN)
    if name == "data_quality_score":
        return F.lit(DEFAULT_QUALITY)
    if name == "timestamp":
        return F.lit(run_ts).cast("timestamp")
    if isinstance(dtype, T.DoubleType):
        return F.lit(0.0)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    return None  # dates stay NULL: a missing date is not a date


def fill_view_defaults(view: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Replace NULL (and NaN) view values by per-column defaults; rename ``current_amperage``.

    Doubles become 0.0, integers 0, text ''; turbine status becomes ``unknown``,
    quality 1.0 and a missing reading time the run time.  Dates stay NULL.
    Columns outside the view pass through unchanged.
    """
    out = []
    view_cols = {f.name: f for f in ENRICHED_VIEW.fields}
    for c in view.columns:
        f = view_cols.get(c)
        if f is None:
            out.append(F.col(c))
            continue
        v = nan_to_null(c) if isinstance(f.dataType, T.DoubleType) else F.col(c)
        d = _default_for(f, run_ts)
        expr = F.coalesce(v, d) if d is not None else v
        out.append(expr.alias("current" if c == "current_amperage" else c))
    return view.select(*out)


def stamp_provenance(
    df: DataFrame,
    run_ts: dt.datetime,
    version: str,
    source: str,
    processed_by: str,
    quality: Column | None = None,
) -> DataFrame:
    """Add processing time, quality, labels and partition values (the run's UTC date)."""
    run = F.lit(run_ts).cast("timestamp")
    day = utc_wall_clock(run)
    q = quality if quality is not None else F.coalesce(nan_to_null("data_quality_score"), F.lit(DEFAULT_QUALITY))
    return df.withColumns(
        {
            "processing_timestamp": run,
            "data_quality_score": q,
            "enrichment_version": F.lit(version),
            "source": F.lit(source),
            "processed_by": F.lit(processed_by),
            "partition_year": F.year(day),
            "partition_month": F.month(day),
            "partition_day": F.dayofmonth(day),
            "partition_turbine": F.coalesce(F.col("turbine_id"), F.lit(UNKNOWN_TURBINE)),
        }
    )


def any_present(cols: list[str]) -> Column:
    """True when at least one of ``cols`` is non-NULL (NaN counts as present data)."""
    flags = [F.col(c).isNotNull() for c in cols]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def presence_flags(df: DataFrame) -> DataFrame:
    """Add ``has_environmental_data`` and ``has_maintenance_data`` from the (undefaulted) groups."""
    return df.withColumns(
        {
            "has_environmental_data": any_present(WEATHER_FIELDS),
            "has_maintenance_data": any_present(MAINTENANCE_FIELDS),
        }
    )


def maintenance_text(df: DataFrame, profile: str) -> DataFrame:
    """Notes and technician name as stored by ``profile`` (full, clean or varied)."""
    notes, tech, tid = F.col("maintenance_notes"), F.col("technician_name"), F.col("turbine_id")
    rules = {
        "full": (tx.notes_full(notes), tx.technician_full(tech, tid)),
        "clean": (tx.notes_clean(notes), tx.technician_clean(tech, tid)),
        "varied": (tx.notes_varied(notes), tx.technician_varied(tech, tid)),
    }
    n, t = rules[profile]
    return df.withColumns({"maintenance_notes": n, "technician_name": t})


TURBINE_GROUP = [
    ("turbine_name", "location_name"),
    ("location_lat", "latitude"),
    ("location_lng", "longitude"),
    ("manufacturer", "manufacturer"),
    ("model", "model"),
    ("nominal_power_kw", "nominal_power_kw"),
    ("installation_date", "installation_date"),
    ("status", "turbine_status"),
]
METRICS_GROUP = ["efficiency_percent", "operational_status", "calculated_power_kw"]
INFO_GROUP = ["processing_timestamp", "data_quality_score", "enrichment_version", "source", "processed_by"]
DELTA_GROUP = ["partition_year", "partition_month", "partition_day", "partition_turbine"]

# Sub-objects each export profile nests, in record order.
PROFILE_GROUPS = {
    "cached": ["turbine_metadata", "sensor_metadata", "calculated_metrics", "enrichment_info"],
    "basic": ["turbine_metadata", "calculated_metrics", "enrichment_info"],
    "clean": ["turbine_metadata", "sensor_metadata", "calculated_metrics", "enrichment_info", "environmental_data", "maintenance_data", "_delta_metadata"],
    "full": ["turbine_metadata", "sensor_metadata", "calculated_metrics", "enrichment_info", "environmental_data", "maintenance_data"],
    "varied": ["turbine_metadata", "calculated_metrics", "enrichment_info", "environmental_data", "maintenance_data"],
}


def _group(name: str, profile: str) -> Column:
    if name == "turbine_metadata":
        return F.struct(*[F.col(src).alias(dst) for dst, src in TURBINE_GROUP])
    if name == "sensor_metadata":
        return F.col("sensor_metadata")
    if name == "calculated_metrics":
        return F.struct(*METRICS_GROUP)
    if name == "enrichment_info":
        if profile == "basic":
            return F.struct(*[c for c in INFO_GROUP if c != "data_quality_score"], "sql_metadata_loaded")
        return F.struct(*INFO_GROUP)
    if name == "environmental_data":
        return F.struct(*WEATHER_FIELDS)
    if name == "maintenance_data":
        return F.struct(*MAINTENANCE_FIELDS)
    if name == "_delta_metadata":
        return F.struct(*DELTA_GROUP, F.lit(FILE_FORMAT).alias("file_format"), F.lit(SCHEMA_VERSION).alias("schema_version"))
    raise KeyError(name)


READING_FIELDS = ["turbine_id", "timestamp", *MEASURES]


def nest_record(df: DataFrame, profile: str, extra: list[str] | None = None) -> DataFrame:
    """Group a flat enriched row into the nested sub-objects of ``profile``.

    Top level: ``record_id``, the reading fields, then each group as a struct
    (``sensor_metadata`` is a map).  ``extra`` columns are carried at the end.
    """
    extra = extra or []
    groups = [_group(g, profile).alias(g) for g in PROFILE_GROUPS[profile]]
    return df.select("record_id", *READING_FIELDS, *groups, *extra)


# Flat table layouts: (output column, expression over a nested record), in table order.
def _common_head() -> list[Column]:
    info = F.col("enrichment_info")
    return [
        F.col("record_id"),
        F.col("turbine_id"),
        F.col("timestamp"),
        info["processing_timestamp"].alias("processing_timestamp"),
        *[F.col(m) for m in MEASURES],
    ]


def _partitions() -> list[Column]:
    return [F.col(f"_part.{c}").alias(c) for c in ["partition_year", "partition_month", "partition_day"]]


def _turbine_cols(flat_status: str = "turbine_status") -> list[Column]:
    t = F.col("turbine_metadata")
    return [t[dst].alias(flat_status if dst == "status" else dst) for dst, _ in TURBINE_GROUP]


def flatten_record(nested: DataFrame, layout: str) -> DataFrame:
    """Flatten a nested record into the ``basic`` (27), ``full`` (47) or ``varied`` (45) layout.

    Partition values are read from the ``_part`` struct that :func:`nest_for_export` keeps.
    """
    info, m = F.col("enrichment_info"), F.col("calculated_metrics")
    metrics = [m[c].alias(c) for c in METRICS_GROUP]
    weather = [F.col("environmental_data")[c].alias(c) for c in WEATHER_FIELDS]
    maint = [F.col("maintenance_data")[c].alias(c) for c in MAINTENANCE_FIELDS]
    head = _common_head() + _partitions()
    if layout == "basic":
        cols = head + _turbine_cols() + metrics + [
            F.lit(DEFAULT_QUALITY).alias("data_quality_score"),
            info["enrichment_version"].alias("enrichment_version"),
            info["sql_metadata_loaded"].alias("sql_metadata_loaded"),
        ]
    elif layout == "full":
        cols = head + [F.col("_part.partition_turbine").alias("partition_turbine")] + _turbine_cols() + metrics + weather + maint + [
            info["data_quality_score"].alias("data_quality_score"),
            info["enrichment_version"].alias("enrichment_version"),
            info["source"].alias("source"),
            info["processed_by"].alias("processed_by"),
            F.col("_part.sensor_count").cast("int").alias("sensor_count"),
            F.col("_part.has_environmental_data").alias("has_environmental_data"),
            F.col("_part.has_maintenance_data").alias("has_maintenance_data"),
            F.lit(RECORD_VERSION_FULL).alias("record_version"),
        ]
    elif layout == "varied":
        cols = head + [F.col("_part.partition_turbine").alias("partition_turbine")] + _turbine_cols() + weather + maint + metrics + [
            info["data_quality_score"].alias("data_quality_score"),
            info["enrichment_version"].alias("enrichment_version"),
            info["source"].alias("source"),
            info["processed_by"].alias("processed_by"),
            F.lit(RECORD_VERSION_VARIED).alias("record_version"),
            F.lit(True).alias("has_time_variation"),
        ]
    else:
        raise KeyError(layout)
    return nested.select(*cols)


def nest_for_export(df: DataFrame, profile: str) -> DataFrame:
    """:func:`nest_record` plus a ``_part`` struct of partition values, presence flags and the number of sensors.

    ``_part`` is what the archive partitions by and what flattening reads; it is
    dropped before a nested record is written.  With the number at hand, a flat table needs no sensor maps in its joins.
    """
    part_cols = [c for c in [*DELTA_GROUP, "has_environmental_data", "has_maintenance_data", "sensor_count"] if c in df.columns]
    return nest_record(df.withColumn("_part", F.struct(*part_cols)), profile, extra=["_part"])
