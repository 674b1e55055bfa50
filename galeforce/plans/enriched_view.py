"""The 42-column enriched view: readings with turbine, weather, maintenance and metrics.

Built entirely from base tables: a left lookup of the turbine register, two
as-of joins, and per-row metric expressions.  Callers that only need some
readings (for example the latest N per turbine) should pass just those
readings; the joins then touch only the dimension rows they need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce import config
from galeforce.functions import metrics as mx
from galeforce.functions.numeric import nan_to_null
from galeforce.functions.timefmt import utc_wall_clock
from galeforce.operators.asof import asof_maintenance, asof_weather
from galeforce.operators.dimensions import turbine_lookup
from galeforce.schemas import ENRICHED_VIEW


def build_enriched_view(
    readings: DataFrame,
    turbines: DataFrame,
    weather: DataFrame,
    maintenance: DataFrame,
    version: str = config.ENRICHMENT_VERSION,
    source: str = config.ENRICHMENT_SOURCE,
    processed_by: str = config.PROCESSED_BY,
    keep: list[str] | None = None,
    turbine_id: str | None = None,
) -> DataFrame:
    """One row per reading with the 42 view columns (plus any ``keep`` reading columns).

    With ``turbine_id``, every input is filtered by that key at its own scan, so
    a one-turbine view reads only that turbine's readings, weather and records.

    Metrics: three-phase calculated power, efficiency against nominal power,
    operational status and ``load_factor = output_power / max_power_limit``.
    Partition values are the reading's UTC date.  ``sql_metadata_loaded`` is
    added when ``keep`` asks for it.
    """
    keep = keep or []
    if turbine_id is not None:
        key = F.col("turbine_id") == F.lit(turbine_id)
        readings, turbines, weather, maintenance = (df.where(key) for df in (readings, turbines, weather, maintenance))
    lookup = turbine_lookup(turbines).select(
        F.col("turbine_id").alias("_tid"),
        F.col("turbine_name").alias("location_name"),
        F.col("location_lat").alias("latitude"),
        F.col("location_lng").alias("longitude"),
        "manufacturer",
        "model",
        "nominal_power_kw",
        F.col("status").alias("turbine_status"),
        "installation_date",
        F.lit(True).alias("sql_metadata_loaded"),
    )
    r = asof_weather(readings, weather).drop("weather_observed_at")
    r = asof_maintenance(r, maintenance, times=readings).drop("maintenance_id")
    r = r.join(lookup, F.col("turbine_id") == F.col("_tid"), "left").drop("_tid")
    r = r.withColumn("sql_metadata_loaded", F.coalesce("sql_metadata_loaded", F.lit(False)))
    p, v, i, pf = (nan_to_null(c) for c in ["output_power", "voltage", "current", "power_factor"])
    day = utc_wall_clock(F.col("timestamp"))
    r = r.withColumns(
        {
            "current_amperage": F.col("current"),
            "efficiency_percent": mx.efficiency_percent(p, F.col("nominal_power_kw")),
            "operational_status": mx.operational_status(p),
            "calculated_power_kw": mx.power_three_phase_kw(v, i, pf),
            "load_factor": F.try_divide(p, nan_to_null("max_power_limit")),
            "partition_year": F.year(day),
            "partition_month": F.month(day),
            "partition_day": F.dayofmonth(day),
            "enrichment_version": F.lit(version),
            "enrichment_source": F.lit(source),
            "processed_by": F.lit(processed_by),
        }
    )
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ENRICHED_VIEW.fields]
    return r.select(*cols, *keep)


def scan_enriched_view(view: DataFrame, turbine_id: str | None = None) -> DataFrame:
    """The view, optionally for one turbine; the key filter reaches the source scan."""
    return view if turbine_id is None else view.where(F.col("turbine_id") == F.lit(turbine_id))


def read_enriched_view(spark, path: str, turbine_id: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored 42-column view (Parquet by default), filtering by key at the scan."""
    return scan_enriched_view(spark.read.format(fmt).schema(ENRICHED_VIEW).load(path), turbine_id)


def read_enriched_view_jdbc(spark, url: str, table: str, properties: dict, turbine_id: str | None = None) -> DataFrame:
    """Read the view from a relational database; the key filter is pushed into the SQL."""
    df = spark.read.jdbc(url, table, properties=properties).select(*[f.name for f in ENRICHED_VIEW.fields])
    return scan_enriched_view(df, turbine_id)
