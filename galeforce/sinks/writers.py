"""Batch writers for enriched records.

* :func:`append_table` appends a flat layout to a table (Parquet by default;
  any installed format, such as Delta, by name).
* :func:`archive_json` writes nested records as JSON Lines under
  ``year=/month=/day=/<key>=`` folders, keeping NULL fields and microseconds.
* :func:`dual_sink` always attempts both and reports each outcome with the
  number of rows actually written (counted by an ``Observation`` on the write).
* :func:`dead_letter_sink` sends valid rows to the table and the rest (or the
  whole batch, if the append fails) to the archive.

Writes are rebalanced on their partition columns: AQE merges small outputs and
splits a folder that holds a large share of the rows (a hot turbine) over
several tasks instead of one.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from galeforce.functions.timefmt import utc_wall_clock

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ARCHIVE_PARTITIONS = ["year", "month", "day"]
# An overwrite replaces all that its folder holds, whatever the session's setting, so a rerun never adds to old days.
WHOLE_FOLDER = ("partitionOverwriteMode", "static")
# An archive has at least one file for each turbine, most of them small, so what one file costs is what counts.  On local
# folders Hadoop would write a checksum file beside each, although gzip keeps a checksum of its own; elsewhere nothing changes.
ARCHIVE_FILES = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass
class SinkOutcome:
    sink: str
    path: str
    ok: bool
    rows: int
    error: str | None = None


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def append_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> int:
    """Append ``df`` to the table at ``path``; return the number of rows written."""
    observed, obs = _observed(df)
    observed.write.format(fmt).mode(mode).option(*WHOLE_FOLDER).save(path)
    return int(obs.get.get("rows", 0))


def archive_columns(time_col: Column, key_col: Column, key_name: str) -> dict[str, Column]:
    """Partition values of the archive: UTC year, zero-padded month and day, and the key."""
    wall = utc_wall_clock(time_col)
    return {
        "year": F.date_format(wall, "yyyy"),
        "month": F.date_format(wall, "MM"),
        "day": F.date_format(wall, "dd"),
        key_name: F.coalesce(key_col, F.lit("unknown")),
    }


def parts_from_values(year: Column, month: Column, day: Column, key_col: Column, key_name: str = "turbine") -> dict[str, Column]:
    """Archive partition values from stored year, month and day numbers."""
    return {
        "year": year.cast("string"),
        "month": F.lpad(month.cast("string"), 2, "0"),
        "day": F.lpad(day.cast("string"), 2, "0"),
        key_name: F.coalesce(key_col, F.lit("unknown")),
    }


def archive_json(df: DataFrame, path: str, parts: dict[str, Column], mode: str = "append") -> int:
    """Write ``df`` as JSON documents partitioned by ``parts`` (year, month, day, key).

    NULL fields are written as ``null`` rather than dropped, and times keep
    their microseconds.  Files are gzipped: documents repeat all field names.  Returns the number of documents written.
    """
    out = df.withColumns(parts).hint("rebalance", *parts.keys())
    observed, obs = _observed(out)
    (
        observed.write.mode(mode)
        .option(*WHOLE_FOLDER)
        .partitionBy(*parts.keys())
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .options(**ARCHIVE_FILES)
        .json(path)
    )
    return int(obs.get.get("rows", 0))


def read_archive(spark: SparkSession, path: str, schema, key_name: str = "turbine") -> DataFrame:
    """Read an archive back with a declared schema; partition values stay text (``05`` is not 5).

    Its folders are listed in a few tasks for each core: a task for each folder, Spark's usual way, takes longer to start than to run.
    """
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField(c, T.StringType()) for c in [*ARCHIVE_PARTITIONS, key_name]])
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(full).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def dual_sink(
    nested: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    table_path: str,
    archive_path: str,
    parts: dict[str, Column],
    table_format: str = "parquet",
    mode: str = "append",
    archive_drop: list[str] | None = None,
) -> list[SinkOutcome]:
    """Write the flat layout to the table and the nested records to the archive.

    Both writes are always attempted; a failure of one is reported, not raised,
    and does not stop the other.  Each write runs its own plan over just the columns it needs.
    """
    outcomes: list[SinkOutcome] = []
    try:
        n = append_table(flatten(nested), table_path, table_format, mode)
        outcomes.append(SinkOutcome("table", table_path, True, n))
    except Exception as e:  # reported per sink, by design
        outcomes.append(SinkOutcome("table", table_path, False, 0, f"{type(e).__name__}: {e}"))
    try:
        doc = nested.withColumns(parts).drop(*(archive_drop or []))
        n = archive_json(doc, archive_path, {k: F.col(k) for k in parts}, mode)
        outcomes.append(SinkOutcome("archive", archive_path, True, n))
    except Exception as e:  # reported per sink, by design
        outcomes.append(SinkOutcome("archive", archive_path, False, 0, f"{type(e).__name__}: {e}"))
    return outcomes


def dead_letter_sink(
    rows: DataFrame,
    is_valid: Column,
    to_table: Callable[[DataFrame], DataFrame],
    to_archive: Callable[[DataFrame], DataFrame],
    table_path: str,
    archive_path: str,
    parts: dict[str, Column],
    table_format: str = "parquet",
    mode: str = "append",
) -> list[SinkOutcome]:
    """Valid rows go to the table, the others to the JSON archive.

    If the table append fails, the whole batch is archived instead, so no row
    is lost.
    """
    outcomes: list[SinkOutcome] = []
    try:
        n = append_table(to_table(rows.where(is_valid)), table_path, table_format, mode)
        outcomes.append(SinkOutcome("table", table_path, True, n))
        diverted = rows.where(~F.coalesce(is_valid, F.lit(False)))
    except Exception as e:  # the batch falls back to the archive
        outcomes.append(SinkOutcome("table", table_path, False, 0, f"{type(e).__name__}: {e}"))
        diverted = rows
    doc = to_archive(diverted.withColumns(parts))
    n = archive_json(doc, archive_path, {k: F.col(k) for k in parts}, mode)
    outcomes.append(SinkOutcome("archive", archive_path, True, n))
    return outcomes


def require_written(outcomes: list[SinkOutcome]) -> None:
    """Raise if any sink failed, for callers that must not go on without it."""
    failed = [o for o in outcomes if not o.ok]
    if failed:
        raise RuntimeError("; ".join(f"{o.sink} {o.path}: {o.error}" for o in failed))


def outcomes_frame(spark: SparkSession, outcomes: list[SinkOutcome]) -> DataFrame:
    """Sink outcomes as a small DataFrame (one row per sink)."""
    schema = "sink string, path string, ok boolean, rows bigint, error string"
    return spark.createDataFrame([(o.sink, o.path, o.ok, o.rows, o.error) for o in outcomes], schema)


def write_snapshot(
    df: DataFrame,
    folder: str,
    description: str,
    source: str,
    run_ts,
    cache_type: str,
) -> int:
    """Overwrite a snapshot: ``data`` as JSON Lines and a one-document ``manifest``.

    The manifest holds the run time, description, source, cache type and the
    row count of the data write (observed, not assumed).
    """
    spark = df.sparkSession
    observed, obs = _observed(df)
    observed.write.mode("overwrite").option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(
        f"{folder}/data"
    )
    count = int(obs.get.get("rows", 0))
    manifest = {
        "timestamp": run_ts.isoformat(),
        "description": description,
        "source": source,
        "count": count,
        "cache_type": cache_type,
    }
    spark.createDataFrame([(json.dumps(manifest, ensure_ascii=False),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{folder}/manifest"
    )
    return count
