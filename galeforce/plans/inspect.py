"""Reading an output table back and summarising it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.operators import reports
from galeforce.sources import files


def inspect_table(spark: SparkSession, path: str, preview: int = 5) -> DataFrame:
    """One summary frame of (section, name, value) rows for the table at ``path``.

    Sections: ``file`` (each data file and its size in KB), ``class`` (files per
    class), ``commit`` (log actions per version, when the table has a JSON
    commit log), ``turbine`` (rows per turbine id), ``column`` (schema and row
    count) and ``preview`` (first rows in key order, as JSON).
    """
    inv = files.table_file_inventory(spark, path)
    data = files.scan_parquet_tolerant(spark, path)
    parts = [
        inv.select(F.lit("file").alias("section"), F.col("path").alias("name"), F.col("size_kb").cast("string").alias("value")),
        inv.groupBy("file_class").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("class").alias("section"), F.col("file_class").alias("name"), F.col("n").cast("string").alias("value")
        ),
        reports.count_by_turbine(data).select(
            F.lit("turbine").alias("section"), F.col("turbine_id").alias("name"), F.col("reading_count").cast("string").alias("value")
        ),
        reports.table_profile(data).select(
            F.lit("column").alias("section"),
            F.col("column_name").alias("name"),
            F.concat_ws(" ", "data_type", F.concat(F.lit("rows="), F.col("row_count").cast("string"))).alias("value"),
        ),
    ]
    if "turbine_id" in data.columns and "timestamp" in data.columns:
        top = data.orderBy(F.col("turbine_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first()).limit(preview)
        parts.append(top.select(F.lit("preview").alias("section"), F.col("turbine_id").alias("name"), F.to_json(F.struct(*data.columns)).alias("value")))
    try:
        log = files.read_commit_log(spark, path)
        log.schema
        parts.append(
            log.groupBy("version").agg(F.count(F.lit(1)).alias("n")).select(
                F.lit("commit").alias("section"), F.col("version").cast("string").alias("name"), F.col("n").cast("string").alias("value")
            )
        )
    except Exception:  # a plain Parquet table has no commit log
        pass
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
