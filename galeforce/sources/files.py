"""File-level scans of table folders: existence checks, tolerant Parquet reads, inventories, commit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from galeforce.schemas import TABLES
from galeforce.sources.tables import table_path


def find_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame | None]:
    """Each named table as a DataFrame, or ``None`` when it cannot be found."""
    out: dict[str, DataFrame | None] = {}
    for n in names:
        try:
            reader = spark.read.schema(TABLES[n]) if n in TABLES else spark.read
            df = reader.parquet(table_path(tables_dir, n))
            df.schema  # resolves the path now, so a missing table is reported here
            out[n] = df
        except AnalysisException:
            out[n] = None
    return out


def scan_parquet_tolerant(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet data file under ``path`` (recursively), merged by column name.

    Unreadable files are skipped, files with other columns are merged with
    NULLs; folders and files whose names start with ``_`` or ``.`` (logs,
    checkpoints, markers) are not data and are left out.
    """
    return (
        spark.read.option("mergeSchema", "true")
        .option("ignoreCorruptFiles", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def table_file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` with size in KB and class (parquet, json, other), plus class counts.

    Uses the binary-file source for metadata only; file contents are not read
    (only ``path`` and ``length`` are selected, so the scan prunes ``content``).
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    )
    kind = (
        F.when(F.lower("path").endswith(".parquet"), F.lit("parquet"))
        .when(F.lower("path").rlike(r"\.json(\.gz)?$"), F.lit("json"))
        .otherwise(F.lit("other"))
    )
    listed = files.select(
        "path",
        F.round(F.col("length") / F.lit(1024.0), 2).alias("size_kb"),
        kind.alias("file_class"),
        F.col("length").alias("size_bytes"),
    )
    counts = listed.groupBy("file_class").agg(F.count(F.lit(1)).alias("class_files"))
    return listed.join(counts, "file_class").select("path", "size_kb", "size_bytes", "file_class", "class_files")


def read_commit_log(spark: SparkSession, table_path_: str) -> DataFrame:
    """One row per action of a table's JSON commit log, with the commit version.

    The version is the number in the commit file name (``00000000000000000003.json`` is 3).
    Each line of a commit file is one action object; its kind is the action's single top-level key.
    """
    log = spark.read.text(f"{table_path_.rstrip('/')}/_delta_log/*.json").select(
        F.col("value").alias("action_json"), F.col("_metadata.file_name").alias("file_name")
    )
    version = F.regexp_extract("file_name", r"^(\d+)\.json$", 1).cast("bigint")
    keys = F.json_object_keys("action_json")
    return log.where(F.length(F.trim("action_json")) > 0).select(
        version.alias("version"),
        F.element_at(keys, 1).alias("action"),
        "action_json",
        "file_name",
    )
