"""Streaming reads of a table with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from galeforce.schemas import TABLES


# Input bytes admitted per micro-batch when no file limit is given.  A backlog (or an
# ``availableNow`` run) is split into batches of about this size; no job's result depends on it.
DEFAULT_MAX_BYTES_PER_TRIGGER = 1 << 30


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """A file stream of table ``name`` at ``path``, with the table's declared schema.

    ``path`` may be a folder of data files, or a single file, in which case its
    parent folder is watched for files of that name only.  Micro-batches are
    limited by file count when ``max_files_per_trigger`` is given, else by
    ``max_bytes_per_trigger`` (Spark takes one limit, not both).
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    files = spark.read.schema(TABLES[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(os.path.basename(path.rstrip("/")))
    if single_file:
        parent, base = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)
