"""Commit logs of output tables, one row per logged action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILE = "struct<path: string, size: bigint, stats: string>"
_ACTION = f"add {_FILE}, remove {_FILE}"


def read_actions(log: DataFrame) -> DataFrame:
    """Each log line with its commit ``version``, its ``kind`` of action, and the file it adds or removes."""
    parsed = log.withColumn("_a", F.from_json("action", _ACTION))
    file = F.coalesce("_a.add", "_a.remove")
    return parsed.select(
        "table_name",
        F.regexp_extract("commit_file", r"(\d+)\.json$", 1).try_cast("bigint").alias("version"),
        "line_number",
        F.json_object_keys("action")[0].alias("kind"),
        file["path"].alias("path"),
        file["size"].alias("size_bytes"),
        F.get_json_object(file["stats"], "$.numRecords").try_cast("bigint").alias("record_count"),
        "action",
    )


def current_files(actions: DataFrame) -> DataFrame:
    """Files of each table whose latest action added them."""
    last = F.max(F.struct("version", "kind", "size_bytes", "record_count")).alias("last")
    latest = actions.where("kind in ('add', 'remove')").groupBy("table_name", "path").agg(last)
    return latest.where("last.kind = 'add'").select("table_name", "path", F.col("last.version").alias("added_version"), "last.size_bytes", "last.record_count")
