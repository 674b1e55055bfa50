"""Folders for intermediate tables that a finished step no longer needs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from galeforce.config import new_run_dir


def write_and_tidy(spark: SparkSession, job: str, step: Callable[[str], DataFrame]) -> DataFrame:
    """The result of ``step``, which gets a new folder to work in, once written; its other tables are removed."""
    work, kept = new_run_dir(spark, job), os.path.join(new_run_dir(spark, job), "result")
    result = step(work)
    result.write.parquet(kept)
    path = spark._jvm.org.apache.hadoop.fs.Path(work)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return spark.read.schema(result.schema).parquet(kept)
