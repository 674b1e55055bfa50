"""Run parameters shared by the jobs and the shared work folder they write to."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Labels stamped on every enriched record (``enrichment_info``).
ENRICHMENT_VERSION = "8.0"
ENRICHMENT_SOURCE = "spark_enrichment"
PROCESSED_BY = "galeforce"
# Fixed processing time and seed used when a caller does not give its own, so reruns agree.
DEFAULT_RUN_TS = dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_SEED = 42

WORK_DIR_CONF = "spark.galeforce.workDir"


def work_dir(spark: SparkSession) -> str:
    """A folder every executor can reach, for job outputs and lineage cuts.

    Uses ``spark.galeforce.workDir`` when set, else the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session without either gets a
    fresh private temporary folder (which is then also set as its checkpoint dir).
    """
    conf = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if conf:
        return conf
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write output")
    folder = tempfile.mkdtemp(prefix="galeforce-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job`` under :func:`work_dir`."""
    return os.path.join(work_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
