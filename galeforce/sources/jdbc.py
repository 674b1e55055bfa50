"""Relational sources: dimension tables and the enriched view over JDBC.

Column lists and key filters are pushed into the SQL the source sends.  Large
tables can be read in parallel slices of a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Named columns of a relational table (credentials come from ``properties``, never from code).

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load().select(*columns)
