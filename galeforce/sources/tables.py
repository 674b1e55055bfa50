"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from galeforce.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, stable types)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Accessors for the input tables of one folder; each table is opened (and listed) once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.dir, name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    @property
    def readings(self) -> DataFrame:
        return self.table("telemetry_readings")

    @property
    def messages(self) -> DataFrame:
        return self.table("telemetry_messages")

    @property
    def weather(self) -> DataFrame:
        return self.table("weather_observations")

    @property
    def maintenance(self) -> DataFrame:
        return self.table("maintenance_log")
