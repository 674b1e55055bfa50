"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "sensor_types",
    "turbines",
    "turbine_sensors",
    "telemetry_readings",
    "telemetry_messages",
    "weather_observations",
    "maintenance_log",
    "table_commit_log",
]
SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "galeforce", "sql")


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, int):
        return ("f", float(v))
    return ("o", v)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str, limit_report: int = 5):
    cols, expected = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != cols and set(cols) < set(spark_df.columns):
        # The statement pins down only these columns (the rest may legitimately vary).
        spark_df = spark_df.select(*cols)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        only_spark = list((a - b).elements())[:limit_report]
        only_sql = list((b - a).elements())[:limit_report]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in SQL\n"
            f"spark: {only_spark}\nsql:   {only_sql}"
        )
