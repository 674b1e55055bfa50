"""File-level reads, source unions, and hand-made rows for previous-reading and latest-reading jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from galeforce import jobs
from galeforce.operators import checks, positions, series
from galeforce.plans.enriched_view import build_enriched_view, scan_enriched_view
from galeforce.schemas import READINGS
from galeforce.sources.commit_log import current_files, read_actions
from galeforce.sources.files import scan_parquet_tolerant, table_file_inventory
from galeforce.sources.tables import Tables

AT = dt.datetime(2024, 3, 5, 12)


def _readings(spark, rows):
    names = [f.name for f in READINGS.fields]
    return spark.createDataFrame([tuple(({"turbine_id": t, "timestamp": AT + dt.timedelta(seconds=s)} | more).get(n) for n in names) for t, s, more in rows], READINGS)


def test_unreadable_files_are_skipped_and_columns_merged(spark, scratch_dir):
    spark.range(3).coalesce(1).write.parquet(f"{scratch_dir}/t/a=1")
    spark.range(2).select(F.col("id"), F.lit("x").alias("more")).coalesce(1).write.parquet(f"{scratch_dir}/t/b")
    with open(f"{scratch_dir}/t/b/broken.parquet", "wb") as f:  # made up for the test
        f.write(b"PAR1 this is no Parquet file")
    os.makedirs(f"{scratch_dir}/t/_log")
    with open(f"{scratch_dir}/t/_log/0.json", "w") as f:
        f.write("{}")
    rows = scan_parquet_tolerant(spark, f"{scratch_dir}/t").collect()
    assert sorted((r.id, r.more) for r in rows if r.more) == [(0, "x"), (1, "x")] and len(rows) == 5
    kinds = {r.file_class for r in table_file_inventory(spark, f"{scratch_dir}/t").where("path is not null").collect()}
    assert "parquet" in kinds


def test_union_keeps_every_row_of_both_sources(spark, odd):
    t = Tables(spark, odd)
    both = jobs.union_reading_sources(spark, odd)
    assert both.count() == t.readings.count() + t.messages.count()
    assert both.where("partitionId is null").select(*t.readings.columns).exceptAll(t.readings).count() == 0


def test_one_turbine_of_the_view(spark, odd):
    t = Tables(spark, odd)
    view = build_enriched_view(t.readings, t.turbines, t.weather, t.maintenance)
    one = scan_enriched_view(view, "TURBINE_000002")
    assert one.count() == t.readings.where("turbine_id = 'TURBINE_000002'").count() > 0
    assert one.exceptAll(view.where("turbine_id = 'TURBINE_000002'")).count() == 0


def test_steps_and_gaps_of_a_few_readings(spark):
    rows = _readings(spark, [("A", 0, {"output_power": 100.0, "voltage": 500.0}), ("A", 7200, {"output_power": 110.06}), ("A", 7205, {"output_power": 110.0, "voltage": float("nan")}), ("a", 1, {})])
    steps = {(r.turbine_id, r.output_power): (r.step_output_power, r.step_voltage) for r in series.step_change_check(rows).collect()}
    assert steps == {("A", 100.0): (None, None), ("A", 110.06): (True, None), ("A", 110.0): (False, None), ("a", None): (None, None)}
    gaps = {r.output_power: (r.gap_seconds, r.out_of_cadence) for r in series.cadence_check(rows.where("turbine_id = 'A'")).collect()}
    assert gaps == {100.0: (None, None), 110.06: (7200.0, True), 110.0: (5.0, False)}


def test_latest_readings_of_a_turbine(spark):
    rows = _readings(spark, [("A", 1, {}), ("A", 3, {"output_power": 1.0}), ("A", 3, {"output_power": 2.0}), (None, 9, {}), ("B", 0, {})])
    got = sorted((r.turbine_id, r["rank"], r.output_power) for r in series.latest_n_per_turbine(rows, 2).collect())
    assert got == [("A", 1, 2.0), ("A", 2, 1.0), ("B", 1, None)]


def test_own_bounds_come_before_the_catalogue(spark):
    types = spark.createDataFrame(
        [(1, "voltage", 400.0, 600.0), (2, "voltage", 0.0, None), (3, "current", None, 10.0)], "sensor_type_id long, parameter_name string, min_value double, max_value double"
    ).withColumns({c: F.lit("x") for c in ("sensor_name", "unit_of_measurement", "description")})
    bridge = spark.createDataFrame([(1, "A", 2)], "turbine_sensor_id long, turbine_id string, sensor_type_id long")
    rows = _readings(spark, [(t, 0, {"voltage": 700.0, "current": 11.0, "output_power": 1.0}) for t in ("A", "B", None)])
    got = {(r.turbine_id, r.parameter_name): (r.bound_sensor_type_id, r.out_of_range, r.clamped_value) for r in checks.range_check(rows, bridge, types).where("value is not null").collect()}
    assert got == {
        ("A", "voltage"): (2, False, 700.0), ("B", "voltage"): (1, True, 600.0), (None, "voltage"): (1, True, 600.0),
        **{(t, "current"): (3, True, 10.0) for t in ("A", "B", None)}, **{(t, "output_power"): (None, False, 1.0) for t in ("A", "B", None)},
    }


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_unique_whatever_the_plan(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = positions.with_position(spark.range(2_000_000).select(F.concat(F.lit("T"), F.xxhash64("id")).alias("k"), F.lit(1).alias("more")), [F.col("k")])
        low, high, distinct = rows.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert (low, high, distinct) == (1, 2_000_000, 2_000_000)


def test_a_file_removed_and_added_again_is_current(spark):
    lines = [(0, '{"add":{"path":"a","size":1,"stats":"{\\"numRecords\\":3}"}}'), (1, '{"remove":{"path":"a"}}'), (0, '{"add":{"path":"b","size":2}}'), (2, '{"add":{"path":"a","size":4,"stats":"{}"}}'), (3, '{"remove":{"path":"b"}}'), (3, '{"commitInfo":{}}')]
    log = spark.createDataFrame([("t", f"{v:020d}.json", 0, a) for v, a in lines], "table_name string, commit_file string, line_number long, action string")
    assert [tuple(r) for r in current_files(read_actions(log)).collect()] == [("t", "a", 2, 4, None)]
