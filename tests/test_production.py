"""Production figures, the merge of messages and stream windows, on a few hand-made rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from galeforce.operators import production
from galeforce.plans.merge import merge_messages
from galeforce.schemas import MESSAGES, READINGS
from galeforce.streaming import power_windows

DAY = dt.datetime(2024, 3, 5)


def _readings(spark, rows):
    """Rows of (turbine, hours after midnight, power)."""
    names = [f.name for f in READINGS.fields]
    return spark.createDataFrame([tuple({"turbine_id": t, "timestamp": None if h is None else DAY + dt.timedelta(hours=h), "output_power": p}.get(n) for n in names) for t, h, p in rows], READINGS)


def _messages(spark, rows):
    """Rows of (partition, sequence, enqueued hour, body)."""
    names = [f.name for f in MESSAGES.fields]
    return spark.createDataFrame([tuple({"partitionId": p, "sequenceNumber": s, "enqueuedTimeUtc": DAY + dt.timedelta(hours=h), "body": b, "offset": "0"}.get(n) for n in names) for p, s, h, b in rows], MESSAGES)


def _body(turbine, hour, power):
    return json.dumps({"turbine_id": turbine, "timestamp": (DAY + dt.timedelta(hours=hour)).isoformat() + "Z", "output_power": power})


def test_power_holds_until_the_next_reading_and_splits_at_midnight(spark):
    rows = _readings(spark, [("A", 20, 100.0), ("A", 20, 100.0), ("A", 26, 0.0), ("A", 27, None), ("A", 30, -8.0), ("A", 30.5, 5.0), ("B", 1, 7.0), (None, 2, 1.0), ("A", None, 1.0)])
    lookup = spark.createDataFrame([("A", 200), ("B", 0)], "turbine_id string, nominal_power_kw long")
    got = {(r.turbine_id, r.day.day): tuple(r)[2:] for r in production.daily_production(rows, lookup).collect()}
    assert got == {("A", 5): (400.0, 4.0, 0.0, 0.5), ("A", 6): (196.0, 3.5, 1.5, 196 / 700)}


def test_refresh_corrects_the_days_that_new_readings_touch(spark, scratch_dir):
    stored = [("A", 1, 10.0), ("A", 80, 20.0), ("A", 90, 5.0), ("A", 200, 1.0), ("B", 1, 4.0), ("B", 60, 4.0), ("C", 2, 1.0)]
    added = [("A", 20, None), ("A", 80, 30.0), ("A", 230, 2.0), ("B", -30, 6.0), ("C", 2.5, 3.0), ("D", 1, 1.0), ("D", 2, 1.0)]
    lookup = spark.createDataFrame([("A", 100), ("B", 0)], "turbine_id string, nominal_power_kw long")
    production.daily_production(_readings(spark, stored), lookup).write.parquet(f"{scratch_dir}/old")
    old = spark.read.parquet(f"{scratch_dir}/old")
    merged = _readings(spark, stored).withColumn("is_new", F.lit(False)).union(_readings(spark, added).withColumn("is_new", F.lit(True)))

    def rows(report):
        return sorted((r.turbine_id, r.day, *(None if x is None else round(x, 9) for x in r[2:])) for r in report.collect())

    new = production.refresh_production(old, merged, lookup, f"{scratch_dir}/first")
    assert rows(new) == rows(production.daily_production(merged, lookup))
    assert {r[:2] for r in rows(old)} - {r[:2] for r in rows(new)} == {("A", dt.date(2024, 3, 6)), ("A", dt.date(2024, 3, 7))}
    touched = {(r.turbine_id, r.day) for r in spark.read.parquet(f"{scratch_dir}/first/touched").collect()}
    assert ("A", (dt.date(2024, 3, 10) - dt.date(1970, 1, 1)).days) not in touched and ("B", (dt.date(2024, 3, 6) - dt.date(1970, 1, 1)).days) not in touched
    again = production.refresh_production(new, merged.withColumn("is_new", F.lit(False)), lookup, f"{scratch_dir}/second")
    assert again.exceptAll(new).isEmpty() and new.exceptAll(again).isEmpty()


def test_held_power_reads_its_readings_once(spark, scratch_dir):
    rows = [("A", 1, 10.0), ("A", 1, 10.0), ("A", 1, None), ("A", 1.5, float("nan")), ("A", 30, 2.0), (None, 3, 1.0), ("A", None, 1.0), ("B", 1, 4.0)]
    flagged = _readings(spark, rows).withColumn("is_new", F.col("output_power") == 2.0)
    flagged.fillna(False, ["is_new"]).write.parquet(f"{scratch_dir}/rows")
    held = production.held_power(spark.read.parquet(f"{scratch_dir}/rows"), "is_new")
    start = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    got = sorted(((r.start - start) / production.HOUR_US, (r.end - start) / production.HOUR_US, r.power, r.is_new) for r in held.collect())
    assert got == [(1, 1.5, 10.0, False), (1.5, 30, None, True)]
    plan = held._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def test_refresh_keeps_the_totals_of_touched_days_for_the_report(spark, scratch_dir):
    stored, added = [("A", 1, 10.0), ("A", 3, 10.0), ("B", 1, 4.0), ("B", 2, 4.0), (None, 2, 4.0)], [("A", 2, 20.0), ("C", 1, None), ("C", 2, 1.0)]
    lookup = spark.createDataFrame([("A", 100)], "turbine_id string, nominal_power_kw long")
    production.daily_production(_readings(spark, stored), lookup).write.parquet(f"{scratch_dir}/old")
    merged = _readings(spark, stored).withColumn("is_new", F.lit(False)).union(_readings(spark, added).withColumn("is_new", F.lit(True)))
    new = production.refresh_production(spark.read.parquet(f"{scratch_dir}/old"), merged, lookup, f"{scratch_dir}/new")
    assert sorted((r.turbine_id, r.energy_kwh, r.known_hours) for r in new.collect()) == [("A", 30.0, 2.0), ("B", 4.0, 1.0)]
    touched = spark.read.parquet(f"{scratch_dir}/new/touched").collect()
    assert sorted((r.turbine_id, r.energy_kwh, r.known_hours) for r in touched) == [("A", 30.0, 2.0), ("C", None, None)]


def test_power_curve_is_shared_by_a_model(spark):
    rows = _readings(spark, [("A", 10, 100.0), ("B", 10, 300.0), ("B", 12.5, 50.0), ("B", 18, 9.0), ("C", 10, 1.0)])
    weather = spark.createDataFrame([(t, DAY + dt.timedelta(hours=h), w) for t, h, w in [("A", 9, 5.2), ("B", 9, 1.0), ("B", 9, 5.4), ("B", 12, 5.5), ("B", 12.2, None), ("C", 9, 5.0)]], "turbine_id string, observed_at timestamp, wind_speed_ms double")
    turbines = spark.createDataFrame([("A", "m", "x"), ("A", "m", "x"), ("B", "m", "x"), ("C", "m", None)], "turbine_id string, manufacturer string, model string")
    by_model = production.registered_models(production.power_by_wind(rows, weather), turbines)
    got = {r.turbine_id: tuple(r)[3:] for r in production.curve_deviation(by_model, production.power_curves(by_model)).collect()}
    assert got == {"A": (1, 100.0, 200.0, 0.5), "B": (2, 175.0, 125.0, 1.4)}


@pytest.mark.parametrize("bucket", [60, 3600, 10**9])
def test_downtime_runs_over_repeats_and_buckets(spark, bucket):
    rows = _readings(spark, [("A", 1, 0.0), ("A", 1, 0.0), ("A", 30, -1.0), ("A", 31, None), ("A", 32, 5.0), ("A", 33, 0.0), ("A", 34, 0.0), ("B", 1, 4.0)])
    maintenance = spark.createDataFrame([("A", dt.date(2024, 3, 6)), ("A", dt.date(2024, 3, 6)), ("A", dt.date(2024, 3, 4)), ("A", None)], "turbine_id string, last_maintenance_date date")
    got = sorted(((r.started_at - DAY).total_seconds() / 3600, (r.last_stopped_at - DAY).total_seconds() / 3600, r.resumed_at and (r.resumed_at - DAY).total_seconds() / 3600, r.stopped_readings, r.maintenance_records) for r in production.downtime_episodes(rows, maintenance, bucket).collect())
    assert got == [(1, 30, 32, 3, 2), (33, 34, None, 2, 2)]


def test_expected_power_ignores_the_scored_output(spark, sf001):
    readings = spark.read.parquet(os.path.join(sf001, "telemetry_readings.parquet"))
    scored = production.expected_power(readings, dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc))
    assert scored.where("expected_power_kw is null or isnan(expected_power_kw)").count() == 0
    assert scored.selectExpr("avg(abs(deviation_kw)) as d").first().d <= 500
    assert scored.count() == readings.where("timestamp >= '2024-03-25'").count()


def test_merging_twice_adds_each_reading_once(spark, scratch_dir):
    stored = _readings(spark, [("A", 1, 5.0), ("A", 1, 5.0), (None, 2, 1.0)])
    feed = _messages(spark, [("0", 1, 3, _body("A", 1, 9.0)), ("0", 2, 3, _body("A", 2, 1.0)), ("1", 0, 4, _body("A", 2, 2.0)), ("1", 0, 4, _body("A", 2, 2.0)), ("1", 7, 4, "{"), ("1", 7, 4, "{"), ("1", 8, 4, _body(None, 2, 2.0))])
    merge_messages(stored, feed, f"{scratch_dir}/a", f"{scratch_dir}/lost")
    merged = spark.read.parquet(f"{scratch_dir}/a")
    assert sorted((r.output_power, r.is_new) for r in merged.collect()) == [(1.0, False), (2.0, True), (5.0, False), (5.0, False)]
    lost = spark.read.json(f"{scratch_dir}/lost").collect()
    assert sorted((r.sequenceNumber, r.body) for r in lost) == [(7, "{"), (8, _body(None, 2, 2.0))]
    merge_messages(merged.drop("is_new"), feed, f"{scratch_dir}/b", f"{scratch_dir}/lost-again")
    assert spark.read.parquet(f"{scratch_dir}/b").where("is_new").count() == 0


def test_stream_windows_count_a_replay_once_after_a_restart(spark, scratch_dir):
    from galeforce.streaming.sources import stream_table

    batches = [[("0", 1, 3, _body("A", 1, 4.0)), ("0", 2, 3, _body("A", 1.1, None))], [("0", 1, 3, _body("A", 1, 4.0)), ("0", 3, 9, _body("A", 1.05, 8.0)), ("0", 4, 9, _body("A", 2, 1.0))]]
    for batch in batches:
        _messages(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        power_windows.start_power_messages(stream_table(spark, f"{scratch_dir}/feed", "telemetry_messages"), f"{scratch_dir}/out").awaitTermination()
    got = {(r.window_start - DAY).total_seconds() / 3600: tuple(r)[2:] for r in power_windows.read_power_windows(spark, f"{scratch_dir}/out").collect()}
    assert got == {1: (3, 2, 6.0, 8.0), 2: (1, 1, 1.0, 1.0)}
