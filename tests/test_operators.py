"""Operators: bucketed carry-forward, as-of joins, noise, positions and reports."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from galeforce import config, jobs
from galeforce.operators import asof, augment, dimensions, positions, reports, series
from galeforce.sources.tables import Tables


def _rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("bucket", [60, 3600])
def test_step_and_cadence_do_not_depend_on_bucket_width(spark, odd, bucket):
    r = Tables(spark, odd).readings
    wide = 10**9
    assert _rows(series.step_change_check(r, bucket_seconds=bucket)) == _rows(series.step_change_check(r, bucket_seconds=wide))
    assert _rows(series.cadence_check(r, bucket_seconds=bucket)) == _rows(series.cadence_check(r, bucket_seconds=wide))


def test_asof_weather_does_not_depend_on_bucket_width(spark, odd):
    t = Tables(spark, odd)
    r = t.readings.select("turbine_id", "timestamp", "output_power")
    a = asof.asof_weather(r, t.weather, bucket_seconds=600).select("turbine_id", "timestamp", "output_power", "weather_observed_at")
    b = asof.asof_weather(r, t.weather, bucket_seconds=10**9).select("turbine_id", "timestamp", "output_power", "weather_observed_at")
    assert _rows(a) == _rows(b)


def test_asof_weather_takes_a_whole_observation(spark, odd):
    t = Tables(spark, odd)
    got = jobs.asof_weather(spark, odd).where(F.col("weather_observed_at").isNotNull())
    w = t.weather.withColumnRenamed("observed_at", "weather_observed_at")
    cols = [c for c in w.columns]
    assert got.select(*cols).join(w, [got[c].eqNullSafe(w[c]) for c in cols], "left_anti").count() == 0


def test_asof_edges(spark):
    ts = dt.datetime(2024, 3, 5, 12, 0, 0)
    readings = spark.createDataFrame(
        [("A", ts), ("B", ts), ("C", ts), (None, ts), ("A", None)], "turbine_id string, timestamp timestamp"
    )
    weather = spark.createDataFrame(
        [("A", ts - dt.timedelta(days=3), 1.0), ("B", ts, 2.0), ("C", ts + dt.timedelta(seconds=1), 3.0)],
        "turbine_id string, observed_at timestamp, wind_speed_ms double",
    )
    for c in ["wind_direction_degrees", "temperature_celsius", "humidity_percent", "air_pressure_hpa", "visibility_km", "precipitation_mm"]:
        weather = weather.withColumn(c, F.lit(None).cast("bigint" if c == "wind_direction_degrees" else "double"))
    got = {(r.turbine_id, r.timestamp): r.wind_speed_ms for r in asof.asof_weather(readings, weather).collect()}
    assert got == {("A", ts): 1.0, ("B", ts): 2.0, ("C", ts): None, (None, ts): None, ("A", None): None}


def test_jitter_is_bounded_and_partitioning_free(spark, odd):
    r = Tables(spark, odd).readings
    a = augment.jitter_measures(r, 42)
    b = augment.jitter_measures(r.repartition(7), 42)
    assert _rows(a.select("j_output_power", "j_power_factor")) == _rows(b.select("j_output_power", "j_power_factor"))
    pdf = a.toPandas()
    for m, p in augment.READING_JITTER.items():
        x = pdf[m].where(~pdf[m].isna())
        y = pdf[f"j_{m}"]
        ok = (y - x).abs() <= x.abs() * p / 100 + 0.005 + 1e-9
        assert ok[x.notna()].all()
        assert (y[x == 0] == 0).all()
        assert y[x.isna()].isna().all()
        if m == "power_factor":
            continue  # two decimals are too coarse to see the spread of a 3% change on values below 1
        rel = ((y - x) / (x * p / 100))[x.abs() > 1]
        assert rel.min() < -0.8 and rel.max() > 0.8 and abs(rel.mean()) < 0.1


def test_retime_noise_is_bounded(spark, odd):
    out = jobs.retime_series(spark, odd).toPandas()
    base = pd.Timestamp(config.DEFAULT_RUN_TS).tz_localize(None) - pd.Timedelta(hours=3)
    base = base + pd.to_timedelta(out.turbine_index * 30, unit="min") + pd.to_timedelta(out.row_index * 10, unit="min")
    delta = (out.new_timestamp - base).dt.total_seconds()
    assert delta.between(-120, 179).all() and (delta == delta.round()).all()
    again = jobs.retime_series(spark, odd).toPandas()
    assert out.sort_values(["turbine_id", "row_index"]).new_timestamp.tolist() == again.sort_values(["turbine_id", "row_index"]).new_timestamp.tolist()


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_follow_sorted_order(spark, parts):
    df = spark.createDataFrame([(f"id{i:04d}",) for i in range(500)] * 1, "k string").sample(fraction=1.0, seed=1)
    got = positions.with_position(df, [F.col("k")], partitions=parts).orderBy("position").collect()
    assert [r.k for r in got] == sorted(f"id{i:04d}" for i in range(500))
    assert [r.position for r in got] == list(range(1, 501))


def test_lag_profile_is_exact_where_promised(spark, odd):
    dec = jobs.decode_messages(spark, odd).toPandas()
    dec["lag"] = (dec.enqueuedTimeUtc - dec.timestamp).dt.total_seconds() * 1000
    got = {r.partitionId: r for r in jobs.enqueue_lag_quantiles(spark, odd).collect()}
    for pid, g in dec.groupby("partitionId"):
        r = got[pid]
        lags = g.lag.dropna().sort_values().reset_index(drop=True)
        assert r.messages == len(g)
        assert r.late_messages == int((lags > 60000).sum())
        assert abs(r.max_lag_ms - lags.max()) < 1e-6
        k = len(lags)
        for q, v in ((0.5, r.median_lag_ms), (0.95, r.p95_lag_ms)):
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-6]
            assert ranks and min(abs(rk - q * k) for rk in ranks) <= 0.01 * k + 1


def test_run_report_totals(spark, odd):
    rep = jobs.export_run_report(spark, odd).toPandas()
    cov = jobs.turbine_data_coverage(spark, odd).toPandas()
    detail, total = rep[rep.turbine_id.notna()], rep[rep.turbine_id.isna()].iloc[0]
    assert len(detail) == len(cov)
    merged = detail.merge(cov, on="turbine_id")
    assert (merged.records == merged.reading_count.clip(upper=1)).all()
    assert total.records == detail.records.sum()
    assert total.processed_turbines == (detail.status == "processed").sum()
    assert total.no_data_turbines == (detail.status == "no_data").sum() and total.failed_turbines == 0


def test_table_profile(spark, odd):
    rows = jobs.table_profile(spark, odd).orderBy("position").collect()
    assert [r.column_name for r in rows][:3] == ["turbine_id", "timestamp", "output_power"]
    assert [r.data_type for r in rows][:3] == ["string", "timestamp", "double"]
    n = spark.read.parquet(os.path.join(odd, "telemetry_readings.parquet")).count()
    assert {r.row_count for r in rows} == {n} and {r.column_count for r in rows} == {10}


def test_missing_required_table_stops(spark, odd, scratch_dir):
    from galeforce.sources.files import find_tables

    found = find_tables(spark, scratch_dir, ["turbines"])
    with pytest.raises(LookupError, match="turbines"):
        dimensions.validate_required_tables(found)


def test_lookup_keeps_one_whole_registration(spark, odd):
    lk = jobs.turbine_lookup(spark, odd)
    norm = jobs.normalize_turbines(spark, odd)
    assert lk.count() == norm.select("turbine_id").distinct().count()
    assert lk.join(norm, [lk[c].eqNullSafe(norm[c]) for c in norm.columns], "left_anti").count() == 0


def test_resolve_sensor_metadata_brute_force(spark, odd):
    dec = jobs.decode_messages(spark, odd).toPandas()
    bridge = pd.read_parquet(os.path.join(odd, "turbine_sensors.parquet"))
    types = pd.read_parquet(os.path.join(odd, "sensor_types.parquet"))
    j = bridge.merge(types, on="sensor_type_id").sort_values(["sensor_type_id", "turbine_sensor_id"])
    own = {(r.turbine_id, r.parameter_name): r.sensor_type_id for r in j.drop_duplicates(["turbine_id", "parameter_name"]).itertuples()}
    cat = {r.parameter_name: r.sensor_type_id for r in types.sort_values("sensor_type_id").drop_duplicates("parameter_name").itertuples()}
    want = []
    for r in dec[~dec.is_corrupt].itertuples():
        for m in ["output_power", "rotor_rpm", "max_power_limit", "voltage", "current", "power_factor"]:
            if pd.isna(getattr(r, m)):
                continue
            if (r.turbine_id, m) in own:
                want.append((r.partitionId, r.sequenceNumber, m, own[(r.turbine_id, m)], None))
            elif m in cat:
                want.append((r.partitionId, r.sequenceNumber, m, cat[m], "SQL SensorTypes table"))
    got = [(r.partitionId, r.sequenceNumber, r.parameter_name, r.sensor_type_id, r.source) for r in jobs.resolve_sensor_metadata(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_sensor_coverage_classes(spark):
    from galeforce.operators import lookups
    from galeforce.schemas import SENSOR_TYPES, TURBINE_SENSORS

    # Made-up catalogue: two voltage types, a parameter name with a trailing space, no current entry.
    cat = spark.createDataFrame(
        [
            (20, "V-b", "voltage", None, "V", None, None, None, None),
            (10, "V-a", "voltage", None, "V", None, None, None, None),
            (30, "P", "output_power", None, "kW", None, None, None, None),
            (40, "PF", "power_factor ", None, "", None, None, None, None),
            (50, "RPM", "rotor_rpm", None, "rpm", None, None, None, None),
            (60, "LIM", "max_power_limit", None, "kW", None, None, None, None),
        ],
        SENSOR_TYPES,
    )
    # T1 has both voltage types (two bridge rows for type 20) and an output power sensor; T9 is not registered.
    bridge = spark.createDataFrame([(3, "T1", 20), (2, "T1", 20), (5, "T1", 10), (6, "T1", 30), (7, "T9", 50)], TURBINE_SENSORS)
    registered = spark.createDataFrame([("T1",), ("T2",)], "turbine_id string")
    got = {(r.turbine_id, r.parameter_name): (r.coverage, r.sensor_type_id, r.sensor_name, r.turbine_sensor_id)
           for r in lookups.sensor_coverage(registered, bridge, cat).collect()}
    assert len(got) == 12
    assert got[("T1", "voltage")] == ("own", 10, "V-a", 5)
    assert got[("T1", "output_power")] == ("own", 30, "P", 6)
    assert got[("T1", "rotor_rpm")] == ("catalogue", 50, "RPM", None)
    assert got[("T2", "voltage")] == ("catalogue", 10, "V-a", None)
    assert got[("T2", "current")] == ("none", None, None, None)
    assert got[("T2", "power_factor")] == ("none", None, None, None)


def test_weather_staleness_edges(spark):
    ts = dt.datetime
    readings = spark.createDataFrame(
        [
            ("T1", ts(2024, 1, 1, 3, 30, 0)),  # latest observation (00:30) exactly 3 h earlier: not stale
            ("T1", ts(2024, 1, 1, 3, 30, 1)),  # 3 h 1 s: stale
            ("T1", ts(2024, 1, 1, 0, 30)),  # same instant as an observation: age 0
            ("T1", ts(2023, 12, 31, 23, 0)),  # before any observation: unmatched, other day
            ("T2", ts(2024, 1, 1, 5, 0)),  # no weather for T2 at all
            (None, ts(2024, 1, 1, 5, 0)),
            ("T1", None),
        ],
        "turbine_id string, timestamp timestamp",
    )
    weather = spark.createDataFrame(
        [("T1", ts(2024, 1, 1, 0, 0)), ("T1", ts(2024, 1, 1, 0, 30)), ("T3", ts(2024, 1, 1, 4, 0))], "turbine_id string, observed_at timestamp"
    )
    from galeforce.schemas import WEATHER

    weather = weather.select(*[F.col(f.name) if f.name in weather.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WEATHER.fields])
    got = {(r.turbine_id, r.day): (r.readings, r.matched, r.stale, r.max_age_seconds) for r in asof.weather_staleness(readings, weather).collect()}
    assert got == {
        ("T1", dt.date(2024, 1, 1)): (3, 3, 1, 3 * 3600 + 1.0),
        ("T1", dt.date(2023, 12, 31)): (1, 0, 0, None),
        ("T2", dt.date(2024, 1, 1)): (1, 0, 0, None),
    }


def test_maintenance_overdue_edges(spark):
    from galeforce.schemas import MAINTENANCE

    d, ts = dt.date, dt.datetime
    # Made-up maintenance records: (id, turbine, last date, next date, recorded at).
    recs = [
        (1, "T1", d(2024, 1, 1), d(2024, 1, 10), ts(2024, 1, 1, 8)),
        (2, "T1", d(2024, 1, 1), d(2024, 1, 5), ts(2024, 1, 1, 9)),  # same date, recorded later: wins
        (3, "T2", d(2024, 1, 1), None, ts(2024, 1, 1, 9)),  # no due date: never overdue
    ]
    maintenance = spark.createDataFrame(
        [(i, t, None, last, nxt, None, None, None, None, rec) for i, t, last, nxt, rec in recs], MAINTENANCE
    )
    readings = spark.createDataFrame(
        [
            ("T1", ts(2024, 1, 5, 23, 59)),  # on the due date: not overdue
            ("T1", ts(2024, 1, 6, 0, 0)),  # one day past
            ("T1", ts(2024, 1, 8, 12, 0)),  # three days past
            ("T1", ts(2023, 12, 31, 12, 0)),  # before any record: unmatched
            ("T2", ts(2024, 2, 1, 0, 0)),
            (None, ts(2024, 1, 6)),
            ("T1", None),
        ],
        "turbine_id string, timestamp timestamp",
    )
    got = {(r.turbine_id, r.day): (r.readings, r.matched, r.overdue, r.max_days_overdue)
           for r in asof.maintenance_overdue(readings, maintenance).collect()}
    assert got == {
        ("T1", d(2024, 1, 5)): (1, 1, 0, None),
        ("T1", d(2024, 1, 6)): (1, 1, 1, 1),
        ("T1", d(2024, 1, 8)): (1, 1, 1, 3),
        ("T1", d(2023, 12, 31)): (1, 0, 0, None),
        ("T2", d(2024, 2, 1)): (1, 1, 0, None),
    }


def test_feed_completeness_counts_copies_and_gaps(spark):
    from galeforce.schemas import MESSAGES

    # Made-up envelopes: partition a has 1 three times and never 2 or 3; b has one message.
    rows = [("a", 0), ("a", 1), ("a", 1), ("a", 1), ("a", 4), ("b", 7)]
    fields = [f.name for f in MESSAGES.fields]
    env = spark.createDataFrame(
        [tuple({"partitionId": p, "sequenceNumber": q, "body": "{}", "offset": str(q)}.get(f) for f in fields) for p, q in rows], MESSAGES
    )
    got = {r.partitionId: tuple(r)[1:] for r in reports.feed_completeness(env).collect()}
    assert got == {"a": (5, 3, 2, 0, 4, 2), "b": (1, 1, 0, 7, 7, 7)}
