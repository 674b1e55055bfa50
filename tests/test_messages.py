"""Message decoding, scoring, encoding and dead-lettering against plain-Python equivalents."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from galeforce import jobs
from galeforce.operators import lookups
from galeforce.plans.messages import encode_readings
from galeforce.schemas import MEASURES
from galeforce.sources.messages import decode_messages
from galeforce.sources.tables import Tables


def _py_measure(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    return None if math.isnan(x) else x


def _py_time(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def py_decode(body):
    try:
        d = json.loads(body)
    except ValueError:
        d = None
    if not isinstance(d, dict):
        return (None, None, *[None] * 6, True)
    tid = d.get("turbine_id")
    tid = tid if isinstance(tid, str) or tid is None else json.dumps(tid)
    return (tid, _py_time(d.get("timestamp")), *[_py_measure(d.get(m)) for m in MEASURES], False)


def test_decode_matches_python_parser(spark, odd):
    raw = pq.read_table(os.path.join(odd, "telemetry_messages.parquet")).to_pandas()
    expected = {}
    for r in raw.itertuples():
        expected.setdefault((r.partitionId, r.sequenceNumber, r.body), py_decode(r.body))
    got = decode_messages(spark.read.parquet(os.path.join(odd, "telemetry_messages.parquet")), keep=["body"]).collect()
    assert len(got) == len(raw)
    bad = []
    for g in got:
        e = expected[(g.partitionId, g.sequenceNumber, g.body)]
        have = (g.turbine_id, g.timestamp, *[getattr(g, m) for m in MEASURES], g.is_corrupt)
        if have != e:
            bad.append((g.body[:120], have, e))
    assert not bad, bad[:3]


def test_quality_score_counts_missing_fields(spark, odd):
    rows = jobs.message_quality_score(spark, odd).collect()
    dec = {(r.partitionId, r.sequenceNumber): r for r in jobs.decode_messages(spark, odd).collect()}
    for r in rows:
        d = dec[(r.partitionId, r.sequenceNumber)]
        missing = sum(x is None for x in (d.turbine_id, d.timestamp, d.output_power))
        assert r.missing_fields == missing
        assert r.data_quality_score == {0: 1.0, 1: 0.8, 2: 0.6, 3: 0.4}[missing]


def test_encode_then_decode_gives_back_readings(spark, odd):
    readings = spark.read.parquet(os.path.join(odd, "telemetry_readings.parquet"))
    enc = encode_readings(readings)
    assert enc.where(F.col("contentType") != "application/json").count() == 0
    envelopes = enc.select("body", F.lit("0").alias("partitionId"), F.lit(0).cast("long").alias("sequenceNumber"),
                           F.current_timestamp().alias("enqueuedTimeUtc"))
    back = decode_messages(envelopes).select("turbine_id", "timestamp", *MEASURES)
    want = readings.where(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "turbine_id", "timestamp", *[F.nanvl(m, F.lit(None).cast("double")).alias(m) for m in MEASURES]
    )
    assert back.exceptAll(want).count() == 0
    assert want.exceptAll(back).count() == 0


def test_encoded_body_keeps_key_order_and_nulls(spark):
    # Made-up reading for the test, with a NaN and a missing measure and non-ASCII id text.
    df = spark.createDataFrame(
        [("TURBINE_Ω", dt.datetime(2024, 3, 1, 0, 0, 0, 5), float("nan"), None, 1.0, 2.0, 3.0, 0.9, None, None)],
        "turbine_id string, timestamp timestamp, output_power double, rotor_rpm double, max_power_limit double, voltage double, "
        "current double, power_factor double, data_quality_score double, sensor_status string",
    )
    body = encode_readings(df).head().body
    assert body.startswith('{"turbine_id":"TURBINE_Ω","timestamp":"2024-03-01T00:00:00.000005Z","output_power":null,"rotor_rpm":null')
    assert list(json.loads(body)) == ["turbine_id", "timestamp", *MEASURES]


def test_basic_enrichment_and_quarantine_partition_the_feed(spark, odd):
    res = jobs._basic_run(spark, odd)
    table = spark.read.parquet(res.table_path)
    from galeforce.plans.messages import read_dead_letters

    dead = read_dead_letters(spark, res.archive_path)
    dec = jobs.decode_messages(spark, odd)
    complete = dec.where(~F.col("is_corrupt") & F.col("timestamp").isNotNull())
    for m in MEASURES:
        complete = complete.where(F.col(m).isNotNull())
    assert table.count() == complete.count()
    assert dead.count() + table.count() == dec.count()
    assert len(table.columns) == 27
    reasons = {r.reason for r in dead.select("reason").distinct().collect()}
    assert reasons <= {"corrupt", "missing_timestamp", "missing_measure"}
    raw_bodies = set(pd.read_parquet(os.path.join(odd, "telemetry_messages.parquet")).body)
    assert all(r.body in raw_bodies for r in dead.select("body").collect())
    assert table.where(F.col("data_quality_score") != 1.0).count() == 0


def test_cached_enrichment_takes_sensors_from_the_snapshots(spark, odd, scratch_dir):
    from galeforce.plans.messages import enrich_messages_cached
    from galeforce.plans.snapshots import refresh_dimension_snapshots
    from galeforce.sources.snapshots import read_dimension_snapshots

    for _ in range(2):  # a second run replaces the first
        refresh_dimension_snapshots(spark, odd, scratch_dir)
    loaded, error = read_dimension_snapshots(spark, scratch_dir)
    assert error is None
    assert loaded["turbines_lookup"].count() == Tables(spark, odd).turbines.select("turbine_id").distinct().count()
    renamed = {**loaded, "sensors_lookup": loaded["sensors_lookup"].withColumn("sensor_name", F.lit("made up")), "turbine_sensors_lookup": loaded["turbine_sensors_lookup"].limit(0)}
    doc, n = enrich_messages_cached(Tables(spark, odd).messages, renamed, f"{scratch_dir}/archive")
    names = doc.select(F.explode("sensor_metadata")).select("value.sensor_name").distinct().collect()
    assert n > 0 and [r.sensor_name for r in names] == ["made up"]
    folder = os.path.join(scratch_dir, "turbines_lookup", "data")
    for name in os.listdir(folder):
        if name.endswith(".json"):
            path = os.path.join(folder, name)
            with open(path, encoding="utf-8") as f:
                text = f.read()
            with open(path, "w", encoding="utf-8") as f:  # a damaged value, made up for the test
                f.write(text.replace('"nominal_power_kw":', '"nominal_power_kw":"x","_":', 1))
            os.remove(os.path.join(folder, f".{name}.crc"))
    loaded, error = read_dimension_snapshots(spark, scratch_dir)
    assert error and all(df.count() == 0 for df in loaded.values())


def test_cached_enrichment_describes_each_measure_by_its_own_sensor_or_the_catalogue(spark, scratch_dir):
    from galeforce.plans.messages import cached_records
    from galeforce.sources.snapshots import SNAPSHOT_SCHEMAS

    def sensor(number, measure):
        return {"sensor_type_id": number, "turbine_sensor_id": 10 * number, "sensor_name": f"own {number}", "parameter_name": measure}

    own = [("A", [sensor(3, "voltage"), sensor(4, "voltage"), sensor(5, "current")]), ("B", [sensor(6, "rotor_rpm")])]
    types = [{"sensor_type_id": i, "sensor_name": f"type {i}", "parameter_name": m} for i, m in ((1, "voltage"), (2, "output_power"))]
    rows = {"turbines_lookup": [], "sensors_lookup": types, "turbine_sensors_lookup": own}
    snapshots = {name: spark.createDataFrame(rows[name], schema) for name, schema in SNAPSHOT_SCHEMAS.items()}
    bodies = ['{"turbine_id":"A","timestamp":"2024-03-01T00:00:00Z","output_power":1,"voltage":2,"current":3,"rotor_rpm":4}', '{"turbine_id":"B","voltage":2}']
    feed = spark.createDataFrame([("0", i, b) for i, b in enumerate(bodies)], "partitionId string, sequenceNumber long, body string").withColumn("enqueuedTimeUtc", F.current_timestamp())
    found = cached_records(decode_messages(feed), snapshots, dt.datetime(2024, 4, 1)).collect()
    names = {r.turbine_id: {m: (s.sensor_name, s.source) for m, s in r.sensor_metadata.items()} for r in found}
    stand_in = lookups.CATALOGUE_SOURCE
    assert names == {
        "A": {"voltage": ("own 3", None), "current": ("own 5", None), "output_power": ("type 2", stand_in)},
        "B": {"voltage": ("type 1", stand_in)},
    }


def test_cached_enrichment_sorts_out_sensors_for_each_turbine_not_for_each_message(spark):
    from galeforce.plans.messages import cached_records
    from galeforce.sources.snapshots import SNAPSHOT_SCHEMAS

    snapshots = {name: spark.createDataFrame([], schema) for name, schema in SNAPSHOT_SCHEMAS.items()}
    feed = spark.createDataFrame([("0", 1, '{"turbine_id":"A"}')], "partitionId string, sequenceNumber long, body string").withColumn("enqueuedTimeUtc", F.current_timestamp())
    found = cached_records(decode_messages(feed), snapshots, dt.datetime(2024, 4, 1))
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "sensors#" in plan and "sensors#" not in plan[: plan.index("Join LeftOuter")]
    assert [r.sensor_metadata for r in found.collect()] == [None]


def test_only_one_json_object_with_decimal_numbers_decodes(spark):
    bodies = {
        '{"turbine_id":"A","output_power":"12d","voltage":NaN,"current":" 3.5","rotor_rpm":"0x1p3","power_factor":1e-1}': ("A", None, None, 3.5, None, 0.1, False),
        **{b: (None,) * 6 + (True,) for b in ("{'turbine_id':'A'}", '{"turbine_id":"A"} more', '{"turbine_id":"A"}{"turbine_id":"B"}', '{"turbine_id":"A"},{}', "[]", "1", "", '{"turbine_id"')},
    }
    rows = spark.createDataFrame([("0", i, b) for i, b in enumerate(bodies)], "partitionId string, sequenceNumber long, body string").withColumn("enqueuedTimeUtc", F.current_timestamp())
    got = {r.body: (r.turbine_id, r.output_power, r.voltage, r.current, r.rotor_rpm, r.power_factor, r.is_corrupt) for r in decode_messages(rows, keep=["body"]).collect()}
    assert got == bodies


def test_utc_text_in_both_repeated_hours_of_a_summer_time_zone(spark):
    from galeforce.functions.text import record_id_full
    from galeforce.functions.timefmt import iso_utc_micros

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.sql("select timestamp_seconds(x) as t from values (1699160400), (1699164000), (1699167600) as v(x)")
        got = sorted(tuple(r) for r in at.select(iso_utc_micros(F.col("t")), record_id_full(F.lit("A"), F.col("t"))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(f"2023-11-05T0{h}:00:00.000000+00:00", f"A_20231105_0{h}0000_000") for h in (5, 6, 7)]
