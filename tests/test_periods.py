"""Streams of sessions, silences and weather against plain Python, over shuffled feeds that stop and start again."""

import datetime as dt
import json
import os
import random

import pytest

from galeforce.schemas import MESSAGES, TABLES
from galeforce.streaming import periods, weather

START = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def feed():
    """Message rows (turbine, event time, seconds until enqueued) in event order, made up for the test."""
    draw, rows = random.Random(8), []
    for turbine in ("A", "B", "b ", "C"):
        at = START
        for _ in range(40):
            at += dt.timedelta(seconds=draw.choice([10, 600, 1800, 1801, 7200, 21600, 21601, 40000]))
            rows.append((turbine, at, draw.choice([0, 60, 61, 9000])))
    return [*rows, (None, START, 0), ("A", None, 0)]


def _written(spark, feed, folder, name, numbers):
    rows = []
    for n in numbers:
        turbine, at, delay = feed[n]
        body = json.dumps({"turbine_id": turbine, "timestamp": at and at.isoformat() + "Z", "output_power": float(n)})
        rows.append({"body": body, "partitionId": "0", "sequenceNumber": n, "enqueuedTimeUtc": (at or START) + dt.timedelta(seconds=delay)})
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(os.path.join(folder, name))


def _run_in_parts(spark, feed, folder, start):
    """Three runs over a shuffled feed with replays, each over two files in a batch of their own."""
    numbers = [*range(len(feed)), *range(0, len(feed), 3)]
    random.Random(len(folder)).shuffle(numbers)
    for run in range(3):
        for part in (2 * run, 2 * run + 1):
            _written(spark, feed, f"{folder}/in", f"part{part}", numbers[part::6])
        stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
        started = start(stream, f"{folder}/out")
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()


def _stretches(feed, gap):
    found = []
    for turbine in sorted({t for t, at, _ in feed if t and at}):
        rows = sorted((at, delay) for t, at, delay in feed if t == turbine and at)
        for at, delay in rows:
            if not found or found[-1][0] != turbine or (at - found[-1][2]).total_seconds() > gap:
                found.append([turbine, at, at, 0, 0])
            found[-1][2:] = [at, found[-1][3] + 1, found[-1][4] + (delay > 60)]
    return found


def test_sessions(spark, feed, scratch_dir):
    _run_in_parts(spark, feed, scratch_dir, periods.start_sessions)
    rows = periods.read_periods(spark, f"{scratch_dir}/out").select("turbine_id", "started_at", "ended_at", "messages", "late_messages").collect()
    assert sorted(map(list, rows)) == _stretches(feed, 1800)


def test_silences_and_their_changes(spark, feed, scratch_dir):
    _run_in_parts(spark, feed, scratch_dir, periods.start_silence_alarms)
    heard, latest = _stretches(feed, 21600), max(at for t, at, _ in feed if t and at)
    expected = set()
    for this, after in zip(heard, [*heard[1:], [None, None]], strict=True):
        resumed = after[1] if after[0] == this[0] else None
        seconds = ((resumed or latest) - this[2]).total_seconds()
        if seconds > 21600:
            expected.add((this[0], this[2], resumed, seconds))
    rows = [tuple(r) for r in periods.silences(periods.read_periods(spark, f"{scratch_dir}/out")).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    standing = {}
    for r in spark.read.parquet(f"{scratch_dir}/out/alarms").collect():
        key = (r.turbine_id, r.silent_from, r.resumed_at)
        standing[key] = standing.get(key, 0) + (1 if r.change == "raised" else -1)
    assert {key for key, n in standing.items() if n} == {row[:3] for row in expected} and set(standing.values()) <= {0, 1}


def test_messages_with_weather(spark, feed, scratch_dir):
    draw = random.Random(9)
    observed = [{"turbine_id": t, "observed_at": at - dt.timedelta(seconds=draw.choice([0, 1, 10800, 10801, -5])), "wind_speed_ms": draw.choice([None, 1.0, 2.0])} for t, at, _ in feed if t and at and draw.random() < 0.4]
    observed += [{**row, "wind_speed_ms": 1.5} for row in observed[::4]]

    def start(stream, out):
        part = len(os.listdir(f"{scratch_dir}/in")) // 2 - 1
        spark.createDataFrame(observed[part::3], TABLES["weather_observations"]).coalesce(1).write.parquet(f"{scratch_dir}/weather/part{part}")
        arriving = spark.readStream.schema(TABLES["weather_observations"]).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/weather")
        return weather.start_messages_and_weather(stream, arriving, out)

    _run_in_parts(spark, feed, scratch_dir, start)
    found = {r.sequenceNumber: (r.weather_observed_at, r.wind_speed_ms) for r in weather.read_messages_with_weather(spark, f"{scratch_dir}/out").collect()}
    for n, (turbine, at, _) in enumerate(feed):
        near = [(o["observed_at"], o["wind_speed_ms"]) for o in observed if at and o["turbine_id"] == turbine and 0 <= (at - o["observed_at"]).total_seconds() <= 10800]
        last = max((t for t, _ in near), default=None)
        assert found.pop(n) == (last, min((w for t, w in near if t == last), key=lambda w: (w is not None, w), default=None))
    assert not found
