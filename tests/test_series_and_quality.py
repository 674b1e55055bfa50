"""Ten-minute series, lasting shifts, maintenance effects, column profiles and unknown ids, against plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from galeforce.operators import production, profiles
from galeforce.operators.shifts import lasting_power_shifts
from galeforce.operators.unknown_ids import match_unknown_ids
from galeforce.schemas import READINGS

START = dt.datetime(2024, 3, 3, 23, 5)
SLOT = dt.timedelta(minutes=10)


def _readings(spark, rows):
    """Rows of (turbine, time, output power, voltage)."""
    names = [f.name for f in READINGS.fields]
    return spark.createDataFrame([tuple(dict(zip(("turbine_id", "timestamp", "output_power", "voltage"), row)).get(n) for n in names) for row in rows], READINGS)


@pytest.mark.parametrize("bucket", [3600, 86_400, 10**9])
def test_the_best_split_is_found_in_any_buckets(spark, scratch_dir, bucket):
    draw = random.Random(8)
    rows = [("up", START + dt.timedelta(hours=h), draw.gauss(500 if h < 200 else 650, 40), None) for h in range(0, 400, 3)]
    rows += [("flat", START + dt.timedelta(days=d), 0.1, None) for d in range(9)] + [("short", START + dt.timedelta(days=d), 1.0 * d, None) for d in range(6)]
    rows += [("six days", START + dt.timedelta(days=3 * d), 2.0 * d, None) for d in range(3)]
    rows += rows[:9] + [("up", START, float("nan"), None), ("up", None, 1.0, None), (None, START, 1.0, None)]
    got = {r.turbine_id: r for r in lasting_power_shifts(_readings(spark, rows), f"{scratch_dir}/a", bucket_seconds=bucket).collect()}
    assert sorted(got) == ["flat", "six days", "up"] and got["flat"].explained_share == 0
    assert tuple(got["six days"])[1:] == (START + dt.timedelta(days=3), 1, 2, 0.0, 3.0, 0.75)

    series = [(t, p) for turbine, t, p, _ in rows if turbine == "up" and t and p == p]

    def deviations(part):
        return sum((p - fmean(part)) ** 2 for p in part)

    def parts(split):
        return [p for t, p in series if t < split], [p for t, p in series if t >= split]

    margin = dt.timedelta(days=3)
    splits = [t for t, _ in series if min(series)[0] + margin <= t <= max(series)[0] - margin]
    best = min(splits, key=lambda t: sum(map(deviations, parts(t))))
    before, after = parts(best)
    share = 1 - (deviations(before) + deviations(after)) / deviations([p for _, p in series])
    assert tuple(got["up"])[1:4] == (best, len(before), len(after))
    assert all(map(math.isclose, tuple(got["up"])[4:], (fmean(before), fmean(after), share)))
    higher = [(turbine, t, p + 1e6, v) for turbine, t, p, v in rows]
    moved = {r.turbine_id: r for r in lasting_power_shifts(_readings(spark, higher), f"{scratch_dir}/b", bucket_seconds=bucket).collect()}
    assert moved["up"].shift_at == best and math.isclose(moved["up"].explained_share, share, rel_tol=1e-6)


def test_ids_within_one_edit(spark):
    draw = random.Random(2)
    registered = sorted({"".join(draw.choices("ABé1", k=draw.randint(0, 5))) for _ in range(60)} | {"turb_1 ", "TURB_1", "TURB_12"})
    used = ["".join(draw.choices("abBé1 ", k=draw.randint(0, 6))) for _ in range(150)] + [" Turb_1", "TURB_3", "URB_12", "far away", None]

    def plain(text):
        return "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in text.strip(" "))

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    expected = Counter()
    for text, count in Counter(used).items():
        if text is not None and text not in registered:
            near = [(r, 0) for r in registered if plain(r) == plain(text)] or [(r, 1) for r in registered if one_edit(plain(r), plain(text))]
            expected.update((text, *pair, count, 2 * (text == "TURB_3")) for pair in near or [(None, None)])
    uses = {"readings": spark.createDataFrame([(u,) for u in used], "turbine_id string"), "sensors": spark.createDataFrame([("TURB_3",), ("TURB_3",), ("TURB_1",)], "turbine_id string")}
    got = match_unknown_ids(uses, spark.createDataFrame([(r,) for r in registered * 2], "turbine_id string"))
    assert Counter(map(tuple, got.collect())) == expected


def test_longer_periods_come_from_stored_days(spark, scratch_dir):
    draw = random.Random(6)
    rows = [(draw.choice(["A", "a", None]), None if not i % 50 else START + dt.timedelta(hours=i // 20), draw.choice([None, float("nan"), draw.uniform(-5, 5)]), -0.0 if i % 2 else 0.0) for i in range(6000)]
    profiles.daily_summaries(_readings(spark, rows)).write.parquet(f"{scratch_dir}/days")
    got = {tuple(r)[:3]: r for r in profiles.profile_periods(spark.read.parquet(f"{scratch_dir}/days")).collect()}

    periods = defaultdict(list)
    for row in rows:
        periods["all", None].append(row)
        if row[1]:
            day = row[1].date()
            periods["day", day].append(row)
            periods["week", day - dt.timedelta(days=day.weekday())].append(row)
    assert len(got) == len(periods) * len(READINGS.fields)
    for (period, start), held in periods.items():
        for i, name in enumerate(("turbine_id", "timestamp", "output_power", "voltage")):
            row, values = got[period, start, name], sorted(r[i] for r in held if r[i] is not None and r[i] == r[i])
            assert (row.row_count, row.missing) == (len(held), len(held) - len(values))
            assert abs(row.distinct_values - len(set(values))) <= max(1, 0.1 * len(set(values)))
            if i < 2:
                assert (row.min_value, row.max_value, row.median_value) == (None, None, None)
            elif values:
                assert (row.min_value, row.max_value) == (values[0], values[-1])
                middle, slack = (len(values) - 1) / 2, max(1, 0.01 * len(values))
                assert row.median_value in values[math.floor(middle - slack) if middle > slack else 0 : math.ceil(middle + slack) + 1]
    assert got["all", None, "current"].missing == 6000 and got["all", None, "current"].median_value is None
    assert profiles.profile_periods(profiles.daily_summaries(_readings(spark, []))).count() == 0


def test_maintenance_is_measured_against_the_curve(spark):
    day = dt.date(2024, 3, 10)
    rows = [("A", "m", "x", -8, 0, 9, 1.0), ("A", "m", "x", -7, 0, 2, 10.0), ("A", "m", "x", 0, 0, 1, 99.0), ("A", "m", "x", 7, 0, 1, 30.0), ("A", "m", "x", 7, 1, 1, 0.0), ("B", "m", "x", 1, 0, 1, 5.0), ("C", None, "y", -1, 0, 1, -5.0)]
    daily = spark.createDataFrame([(t, a, m, day + dt.timedelta(days=d), b, n, p) for t, a, m, d, b, n, p in rows], "turbine_id string, manufacturer string, model string, day date, bin long, n long, power double")
    curves = spark.createDataFrame([("m", "x", 0, 10.0), ("m", "x", 1, 5.0), (None, "y", 0, -5.0)], "manufacturer string, model string, bin long, curve_kw double")
    records = [(1, "A", day, 1), (2, "A", day, 2), (3, "B", day, 1), (4, "C", day, 1), (5, "A", None, 1), (6, "A", day + dt.timedelta(days=30), 1), (7, "B", day - dt.timedelta(days=6), 1)]
    fields = "next_maintenance_date date, maintenance_status string, efficiency_rating double, operating_hours double, maintenance_notes string, technician_name string"
    maintenance = spark.createDataFrame([(i, t, d, START + dt.timedelta(days=n), *[None] * 6) for i, t, d, n in records], f"maintenance_id long, turbine_id string, last_maintenance_date date, recorded_at timestamp, {fields}")
    got = {r.maintenance_id: tuple(r)[5:] for r in production.maintenance_effect(daily, curves, maintenance).collect()}
    assert got == {2: (2, 2, 0.5, 2.0, 1.5), 3: (0, 1, None, 0.5, None), 4: (1, 0, None, None, None), 7: (0, 1, None, 0.5, None)}
