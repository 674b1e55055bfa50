"""Column functions against exact plain-Python answers."""

import random

import pytest
from pyspark.sql import functions as F

from galeforce.functions import metrics as mx
from galeforce.functions import text as tx
from galeforce.functions.numeric import round_exact


@pytest.mark.parametrize("digits", [0, 1, 2, 3])
def test_round_exact_matches_python_round(spark, digits):
    rng = random.Random(7)
    values = [0.125, 2.675, 2.665, 1.005, -0.125, -2.675, 0.5, 1.5, 2.5, -0.5, 0.0, 1e-9, 12345.675]
    values += [round(rng.uniform(-20000, 20000), rng.randint(0, 5)) for _ in range(3000)]
    values += [rng.randint(-100000, 100000) / 8.0 for _ in range(1000)]  # exact binary ties
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_exact(F.col("x"), digits).alias("y")).collect()]
    want = [round(v, digits) for v in values]
    assert [g for g, w in zip(got, want) if g != w] == []


def test_round_examples_from_the_spec(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (2.665,), (1.005,)], "x double")
    assert [r.y for r in df.select(round_exact(F.col("x"), 2).alias("y")).collect()] == [0.12, 2.67, 2.67, 1.0]


def test_efficiency_and_status_edges(spark):
    df = spark.createDataFrame(
        [(1500.0, 1000), (1500.0, 0), (1500.0, -1), (1500.0, None), (None, 1000)], "p double, n bigint"
    )
    got = [r.e for r in df.select(mx.efficiency_percent(F.col("p"), F.col("n")).alias("e")).collect()]
    assert got == [150.0, 0.0, 0.0, None, None]
    s = spark.createDataFrame([(100.01,), (100.0,), (0.01,), (0.0,), (-5.0,), (None,)], "p double")
    got = [r.s for r in s.select(mx.operational_status(F.col("p")).alias("s")).collect()]
    assert got == ["generating", "low_generation", "low_generation", "stopped", "stopped", None]


def test_power_formulas_on_demo_readings(spark):
    df = spark.createDataFrame([(690.0, 2500.0, 0.92), (695.0, 3200.0, 0.89), (720.0, 3200.0, 0.89)], "v double, i double, pf double")
    rows = df.select(
        mx.power_single_phase_kw(F.col("v"), F.col("i"), F.col("pf")).alias("one"),
        mx.power_three_phase_kw(F.col("v"), F.col("i"), F.col("pf")).alias("three"),
    ).collect()
    assert [r.one for r in rows] == [1587.0, 1979.36, 2050.56]
    assert [r.three for r in rows] == [2748.68, 3428.25, 3551.57]


def test_quality_score_steps(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, None), ("a", None, None), (None, None, None)], "a string, b int, c double")
    got = [r.q for r in df.select(mx.quality_score(F.col("a"), F.col("b"), F.col("c")).alias("q")).collect()]
    assert got == [1.0, 0.8, 0.6, 0.4]


def test_garbled_text_and_stand_ins(spark):
    # Made-up maintenance text for the test, including an encoder-garbled name.
    df = spark.createDataFrame([(None, None, "TURBINE_010"), ("a???", "Ivan", "T7"), ("a?b?c?d?", "??????", "T8")], "n string, t string, id string")
    rows = df.select(
        tx.notes_full(F.col("n")).alias("nf"),
        tx.technician_full(F.col("t"), F.col("id")).alias("tf"),
        tx.technician_varied(F.col("t"), F.col("id")).alias("tv"),
    ).collect()
    assert [r.nf for r in rows] == ["Regular maintenance completed successfully", "a???", "Maintenance completed successfully"]
    assert [r.tf for r in rows] == ["Technician_0", "Ivan", "Technician_8"]
    assert [r.tv for r in rows] == ["Tech_0", "Ivan", "??????"]
