"""Production figures per turbine: daily energy, power curves, downtime, and expected power."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.config import new_run_dir
from galeforce.functions.metrics import power_three_phase_kw
from galeforce.functions.numeric import nan_to_null
from galeforce.functions.ordering import oldest_first
from galeforce.functions.timefmt import utc_date
from galeforce.operators.asof import asof_weather, latest_maintenance_per_day
from galeforce.operators.series import DEFAULT_BUCKET_SECONDS, with_previous

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000.0
WIND_BIN_MS = 0.5
WIND_MAX_AGE_S = 3 * 3600
MODEL_INPUTS = ["rotor_rpm", "max_power_limit", "voltage", "current", "power_factor"]


def held_power(readings: DataFrame, *flags: str) -> DataFrame:
    """The time (``start`` to ``end``, microseconds) from each reading to the turbine's next, with the ``power`` held in it.

    ``flags`` names true-or-false columns of the readings; each is true where the reading at either end has it.
    """
    start, end = F.unix_micros("_prev.k0"), F.unix_micros("timestamp")
    either = [(F.col(c) | F.col("_prev")[c]).alias(c) for c in flags]
    return with_previous(readings, keep=flags).select("turbine_id", start.alias("start"), end.alias("end"), F.col("_prev.k1").alias("power"), *either).where("end > start")


def _by_day(held: DataFrame) -> DataFrame:
    """Adds ``day`` (counted from 1970) and repeats what crosses midnight."""
    return held.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / DAY_US), F.floor((F.col("end") - 1) / DAY_US))))


def _day_totals(held_by_day: DataFrame, *more: Column) -> DataFrame:
    """Energy, known and stopped hours per turbine and day, and ``more`` aggregates; NULL hours where no power is known."""
    spent = F.least("end", (F.col("day") + 1) * DAY_US) - F.greatest("start", F.col("day") * DAY_US)
    return held_by_day.withColumn("spent", spent).groupBy("turbine_id", "day").agg(
        (F.sum(F.col("power") * F.col("spent")) / HOUR_US).alias("energy_kwh"),
        (F.sum(F.when(F.col("power").isNotNull(), F.col("spent"))) / HOUR_US).alias("known_hours"),
        (F.coalesce(F.sum(F.when(F.col("power") <= 0, F.col("spent"))), F.lit(0)) / HOUR_US).alias("stopped_hours"),
        *more,
    )


def _production(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """:func:`_day_totals` of the days with some known time, with their date and capacity factor."""
    nominal = lookup.select("turbine_id", F.col("nominal_power_kw").alias("nominal"))
    factor = F.when(F.col("nominal") > 0, F.col("energy_kwh") / (F.col("nominal") * F.col("known_hours")))
    return totals.where("known_hours is not null").join(nominal, "turbine_id", "left").select(
        "turbine_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "energy_kwh", "known_hours", "stopped_hours", factor.alias("capacity_factor")
    )


def daily_production(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Energy, known and stopped hours and capacity factor per turbine and UTC day.

    A reading's power holds until the turbine's next reading; time under an unknown power is left out, and
    time that crosses midnight is split.  ``lookup`` holds one row per turbine with ``nominal_power_kw``.
    """
    return _production(_day_totals(_by_day(held_power(readings).where("power is not null"))), lookup)


def refresh_production(report: DataFrame, merged: DataFrame, lookup: DataFrame, folder: str) -> DataFrame:
    """Write ``report``, an earlier :func:`daily_production`, corrected for the rows of ``merged`` with ``is_new``.

    A new reading ends the one before it and holds until the next, so every day from the one to the other is made anew; a
    day whose power is unknown by now is taken out.  All other rows stay as they are.  ``merged`` is read once: the days
    made anew, with their totals, are written to ``{folder}/touched``.  Returns the written report, ``{folder}/report``.
    """
    spark = merged.sparkSession
    totals = _day_totals(_by_day(held_power(merged, "is_new")), F.max("is_new").alias("is_new"))
    totals.where("is_new").drop("is_new").write.parquet(f"{folder}/touched")
    touched = spark.read.parquet(f"{folder}/touched")
    dates = touched.select("turbine_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"))
    report.join(dates, ["turbine_id", "day"], "left_anti").unionByName(_production(touched, lookup)).write.parquet(f"{folder}/report")
    return spark.read.schema(report.schema).parquet(f"{folder}/report")


def power_by_wind(readings: DataFrame, weather: DataFrame, daily: bool = False) -> DataFrame:
    """Per turbine and wind bin the number and sum of power readings with a wind observation of the last 3 hours.

    ``daily`` keeps the UTC days apart.
    """
    wind = nan_to_null("wind_speed_ms")
    observed = weather.where(wind.isNotNull()).groupBy("turbine_id", "observed_at").agg(F.max("wind_speed_ms").alias("wind_speed_ms"))
    known = readings.select("turbine_id", "timestamp", nan_to_null("output_power").alias("power")).where("power is not null")
    matched = asof_weather(known, observed, fields=["wind_speed_ms"])
    age = F.unix_micros("timestamp") - F.unix_micros("weather_observed_at")
    counted = matched.where(age <= WIND_MAX_AGE_S * 1_000_000).withColumn("bin", F.floor(F.col("wind_speed_ms") / WIND_BIN_MS))
    day = [utc_date(F.col("timestamp")).alias("day")] if daily else []
    return counted.groupBy("turbine_id", *day, "bin").agg(F.count("*").alias("n"), F.sum("power").alias("power"))


def registered_models(by_wind: DataFrame, turbines: DataFrame) -> DataFrame:
    """:func:`power_by_wind` once for each manufacturer and model the turbine is registered with."""
    return by_wind.join(turbines.where("model is not null").select("turbine_id", "manufacturer", "model").distinct(), "turbine_id")


def power_curves(by_model: DataFrame) -> DataFrame:
    """Mean power of each model per wind bin."""
    return by_model.groupBy("manufacturer", "model", "bin").agg((F.sum("power") / F.sum("n")).alias("curve_kw"), F.sum("n").alias("readings"))


def with_curve(by_model: DataFrame, curves: DataFrame) -> DataFrame:
    """Adds ``curve_kw``, what the model's curve gives for the wind bin."""
    keys = ("manufacturer", "model", "bin")
    side = curves.select("curve_kw", *[F.col(c).alias(f"_{c}") for c in keys])
    return by_model.join(side, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]).drop(*[f"_{c}" for c in keys])


def curve_deviation(by_model: DataFrame, curves: DataFrame) -> DataFrame:
    """Each turbine's mean power against what its model's curve gives for the same winds."""
    mean = with_curve(by_model, curves).groupBy("turbine_id", "manufacturer", "model").agg(
        F.sum("n").alias("readings"), (F.sum("power") / F.sum("n")).alias("mean_power_kw"), (F.sum(F.col("n") * F.col("curve_kw")) / F.sum("n")).alias("expected_power_kw")
    )
    return mean.withColumn("power_ratio", F.when(F.col("expected_power_kw") > 0, F.col("mean_power_kw") / F.col("expected_power_kw")))


def maintenance_effect(daily_by_model: DataFrame, curves: DataFrame, maintenance: DataFrame, days: int = 7) -> DataFrame:
    """Each maintenance with the turbine's power against its model's curve in the ``days`` before and after its date.

    ``daily_by_model`` is :func:`power_by_wind` kept by day, with models.  The date itself counts for neither side, a
    day near several maintenances for each.  A ratio is NULL without readings or where no power was expected.
    """
    expected = F.sum(F.col("n") * F.col("curve_kw")).alias("expected")
    by_day = with_curve(daily_by_model, curves).groupBy("turbine_id", "manufacturer", "model", "day").agg(F.sum("n").alias("n"), F.sum("power").alias("power"), expected)
    kept = latest_maintenance_per_day(maintenance).select("turbine_id", "last_maintenance_date", "_r.maintenance_id")
    offsets = F.explode(F.array(*(F.lit(d) for d in range(-days, days + 1) if d)))
    near = kept.withColumn("_offset", offsets).withColumn("day", F.date_add("last_maintenance_date", F.col("_offset")))
    sides = {"before": F.col("_offset") < 0, "after": F.col("_offset") > 0}
    sums = [F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}") for name, side in sides.items() for c in ("n", "power", "expected")]
    found = near.join(by_day, ["turbine_id", "day"]).groupBy("maintenance_id", "manufacturer", "model", "turbine_id", "last_maintenance_date").agg(*sums)
    ratios = {f"ratio_{name}": F.when(F.col(f"expected_{name}") > 0, F.col(f"power_{name}") / F.col(f"expected_{name}")) for name in sides}
    return found.withColumns(ratios).select(
        "maintenance_id", "manufacturer", "model", "turbine_id", "last_maintenance_date",
        *[F.coalesce(f"n_{name}", F.lit(0)).alias(f"readings_{name}") for name in sides], *ratios, (F.col("ratio_after") - F.col("ratio_before")).alias("ratio_change"),
    )


def downtime_episodes(readings: DataFrame, maintenance: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Longest runs of readings without production, with resumption and the maintenance records of their days.

    Runs are numbered by counting starts: within a turbine's time buckets first, then over the buckets.  The
    readings in order and the runs are written to the work folder, as both are needed twice.
    """
    folder = new_run_dir(readings.sparkSession, "downtime")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return readings.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")

    known = with_previous(readings.where(nan_to_null("output_power").isNotNull()), bucket_seconds)
    stopped = F.col("output_power") <= 0
    was_stopped = F.coalesce(F.col("_prev.k1") <= 0, F.lit(False))
    rows = known.select(*readings.columns, stopped.alias("_stopped"), was_stopped.alias("_was"), (stopped & ~was_stopped).cast("int").alias("_start"), F.floor(F.unix_micros("timestamp") / (bucket_seconds * 1_000_000)).alias("_bucket"))
    rows = written(rows, "rows")
    inside = Window.partitionBy("turbine_id", "_bucket").orderBy(*oldest_first(), F.desc("_start")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("turbine_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("turbine_id", "_bucket").agg(F.sum("_start").alias("_starts"))
    earlier = earlier.select("turbine_id", "_bucket", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_earlier"))
    numbered = rows.withColumn("_in", F.sum("_start").over(inside)).join(earlier, ["turbine_id", "_bucket"]).where("_stopped or _was")
    in_run = F.when(F.col("_stopped"), F.col("timestamp"))
    runs = numbered.groupBy("turbine_id", (F.col("_in") + F.col("_earlier")).alias("_run")).agg(
        F.min(in_run).alias("started_at"), F.max(in_run).alias("last_stopped_at"), F.min(F.when(~F.col("_stopped"), F.col("timestamp"))).alias("resumed_at"), F.count(in_run).alias("stopped_readings")
    )
    runs = written(runs, "runs")
    days = F.explode(F.sequence(utc_date(F.col("started_at")), utc_date(F.coalesce("resumed_at", "last_stopped_at")))).alias("day")
    done = maintenance.groupBy("turbine_id", F.col("last_maintenance_date").alias("day")).agg(F.count("*").alias("records"))
    found = runs.select("turbine_id", "_run", days).join(done, ["turbine_id", "day"]).groupBy("turbine_id", "_run").agg(F.sum("records").alias("records"))
    return runs.join(found, ["turbine_id", "_run"], "left").select(
        "turbine_id", "started_at", "last_stopped_at", "resumed_at", "stopped_readings", F.coalesce("records", F.lit(0)).cast("long").alias("maintenance_records")
    )


def _with_inputs(readings: DataFrame) -> DataFrame:
    """``_inputs``: the measures (-1 where unknown) and the power that voltage, current and power factor imply."""
    known: dict[str, Column] = {c: nan_to_null(c) for c in MODEL_INPUTS}
    implied = power_three_phase_kw(known["voltage"], known["current"], known["power_factor"])
    columns = {f"_in_{c}": F.coalesce(x, F.lit(-1.0)) for c, x in (known | {"implied": implied}).items()}
    return VectorAssembler(inputCols=list(columns), outputCol="_inputs").transform(readings.withColumns(columns)).drop(*columns)


def expected_power(readings: DataFrame, learn_before: dt.datetime, seed: int = 42) -> DataFrame:
    """Readings from ``learn_before`` on with the power that a forest learned from earlier ones expects.

    Unknown inputs have a value of their own, so every reading gets an expectation.
    """
    split = F.lit(learn_before).cast("timestamp")
    rows = _with_inputs(readings.where("timestamp is not null"))
    past = rows.where((F.col("timestamp") < split) & nan_to_null("output_power").isNotNull())
    forest = RandomForestRegressor(featuresCol="_inputs", labelCol="output_power", predictionCol="expected_power_kw", numTrees=20, maxDepth=8, seed=seed)
    scored = forest.fit(past.select("_inputs", "output_power")).transform(rows.where(F.col("timestamp") >= split))
    return scored.select("turbine_id", "timestamp", "output_power", "expected_power_kw", (nan_to_null("output_power") - F.col("expected_power_kw")).alias("deviation_kw"))
