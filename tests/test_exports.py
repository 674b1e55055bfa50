"""Export layouts, sinks with injected failures, and dimension snapshots."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from galeforce import config, jobs
from galeforce.operators import records
from galeforce.plans import exports
from galeforce.plans.snapshots import refresh_dimension_snapshots
from galeforce.sinks import writers
from galeforce.sources.files import table_file_inventory
from galeforce.sources.snapshots import read_dimension_snapshots
from galeforce.sources.tables import Tables

FULL_TAIL = ["partition_turbine", "turbine_name", "location_lat", "location_lng", "manufacturer", "model", "nominal_power_kw",
             "installation_date", "turbine_status", "efficiency_percent", "operational_status", "calculated_power_kw"]
HEAD = ["record_id", "turbine_id", "timestamp", "processing_timestamp", "output_power", "rotor_rpm", "max_power_limit", "voltage",
        "current", "power_factor", "partition_year", "partition_month", "partition_day"]


def _sorted(frame):
    return sorted(map(repr, frame.collect()))


def test_layout_widths_and_order(spark, odd):
    full = jobs.export_latest_full(spark, odd)
    varied = jobs.export_latest_varied(spark, odd)
    basic = jobs.enrich_messages_basic(spark, odd)
    assert len(full.columns) == 47 and len(varied.columns) == 45 and len(basic.columns) == 27
    assert full.columns[:25] == HEAD + FULL_TAIL
    assert full.columns[-4:] == ["sensor_count", "has_environmental_data", "has_maintenance_data", "record_version"]
    assert varied.columns[-2:] == ["record_version", "has_time_variation"]
    assert full.where(F.col("record_version") != "8.0").count() == 0


def test_exports_cover_registered_turbines_once_per_rank(spark, odd):
    cov = jobs.turbine_data_coverage(spark, odd)
    with_data = cov.where("has_data").count()
    full = jobs.export_latest_full(spark, odd)
    assert full.count() == with_data
    assert full.join(cov.where("has_data"), "turbine_id", "left_anti").count() == 0
    varied = jobs.export_latest_varied(spark, odd)
    expect = cov.select("turbine_id", F.least(F.col("reading_count"), F.lit(12)).alias("n")).agg(F.sum("n")).head()[0]
    assert varied.count() == expect
    assert varied.where("has_time_variation").count() == expect


def test_nest_then_flatten_keeps_values(spark, odd):
    t = Tables(spark, odd)
    view, _ = exports.latest_view(t.readings, t.turbines, t.weather, t.maintenance, 3, exports.Labels())
    rows = exports.enriched_records(view, "full", config.DEFAULT_RUN_TS, sensor_maps=None)
    flat = records.flatten_record(records.nest_for_export(rows, "full"), "full")
    direct = rows.select(
        "record_id", "turbine_id", "output_power", F.col("location_name").alias("turbine_name"), "wind_speed_ms", "technician_name",
        "calculated_power_kw",
    )
    assert flat.select(*direct.columns).exceptAll(direct).count() == 0


def test_defaults_fill_every_value(spark, odd):
    filled = jobs.fill_view_defaults(spark, odd)
    non_date = [c for c, t in filled.dtypes if t not in ("date",)]
    assert filled.where(F.greatest(*[F.col(c).isNull() for c in non_date])).count() == 0
    assert "current" in filled.columns and "current_amperage" not in filled.columns


@pytest.mark.parametrize(
    ("profile", "missing", "garbled"),
    [
        ("full", ("Regular maintenance completed successfully", "Technician_{}"), ("Maintenance completed successfully", "Technician_{}")),
        ("varied", ("Regular maintenance completed", "Tech_{}"), ("?? ?? no", "????")),
    ],
)
def test_missing_text_and_ids_in_flat_layouts(spark, profile, missing, garbled):
    from galeforce.schemas import ENRICHED_VIEW

    at = dt.datetime(2024, 3, 1, 12)
    # Notes and names are made up for the test: unmatched, garbled and whole.
    rows = [("T1", None, None), ("T2", "?? ?? no", "????"), ("T3", "Öl gewechselt", "Ada"), (None, None, None)]
    view = spark.createDataFrame([{"turbine_id": i, "timestamp": at, "maintenance_notes": n, "technician_name": t} for i, n, t in rows], ENRICHED_VIEW)
    flat = records.flatten_record(records.nest_for_export(exports.enriched_records(view, profile, config.DEFAULT_RUN_TS), profile), profile)
    got = {r.turbine_id: (r.maintenance_notes, r.technician_name, r.partition_turbine, r.record_id.split("_")[0]) for r in flat.collect()}

    def stored(text, turbine):
        return text[0], text[1].format(turbine[-1]), turbine, turbine

    assert got == {"T1": stored(missing, "T1"), "T2": stored(garbled, "T2"), "T3": ("Öl gewechselt", "Ada", "T3", "T3"), "unknown": stored(missing, "unknown")}


def test_full_layout_counts_sensors_without_their_maps(spark):
    from galeforce.operators import dimensions
    from galeforce.schemas import ENRICHED_VIEW, TABLES

    types = spark.createDataFrame([{"sensor_type_id": i, "parameter_name": p, "sensor_name": p} for i, p in [(1, "voltage"), (2, "current"), (3, "voltage")]], TABLES["sensor_types"])
    links = spark.createDataFrame([{"turbine_sensor_id": i, "turbine_id": t, "sensor_type_id": s} for i, t, s in [(1, "T1", 1), (2, "T1", 2), (3, "T1", 3), (4, "T1", 9), (5, "T2", 2)]], TABLES["turbine_sensors"])
    view = spark.createDataFrame([{"turbine_id": t} for t in ("T1", "T1", "T2", "T3", None)], ENRICHED_VIEW)
    rows = exports.enriched_records(view, "full", config.DEFAULT_RUN_TS, sensor_maps=dimensions.sensor_map_by_turbine(links, types))
    flat = records.flatten_record(records.nest_for_export(rows, "full"), "full")
    assert sorted((r.turbine_id, r.sensor_count) for r in flat.collect()) == [("T1", 2), ("T1", 2), ("T2", 1), ("T3", 0), ("unknown", 0)]
    assert "collect_list" not in flat._jdf.queryExecution().executedPlan().toString()


def test_flat_layouts_are_shaped_from_one_view(spark, odd, monkeypatch):
    built, build = [], jobs.ev.build_enriched_view
    monkeypatch.setattr(jobs.ev, "build_enriched_view", lambda *tables: built.append(tables) or build(*tables))
    full = jobs.flatten_export_layouts(spark, odd)
    assert len(built) == 1
    assert full.count() == Tables(spark, odd).readings.count()
    varied = spark.read.parquet(full.inputFiles()[0].rsplit("/", 2)[0] + "/varied")
    assert _sorted(varied) == _sorted(jobs.flatten_export_layouts_varied(spark, odd))


def test_dual_sink_reports_a_failed_sink_and_writes_the_other(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    nested = jobs._basic_nested(t)
    blocker = os.path.join(scratch_dir, "table")
    with open(blocker, "w") as f:
        f.write("not a folder")  # a file where the table folder should be makes the append fail
    p = F.col("_part")
    parts = writers.parts_from_values(p["partition_year"], p["partition_month"], p["partition_day"], p["partition_turbine"])
    out = writers.dual_sink(nested, lambda b: records.flatten_record(b, "basic"), blocker, os.path.join(scratch_dir, "archive"), parts, archive_drop=["_part"])
    status = {o.sink: o for o in out}
    assert not status["table"].ok and status["archive"].ok
    assert status["archive"].rows == t.readings.count()
    assert spark.read.json(os.path.join(scratch_dir, "archive")).count() == t.readings.count()


def test_failed_append_archives_the_whole_batch(spark, odd, scratch_dir):
    from galeforce.plans import messages as msg

    t = Tables(spark, odd)
    blocker = os.path.join(scratch_dir, "table")
    with open(blocker, "w") as f:
        f.write("not a folder")  # forces the table append to fail
    from galeforce.sources.messages import decode_messages

    rows = msg.basic_records(decode_messages(t.messages, keep=["body"]), t.turbines, config.DEFAULT_RUN_TS)
    out = writers.dead_letter_sink(rows, msg.is_complete(), msg.basic_flat, msg.dead_letters, blocker,
                                   os.path.join(scratch_dir, "dead"), msg._run_parts(config.DEFAULT_RUN_TS))
    assert not out[0].ok and out[1].ok and out[1].rows == t.messages.count()


def test_archive_folders_and_round_trip(spark, odd):
    back = jobs.archive_records_json(spark, odd)
    assert back.count() == Tables(spark, odd).readings.count()
    months = {r.month for r in back.select("month").distinct().collect()}
    assert all(len(m) == 2 for m in months)
    src = Tables(spark, odd).readings.select("turbine_id", "timestamp")
    assert back.select("turbine_id", "timestamp").exceptAll(src).count() == 0


def test_archive_is_compressed_and_counts_as_json(spark, scratch_dir):
    docs = spark.range(5000).select(F.lit("A").alias("turbine_id"), F.lit(None).cast("double").alias("a_long_field_name"), "id")
    parts = writers.parts_from_values(F.lit(2024), F.lit(3), F.lit(5), F.col("turbine_id"))
    assert writers.archive_json(docs, scratch_dir, parts) == 5000
    files = table_file_inventory(spark, scratch_dir).collect()
    assert {f.file_class for f in files} == {"json"}
    assert sum(f.size_bytes for f in files) < 5000 * len('{"turbine_id":"A","a_long_field_name":null,"id":1}') / 5
    assert writers.read_archive(spark, scratch_dir, docs.schema).select(*docs.columns).exceptAll(docs).count() == 0


def test_many_small_archive_folders_cost_one_file_each_and_few_tasks(spark, scratch_dir):
    tasks = 4 * spark.sparkContext.defaultParallelism
    turbines = max(tasks, 32) + 8
    docs = spark.range(turbines).select(F.col("id").cast("string").alias("turbine_id"), "id")
    archive = os.path.join(scratch_dir, "archive")
    assert writers.archive_json(docs, archive, writers.parts_from_values(F.lit(2024), F.lit(3), F.lit(5), F.col("turbine_id"))) == turbines
    day = os.path.join(archive, "year=2024", "month=03", "day=05")
    assert [len(os.listdir(os.path.join(day, f))) for f in os.listdir(day)] == [1] * turbines
    usual, context = spark.conf.get(writers.LISTING_TASKS), spark.sparkContext
    context.setJobGroup(archive, "listing the archive")
    try:
        back = writers.read_archive(spark, archive, docs.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(archive) for s in status.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= tasks
    assert spark.conf.get(writers.LISTING_TASKS) == usual
    assert back.where("turbine_id = turbine and day = '05'").count() == turbines


def test_snapshots_rerun_and_failure(spark, odd, scratch_dir):
    folder = os.path.join(scratch_dir, "snap")
    first = {r.snapshot: r.row_count for r in refresh_dimension_snapshots(spark, odd, folder).collect()}
    second = {r.snapshot: r.row_count for r in refresh_dimension_snapshots(spark, odd, folder).collect()}
    assert first == second and len(first) == 6
    assert first["turbines_lookup"] == jobs.turbine_lookup(spark, odd).count()
    assert first["turbine_sensors_all"] == jobs.sensor_assignments(spark, odd).count()
    lookups, err = read_dimension_snapshots(spark, folder)
    assert err is None and lookups["turbines_lookup"].count() == first["turbines_lookup"]
    with open(os.path.join(folder, "sensors_lookup", "data", "part-extra.json"), "w") as f:
        f.write('{"sensor_type_id": 999}\n')  # an extra row the manifest does not count
    lookups, err = read_dimension_snapshots(spark, folder)
    assert err and all(df.count() == 0 for df in lookups.values())


def test_loaded_snapshots_outlive_a_refresh(spark, odd, sf0001):
    first = jobs.read_dimension_snapshots(spark, odd)
    before = first.count()
    other = jobs.read_dimension_snapshots(spark, sf0001)
    jobs.refresh_dimension_snapshots(spark, odd)
    assert first.count() == before and other.count() != before


def test_missing_table_stops_snapshots_before_writing(spark, scratch_dir):
    with pytest.raises(LookupError):
        refresh_dimension_snapshots(spark, scratch_dir, os.path.join(scratch_dir, "out"))
    assert not os.path.exists(os.path.join(scratch_dir, "out"))


def test_clean_profile_overwrites_text_and_keeps_partition_metadata(spark, odd):
    docs = jobs.export_latest_clean(spark, odd)
    assert {"sensor_metadata", "_delta_metadata", "environmental_data", "maintenance_data"} <= set(docs.columns)
    notes = {r[0] for r in docs.select("maintenance_data.maintenance_notes").distinct().collect()}
    assert notes == {"Regular maintenance completed successfully"}
    techs = docs.select("turbine_id", "maintenance_data.technician_name").collect()
    assert all(r.technician_name == "Technician_" + r.turbine_id[-1] for r in techs)
    meta = docs.select("_delta_metadata.*").collect()
    assert all(m.file_format == "json" and m.partition_turbine for m in meta)


def test_varied_profile_stays_within_noise_and_time_bounds(spark, odd):
    t = Tables(spark, odd)
    res = exports.export_latest("varied", t.readings, t.turbines, t.weather, t.maintenance,
                                config.new_run_dir(spark, "varied_test"), n=12)
    varied = spark.read.parquet(res.table_path)
    view, _ = exports.latest_view(t.readings, t.turbines, t.weather, t.maintenance, 12, exports.Labels())
    base = records.fill_view_defaults(view, config.DEFAULT_RUN_TS).select(
        "turbine_id", "rank", F.col("output_power").alias("p0"), F.col("power_factor").alias("pf0"))
    pos = jobs.distinct_turbine_ids(spark, odd)
    j = varied.join(pos, "turbine_id")
    lo = config.DEFAULT_RUN_TS.replace(tzinfo=None)
    start = F.lit(lo).cast("timestamp") - F.expr("INTERVAL 3 HOURS") + F.expr("INTERVAL 30 MINUTES") * (F.col("position") - 1)
    assert j.where((F.col("timestamp") < start - F.expr("INTERVAL 2 MINUTES"))
                   | (F.col("timestamp") > start + F.expr("INTERVAL 110 MINUTES") + F.expr("INTERVAL 179 SECONDS"))).count() == 0
    per_turbine = base.groupBy("turbine_id").agg(F.max(F.abs("p0")).alias("pmax"))
    chk = varied.join(per_turbine, "turbine_id")
    assert chk.where(F.abs("output_power") > F.col("pmax") * 1.1 + 0.005).count() == 0
    assert res.report.where("turbine_id is null").head().records == varied.count()


def test_inspection_counts_equal_reported_counts(spark, odd):
    from galeforce.plans.inspect import inspect_table

    res = jobs._export(spark, odd, "full", 1)
    summary = inspect_table(spark, res.table_path)
    seen = {r.name: int(r.value) for r in summary.where("section = 'turbine'").collect()}
    reported = {r.turbine_id: r.records for r in res.report.where("turbine_id is not null and records > 0").collect()}
    assert seen == reported
    sections = {r.section for r in summary.select("section").distinct().collect()}
    assert {"file", "class", "turbine", "column", "preview"} <= sections


def test_commit_log_actions_are_rows_with_versions(spark, scratch_dir):
    import json as _json

    from galeforce.sources.files import read_commit_log

    log = os.path.join(scratch_dir, "t", "_delta_log")
    os.makedirs(log)
    # Made-up two-commit log for the test.
    commits = [
        [{"commitInfo": {"operation": "WRITE"}}, {"metaData": {"id": "x"}}, {"add": {"path": "a.parquet", "size": 10}}],
        [{"commitInfo": {"operation": "WRITE"}}, {"add": {"path": "b.parquet", "size": 20}}],
    ]
    for v, actions in enumerate(commits):
        with open(os.path.join(log, f"{v:020d}.json"), "w") as f:
            f.write("\n".join(_json.dumps(a) for a in actions) + "\n")
    rows = read_commit_log(spark, os.path.join(scratch_dir, "t")).orderBy("version", "action").collect()
    assert [(r.version, r.action) for r in rows] == [(0, "add"), (0, "commitInfo"), (0, "metaData"), (1, "add"), (1, "commitInfo")]
