"""Streams equal their batch counterparts and survive a restart from the checkpoint."""

import os
import time

import pytest
from pyspark.sql import functions as F

from galeforce import config
from galeforce.plans import messages as msg
from galeforce.schemas import MESSAGES
from galeforce.sources.messages import decode_messages
from galeforce.sources.tables import Tables
from galeforce.streaming import enrich, ingest, step_checks


def _split_feed(spark, odd, folder, parts):
    msgs = Tables(spark, odd).messages.withColumn("_b", F.pmod(F.col("sequenceNumber"), F.lit(parts)))
    for i in range(parts):
        msgs.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
    return [os.path.join(folder, f"batch{i}") for i in range(parts)]


def _stream(spark, src):
    return spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)


def _copy_in(spark, part, src, name):
    spark.read.parquet(part).coalesce(1).write.parquet(os.path.join(src, name))


def test_ingest_restart_neither_loses_nor_repeats(spark, odd, scratch_dir):
    parts = _split_feed(spark, odd, os.path.join(scratch_dir, "parts"), 4)
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    for i in (0, 1):
        _copy_in(spark, parts[i], src, f"f{i}")
    ingest.start_ingest(_stream(spark, src), f"{out}/decoded", f"{out}/quarantine", f"{out}/cp").awaitTermination()
    for i in (2, 3):
        _copy_in(spark, parts[i], src, f"f{i}")
    ingest.start_ingest(_stream(spark, src), f"{out}/decoded", f"{out}/quarantine", f"{out}/cp").awaitTermination()
    got = ingest.read_decoded(spark, f"{out}/decoded")
    want = decode_messages(Tables(spark, odd).messages)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert ingest.read_quarantine(spark, f"{out}/quarantine").count() == want.where("is_corrupt").count()


def test_stream_enrich_equals_batch(spark, odd, scratch_dir):
    parts = _split_feed(spark, odd, os.path.join(scratch_dir, "parts"), 3)
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    for i, p in enumerate(parts):
        _copy_in(spark, p, src, f"f{i}")
    t = Tables(spark, odd)
    enrich.start_enrich(_stream(spark, src), t.turbines, out, f"{out}/cp").awaitTermination()
    enrich.start_enrich(_stream(spark, src), t.turbines, out, f"{out}/cp").awaitTermination()  # restart: nothing new
    got = enrich.read_table(spark, out)
    want = msg.basic_flat(msg.basic_records(decode_messages(t.messages, keep=["body"]), t.turbines, config.DEFAULT_RUN_TS).where(msg.is_complete()))
    open_cols = {"processing_timestamp", "partition_year", "partition_month", "partition_day"}
    keep = [c for c in want.columns if c not in open_cols]
    assert got.count() == want.count()
    assert got.select(*keep).exceptAll(want.select(*keep)).count() == 0


def _arrivals(spark, rows):
    """Made-up messages (turbine, minute of the event, power) in order of arrival, ten minutes apart."""
    import datetime as dt
    import json

    start = dt.datetime(2024, 3, 5)
    fields = [f.name for f in MESSAGES.fields]
    said = []
    for n, (turbine, minute, power) in enumerate(rows):
        body = json.dumps({"turbine_id": turbine, "timestamp": (start + dt.timedelta(minutes=minute)).isoformat(), "output_power": power})
        said.append({"partitionId": "0", "sequenceNumber": n, "enqueuedTimeUtc": start + dt.timedelta(minutes=10 * n), "body": body, "offset": "0"})
    return [spark.createDataFrame([tuple(row.get(f) for f in fields)], MESSAGES) for row in said]


@pytest.mark.parametrize("files_per_batch", [1, 2, 100])
def test_step_flags_do_not_depend_on_batches(spark, scratch_dir, files_per_batch):
    from galeforce.streaming.sources import stream_table

    feed = [("A", 1, 100.0), ("B", 1, 5.0), ("A", 2, 200.0), ("A", 1.5, 7.0), (None, 3, 1.0), ("A", 3, 201.0), ("B", 1, 5.0), ("A", 2.5, 9.0)]
    for n, part in enumerate(_arrivals(spark, feed)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        time.sleep(0.02)  # files are read in order of their modification time
    stream = stream_table(spark, f"{scratch_dir}/feed", "telemetry_messages", max_files_per_trigger=files_per_batch)
    step_checks.start_step_checks(stream, f"{scratch_dir}/out").awaitTermination()
    got = {(r.turbine_id, r.output_power, r.out_of_order, r.step_output_power, r.gap_seconds) for r in step_checks.read_step_checks(spark, f"{scratch_dir}/out").collect()}
    assert got == {
        ("A", 100.0, False, None, None), ("A", 200.0, False, True, 60.0), ("A", 7.0, True, None, None), ("A", 201.0, False, False, 60.0), ("A", 9.0, True, None, None),
        ("B", 5.0, False, None, None), ("B", 5.0, False, False, 0.0),
    }


def test_a_failed_table_write_fails_the_stream_and_a_restart_writes_all(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    t.messages.coalesce(1).write.parquet(f"{scratch_dir}/feed")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(out)
    with open(os.path.join(out, "table"), "w") as f:  # a file where the table's folder belongs
        f.write("in the way")

    def run():
        enrich.start_enrich(_stream(spark, f"{scratch_dir}/feed"), t.turbines, out, f"{scratch_dir}/checkpoint").awaitTermination()

    with pytest.raises(Exception, match="table"):
        run()
    os.remove(os.path.join(out, "table"))
    run()
    complete = decode_messages(t.messages).where(msg.is_complete()).count()
    assert enrich.read_table(spark, out).count() == complete


def test_byte_limit_splits_a_backlog_into_batches(spark, odd, scratch_dir):
    from galeforce.streaming.sources import stream_table

    parts = _split_feed(spark, odd, os.path.join(scratch_dir, "parts"), 3)
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"f{i}.parquet"))
    # A limit below one file's size admits one file per micro-batch.
    stream = stream_table(spark, src, "telemetry_messages", max_bytes_per_trigger=1)
    q = stream.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/cp").trigger(availableNow=True).start()
    q.awaitTermination()
    batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 3
    assert spark.read.parquet(f"{out}/rows").count() == Tables(spark, odd).messages.count()
