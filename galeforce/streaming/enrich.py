"""Streaming enrichment: the message stream joined to the static turbine register.

The decode, the stream-static lookup join and the metrics run in the
streaming plan; each micro-batch is then stamped with its own processing time
and written to both the 27-column table and the dead-letter archive under a
``batch_id=<n>`` folder (overwrite), so a replayed batch replaces its output.
The static side is the small turbine lookup, read once per micro-batch plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from galeforce import config
from galeforce.plans import messages as msg
from galeforce.sinks import writers
from galeforce.sources.messages import decode_messages


def enriched_stream(messages: DataFrame, turbines: DataFrame) -> DataFrame:
    """Decoded, turbine-enriched rows of a message stream (provenance still unset)."""
    decoded = decode_messages(messages, keep=["body"])
    return msg.basic_enrich(decoded, turbines)


def _write_batch(batch: DataFrame, batch_id: int, out_dir: str, version: str) -> None:
    run_ts = dt.datetime.now(dt.timezone.utc)
    rows = msg.stamp_basic(batch, run_ts, version)
    outcomes = writers.dead_letter_sink(
        rows,
        msg.is_complete(),
        msg.basic_flat,
        msg.dead_letters,
        f"{out_dir}/table/batch_id={batch_id}",
        f"{out_dir}/dead_letters/batch_id={batch_id}",
        msg._run_parts(run_ts),
        mode="overwrite",
    )
    writers.require_written(outcomes)  # the batch then fails, and a restart writes it again


def start_enrich(messages: DataFrame, turbines: DataFrame, out_dir: str, checkpoint: str, version: str = config.ENRICHMENT_VERSION, trigger: dict | None = None):
    """Start the enrichment query; returns the ``StreamingQuery``."""
    stream = enriched_stream(messages, turbines)
    writer = stream.writeStream.foreachBatch(lambda b, i: _write_batch(b, i, out_dir, version)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/table").drop("batch_id")
