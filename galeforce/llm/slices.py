"""Documents packed into numbered slices, stored once, so that later steps can send answers back to them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from galeforce.llm.texts import SLICE_BYTES, text_slices


def pack_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.compress(sink.getvalue(), 3)


def unpack_rows(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(data)).read_next_batch()


def write_slices(docs: DataFrame, path: str, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with all columns as rows of ``slice`` (its number), ``size`` (bytes of text) and ``rows`` (packed)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, part in enumerate(text_slices(batches, max_bytes=max_bytes)):
            size = pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            number = (TaskContext.get().partitionId() << 32) + n
            yield pa.record_batch([pa.array([number]), pa.array([size]), pa.array([pack_rows(part)])], ["slice", "size", "rows"])

    schema = "slice long, size long, rows binary"
    docs.mapInArrow(pack, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
