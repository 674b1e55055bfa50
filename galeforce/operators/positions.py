"""Distributed 1-based positions in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted on the order keys; each row's
``monotonically_increasing_id`` then holds its partition number (upper bits) and
its rank inside the partition (lower 33 bits).  Per-partition row counts form a
table with one row per partition -- bounded by the partition count, so it is
safe to broadcast -- whose running sum gives each partition's offset.  The
numbered rows are written once and read twice: range bounds come from a sample,
and two samplings could put a row on either side of a border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.config import new_run_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (which must be a total order for stable results)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    path = f"{new_run_dir(df.sparkSession, 'positions')}/rows"
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part", "left").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("int")
    )
    return out.drop("_mid", "_part", "_local", "_offset")
