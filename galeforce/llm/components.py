"""Connected components of a link table, by joins alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (columns ``a``, ``b``).

    Alternates two steps that hang a node's neighbours on its smallest one: first the larger
    neighbours, then the smaller.  Long chains shrink by half or more each time.  Every turn is written
    under ``folder``, so a lost executor never costs more than one turn.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    seen = None
    for turn in range(1000):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = larger.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("m"))
        smaller = hung.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b")))
        path = os.path.join(folder, f"components-{turn}")
        smaller.where("a <> b").distinct().write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
