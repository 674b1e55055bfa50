"""Turbine ids that the register lacks, and the registered ids they were probably meant to be.

Two texts are one edit apart if they are equal after one character is taken out of either, or out of both at the
same place.  Both sides are filed under these shortened texts, so that equal keys find exactly the wanted pairs and
no id is compared with the whole register.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def comparable(turbine_id: Column) -> Column:
    """The id without spaces at its ends and with a-z as A-Z."""
    return F.translate(F.trim(turbine_id), string.ascii_lowercase, string.ascii_uppercase)


def _keys(text: Column, longer: str, shorter: str) -> Column:
    """The text whole, and without each of its characters, each key with the kind of pair that it finds.

    ``longer`` names the pairs in which this side has one character more, ``shorter`` those in which it has one less.
    """
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))

    def without(place: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))

    def key(kind: Column, rest: Column, edits: int) -> Column:
        return F.struct(kind.alias("kind"), rest.alias("rest"), F.lit(edits).alias("edits"))

    whole = F.array(key(F.lit("same"), text, 0), key(F.lit(shorter), text, 1))
    replaced = F.transform(places, lambda i: key(i.cast("string"), without(i), 1))
    return F.concat(whole, replaced, F.array_distinct(F.transform(places, lambda i: key(F.lit(longer), without(i), 1))))


def match_unknown_ids(uses: dict[str, DataFrame], registered: DataFrame) -> DataFrame:
    """Every ``turbine_id`` of ``uses`` that ``registered`` lacks, once for each registered id it was probably meant to be.

    Those are the ids that differ in case and outer spaces only or, if there are none, in one more character
    (``edit_distance`` 0 or 1); an id without any has one row with NULL.  One column per entry of ``uses`` counts
    the id's rows there.  NULL ids are left out.
    """
    named = [rows.where("turbine_id is not null").select("turbine_id", F.lit(name).alias("_use")) for name, rows in uses.items()]
    every = named[0]
    for rows in named[1:]:
        every = every.union(rows)
    known = registered.where("turbine_id is not null").select("turbine_id").distinct()
    counts = every.groupBy("turbine_id").agg(*[F.count_if(F.col("_use") == name).alias(name) for name in uses])
    unknown = counts.join(known, "turbine_id", "left_anti")

    asked = unknown.select("*", F.inline(_keys(comparable(F.col("turbine_id")), "cut", "grown")))
    filed = known.select(F.col("turbine_id").alias("suggested_turbine_id"), F.inline(_keys(comparable(F.col("turbine_id")), "grown", "cut")))
    pairs = asked.drop("edits").join(filed, ["kind", "rest"], "left")
    distances = pairs.groupBy("turbine_id", *uses, "suggested_turbine_id").agg(F.min("edits").alias("edit_distance"))
    nearest = F.rank().over(Window.partitionBy("turbine_id").orderBy(F.asc_nulls_last("edit_distance")))
    return distances.withColumn("_rank", nearest).where("_rank = 1").select("turbine_id", "suggested_turbine_id", "edit_distance", *uses)
