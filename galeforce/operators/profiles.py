"""Profiles of a table's columns per day, kept as mergeable summaries, and those of longer periods made from them.

A stored day holds counts, extremes and two sketches per column: one of its different values and one of their
ranks.  A week or the whole time is a merge of stored days, so old readings are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.functions.numeric import nan_to_null
from galeforce.functions.timefmt import utc_date

# Sketch sizes: distinct values within about 3%, ranks within about 0.3%, each in 99 of 100 cases.
DISTINCT_LOG_SIZE = 14
RANK_SIZE = 1000


def _summary(name: str, kind: str) -> Column:
    """What is kept of one column of one day."""
    value = nan_to_null(name) if kind == "double" else F.col(name)
    number = value if kind == "double" else F.lit(None).cast("double")
    exact = value if kind == "string" else F.xxhash64(value)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(value.isNull()).alias("missing"),
        F.hll_sketch_agg(F.when(value.isNotNull(), exact), F.lit(DISTINCT_LOG_SIZE)).alias("values"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.kll_sketch_agg_double(number, F.lit(RANK_SIZE)).alias("ranks"),
    )


def daily_summaries(rows: DataFrame, time: str = "timestamp") -> DataFrame:
    """One row per UTC day and column of ``rows``; rows without a time have a NULL day.  NaN counts as missing."""
    columns = [_summary(name, kind) for name, kind in rows.dtypes]
    days = rows.withColumn("_day", utc_date(F.col(time))).groupBy(F.col("_day").alias("day"))
    return days.agg(F.count("*").alias("row_count"), F.array(*columns).alias("_columns")).select("day", "row_count", F.inline("_columns"))


def profile_periods(daily: DataFrame) -> DataFrame:
    """Profiles per day, week (from Monday) and overall, from :func:`daily_summaries`.

    Rows without a time count overall only.  ``median_value`` is one of the column's values, near the middle by rank.
    """
    def period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))

    dated = F.array(period("day", F.col("day")), period("week", F.date_trunc("week", "day")), period("all", F.lit(None)))
    periods = F.when(F.col("day").isNotNull(), dated).otherwise(F.array(period("all", F.lit(None))))
    merged = daily.select("*", F.inline(periods)).groupBy("period", "period_start", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("ranks").alias("_ranks"),
    )
    median = F.when(F.col("min_value").isNotNull(), F.kll_sketch_get_quantile_double("_ranks", F.lit(0.5)))
    return merged.withColumn("median_value", median).drop("_ranks")
