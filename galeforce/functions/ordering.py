"""Total orders over readings used by the window jobs.

Readings are ordered by time and then by every value column, so ties are only
possible between identical rows and every ranking is deterministic.  NaN is
ordered as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galeforce.functions.numeric import nan_to_null
from galeforce.schemas import MEASURES

TIE_BREAK_DOUBLES = [*MEASURES, "data_quality_score"]


def _tie_break_columns() -> list[Column]:
    return [nan_to_null(c) for c in TIE_BREAK_DOUBLES] + [F.col("sensor_status")]


def newest_first() -> list[Column]:
    """Time descending, then values descending; NULL (and NaN) last."""
    return [F.col("timestamp").desc_nulls_last()] + [c.desc_nulls_last() for c in _tie_break_columns()]


def oldest_first() -> list[Column]:
    """Time ascending, then values ascending; NULL (and NaN) first."""
    return [F.col("timestamp").asc_nulls_first()] + [c.asc_nulls_first() for c in _tie_break_columns()]


def key_order() -> list[Column]:
    """Turbine id, then :func:`oldest_first`."""
    return [F.col("turbine_id").asc_nulls_first()] + oldest_first()


def order_struct(*keep: str) -> Column:
    """A struct that compares like :func:`oldest_first` (struct fields order NULL first), with the columns ``keep`` at its end."""
    cols = [F.col("timestamp").alias("k0")] + [c.alias(f"k{i + 1}") for i, c in enumerate(_tie_break_columns())]
    return F.struct(*cols, *keep)
