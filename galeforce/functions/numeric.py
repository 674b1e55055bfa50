"""Numeric helpers: NaN handling and rounding of the exact binary value.

Spark's ``round``/``bround`` on a double go through the double's shortest
decimal text, so ``round(2.675, 2)`` gives 2.68 although the stored binary
value is 2.67499999...  Telemetry metrics are specified against the exact
binary value with ties to even, which is what :func:`round_exact` computes.

Method: ``p = x * 10**d`` is the correctly rounded product.  Its exact
rounding error ``e`` is recovered with Dekker's split (Dekker, 1971): ``x`` is
cut into a 26-bit high part and a low part, and both partial products with the
small power of ten are exact.  Only when ``p`` lands exactly halfway between two
integers does ``e`` matter: its sign says on which side the true product lies;
a zero error is a real tie and goes to the even neighbour (``rint``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: the splitting constant for IEEE doubles (53-bit significand).
_SPLITTER = 134217729.0


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def round_exact(x: Column, digits: int) -> Column:
    """Round the exact binary value of ``x`` to ``digits`` decimals, ties to even.

    ``x`` is referenced several times; pass a column reference, not a costly expression.
    NULL stays NULL; NaN propagates (convert it first where it means missing).
    """
    scale = float(10**digits)
    m = F.lit(scale)
    p = x * m
    if digits == 0:
        return F.rint(x)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * m - p) + lo * m
    nudge = F.when(p - F.floor(p) == F.lit(0.5), F.signum(err) * F.lit(0.25)).otherwise(F.lit(0.0))
    return F.rint(p + nudge) / m


def round2(x: Column) -> Column:
    """:func:`round_exact` to two decimals."""
    return round_exact(x, 2)
