"""Seeded, partitioning-independent uniform noise.

``rand(seed)`` depends on how rows are split into partitions, so a retried task
or a different cluster size would change the output.  Here ``u`` is derived from
a 64-bit hash of the seed, a salt (usually the column name) and the row's own
key columns, so it is a pure function of the row: identical inputs always get
identical noise, in any partitioning, on any retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_MASK = (1 << 53) - 1
_TWO_POW_53 = float(1 << 53)


def uniform(seed: int, salt: str, *key: Column) -> Column:
    """A value in [0, 1) that is uniform over distinct (seed, salt, key) inputs."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *key)
    return h.bitwiseAND(F.lit(_MANTISSA_MASK)).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, salt: str, low: int, high: int, *key: Column) -> Column:
    """An integer drawn uniformly from ``[low, high]``."""
    span = high - low + 1
    return (F.floor(uniform(seed, salt, *key) * F.lit(float(span))) + F.lit(low)).cast("int")
