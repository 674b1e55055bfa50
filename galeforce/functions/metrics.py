"""Derived power metrics of a reading, as Column expressions.

Each metric is NULL exactly when one of its own inputs is NULL, so a missing
nominal power does not hide the operational status or the calculated power.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galeforce.functions.numeric import round_exact, round2

# Power factor of a balanced three-phase system: the constant sqrt(3) as used for calculated power.
THREE_PHASE_FACTOR = 1.732
# Output power (kW) above which a turbine counts as generating.
GENERATING_THRESHOLD_KW = 100.0


def efficiency_percent(power: Column, nominal_kw: Column) -> Column:
    """Output power as a percentage of nominal power, rounded to two decimals.

    0.0 when the nominal power is zero or negative; not capped at 100.
    """
    ratio = power / nominal_kw.cast("double") * F.lit(100.0)
    return (
        F.when(nominal_kw > 0, round2(ratio))
        .when(nominal_kw <= 0, F.when(power.isNotNull(), F.lit(0.0)))
    )


def operational_status(power: Column) -> Column:
    """``generating`` above 100 kW, ``low_generation`` above 0, ``stopped`` otherwise."""
    return (
        F.when(power > GENERATING_THRESHOLD_KW, F.lit("generating"))
        .when(power > 0, F.lit("low_generation"))
        .when(power <= 0, F.lit("stopped"))
    )


def power_single_phase_kw(voltage: Column, current: Column, pf: Column) -> Column:
    """``V * I * pf / 1000`` rounded to two decimals."""
    return round2(voltage * current * pf / F.lit(1000.0))


def power_three_phase_kw(voltage: Column, current: Column, pf: Column) -> Column:
    """``V * I * pf * 1.732 / 1000`` rounded to two decimals."""
    return round2(voltage * current * pf * F.lit(THREE_PHASE_FACTOR) / F.lit(1000.0))


def implied_current(power: Column, voltage: Column, pf: Column) -> Column:
    """Current (A) implied by power (kW), voltage and power factor on a three-phase line.

    Defined only when all three inputs are positive.
    """
    ok = (power > 0) & (voltage > 0) & (pf > 0)
    return F.when(ok, power * F.lit(1000.0) / (voltage * pf * F.lit(THREE_PHASE_FACTOR)))


def blended_current(implied: Column, reported: Column) -> Column:
    """Mean of the implied and the reported current, to one decimal."""
    return round_exact((implied + reported) / F.lit(2.0), 1)


def quality_score(*required: Column) -> Column:
    """1.0 less 0.2 per missing required field, to two decimals, within [0, 1]."""
    missing = sum((F.when(c.isNull(), 1).otherwise(0) for c in required), F.lit(0))
    raw = F.lit(1.0) - missing.cast("double") * F.lit(0.2)
    return F.least(F.greatest(round2(raw), F.lit(0.0)), F.lit(1.0))


def missing_count(*required: Column) -> Column:
    """How many of the given fields are NULL."""
    return sum((F.when(c.isNull(), 1).otherwise(0) for c in required), F.lit(0)).cast("int")
