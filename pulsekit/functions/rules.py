"""Rule-based labels: lifecycle states and frequency/value segments.

Both are ordered ``CASE`` chains where the first matching rule wins.  The label
strings are output values and their numeric prefixes set report order, so they
are kept exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle state labels, in rule order: new, loyal, drifting, at risk,
# churned, won back, back from churn.
CURIOSO = "01-CURIOSO"
FIEL = "02-FIEL"
TURISTA = "03-TURISTA"
DESENCANTADA = "04-DESENCANTADA"
ZUMBI = "05-ZUMBI"
RECONQUISTADA = "02-RECONQUISTADA"
REBORN = "02-REBORN"

#: State labels with the short names used in share columns (``share_<name>``).
STATE_SHARES: list[tuple[str, str]] = [
    ("curioso", CURIOSO),
    ("fiel", FIEL),
    ("reconquistada", RECONQUISTADA),
    ("reborn", REBORN),
    ("turista", TURISTA),
    ("desencantada", DESENCANTADA),
    ("zumbi", ZUMBI),
]

# Frequency/value segment labels: low/mid/high value by low/high frequency.
LURKER = "00-LURKER"
PREGUICOSO = "01-PREGUIÇOSO"
POTENCIAL = "20-POTENCIAL"
INDECISO = "11-INDECISO"
ESFORCADO = "21-ESFORÇADO"
HYPER = "12-HYPER"
EFICIENTE = "22-EFICIENTE"


@dataclass(frozen=True)
class LifecycleThresholds:
    """Day bounds of the lifecycle rules (inclusive)."""

    new_max_days: int = 7
    active_max_days: int = 7
    loyal_max_gap: int = 14
    drifting_max_days: int = 14
    at_risk_max_days: int = 28
    won_back_min_gap: int = 15
    won_back_max_gap: int = 27
    reborn_min_gap: int = 29


@dataclass(frozen=True)
class SegmentThresholds:
    """Bounds of the frequency/value grid."""

    high_value: int = 1500
    mid_value: int = 750
    high_frequency_min: int = 11
    low_frequency_max: int = 4


def lifecycle_state_expr(days_since_first: Column, days_since_last: Column,
                         days_since_previous: Column,
                         t: LifecycleThresholds = LifecycleThresholds()) -> Column:
    """State from recency and the last gap; NULL when no rule holds.

    ``gap = days_since_previous - days_since_last``; a NULL gap (one active
    day) satisfies no gap rule.  With the defaults a returning customer whose
    gap is exactly 28 days is unclassified.
    """
    gap = days_since_previous - days_since_last
    recent = days_since_last <= t.active_max_days
    return (
        F.when(days_since_first <= t.new_max_days, F.lit(CURIOSO))
        .when(recent & (gap <= t.loyal_max_gap), F.lit(FIEL))
        .when(days_since_last.between(t.active_max_days + 1, t.drifting_max_days), F.lit(TURISTA))
        .when(days_since_last.between(t.drifting_max_days + 1, t.at_risk_max_days), F.lit(DESENCANTADA))
        .when(days_since_last > t.at_risk_max_days, F.lit(ZUMBI))
        .when(recent & gap.between(t.won_back_min_gap, t.won_back_max_gap), F.lit(RECONQUISTADA))
        .when(recent & (gap >= t.reborn_min_gap), F.lit(REBORN))
    )


def segment_expr(frequency: Column, value: Column,
                 t: SegmentThresholds = SegmentThresholds()) -> Column:
    """Segment of a (frequency, value) pair; NULL when both are NULL."""
    high_f = frequency >= t.high_frequency_min
    return (
        F.when(frequency.isNull(), F.lit(None).cast("string"))
        .when((value >= t.high_value) & ~high_f, F.lit(HYPER))
        .when(value >= t.high_value, F.lit(EFICIENTE))
        .when((value >= t.mid_value) & ~high_f, F.lit(INDECISO))
        .when(value >= t.mid_value, F.lit(ESFORCADO))
        .when(frequency <= t.low_frequency_max, F.lit(LURKER))
        .when(~high_f, F.lit(PREGUICOSO))
        .otherwise(F.lit(POTENCIAL))
    )
