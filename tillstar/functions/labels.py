"""Label rules that classify a value into a named band.

The first matching rule wins and a NULL input always takes the last label,
as a SQL ``CASE WHEN`` does.  The label texts are part of the published
results and are kept exactly, including the misspelled top product tier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The highest product revenue tier.  "High-Perfomer" is the spelling of
# the published report; the corrected report uses "High-Performer".
HIGH_PERFORMER = "High-Perfomer"
HIGH_PERFORMER_CORRECTED = "High-Performer"

# Customer segments.
VIP = "VIP"
REGULAR = "Regular"
NEW = "New"

# Age bands of the customer report: upper-inclusive decades below 50.
AGE_UNDER_20 = "Under 20"
AGE_20S = "20-29"
AGE_30S = "30-39"
AGE_40S = "40-49"
AGE_50_PLUS = "50 and Above"

# Comparison labels of the performance analyses.
ABOVE_AVERAGE = "Above Average"
BELOW_AVERAGE = "Below Average"
AVERAGE = "Average"
INCREASE = "Increase"
DECREASE = "Decrease"
NO_CHANGE = "No Change"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sign_label(value: ColumnOrName, positive: str, negative: str, otherwise: str) -> Column:
    """``positive`` above zero, ``negative`` below zero, else ``otherwise``."""
    v = _col(value)
    return F.when(v > 0, positive).when(v < 0, negative).otherwise(otherwise)


def average_change(diff: ColumnOrName) -> Column:
    return sign_label(diff, ABOVE_AVERAGE, BELOW_AVERAGE, AVERAGE)


def year_change(diff: ColumnOrName) -> Column:
    return sign_label(diff, INCREASE, DECREASE, NO_CHANGE)


def cost_range(cost: ColumnOrName, bounds: tuple[int, int, int] = (100, 500, 1000)) -> Column:
    """Cost band: below the first bound, then two inclusive ranges, then above.

    With the default bounds: ``Below 100``, ``100-500`` (100 to 500),
    ``500-1000`` (above 500 up to 1000) and ``Above 1000`` (also NULL).
    """
    low, mid, high = bounds
    c = _col(cost)
    return (F.when(c < low, f"Below {low}")
            .when(c.between(low, mid), f"{low}-{mid}")
            .when(c.between(mid, high), f"{mid}-{high}")
            .otherwise(f"Above {high}"))


def customer_segment(lifespan_months: ColumnOrName, spend: ColumnOrName,
                     min_months: int = 12, vip_spend: int = 5000) -> Column:
    """``VIP`` for long-lived customers spending more than ``vip_spend``,
    ``Regular`` for other long-lived ones, ``New`` otherwise."""
    life, s = _col(lifespan_months), _col(spend)
    return (F.when((life >= min_months) & (s > vip_spend), VIP)
            .when((life >= min_months) & (s <= vip_spend), REGULAR)
            .otherwise(NEW))


def age_group(age: ColumnOrName) -> Column:
    a = _col(age)
    return (F.when(a < 20, AGE_UNDER_20)
            .when(a.between(20, 29), AGE_20S)
            .when(a.between(30, 39), AGE_30S)
            .when(a.between(40, 49), AGE_40S)
            .otherwise(AGE_50_PLUS))
