"""Exact integer arithmetic for averages, ratios and percentages.

Doubles are not used where a rounded decimal result is printed: a ratio
such as 23/160 = 14.375 must round to 14.38, which a double quotient can
miss.  Everything here is integral arithmetic on built-in expressions
(``div`` is Spark's truncating integral division).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wide(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def int_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer division truncating toward zero, as bigint.

    NULL when an input is NULL or the divisor is 0, so one group without a
    divisor cannot fail a whole job.
    """
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, F.call_function("div", n.cast("bigint"), d.cast("bigint")))


def round_half_away(numerator: ColumnOrName, denominator: ColumnOrName,
                    scale: int = 0) -> Column:
    """``numerator / denominator`` rounded to ``scale`` decimals, halves away
    from zero, returned as the integer count of ``10**-scale`` units.

    Exact for any bigint inputs; NULL when the divisor is 0 or an input is
    NULL.
    """
    n, d = _wide(_col(numerator)), _wide(_col(denominator))
    unit = F.lit(10 ** scale).cast("decimal(38,0)")
    # round(|n| * unit / |d|), halves up  ==  (2 |n| unit + |d|) div (2 |d|)
    twice = F.abs(n) * unit * 2 + F.abs(d)
    magnitude = F.call_function("div", twice, F.abs(d) * 2)
    sign = (F.signum(n) * F.signum(d)).cast("bigint")
    return F.when(d != 0, magnitude * sign)


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Mean rounded to a whole number, halves away from zero, as bigint."""
    return round_half_away(total, count, 0)


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Share as text with two decimals and a percent sign, e.g. ``12.50%``.

    ``100 * part / whole`` rounded exactly, halves away from zero.  A NULL
    part or whole, or a zero whole, gives just ``%``: the number is absent
    and the sign is still appended, as string concatenation that skips NULLs
    does.
    """
    hundredths = round_half_away(F.lit(100) * _wide(_col(part)), _col(whole), 2)
    magnitude = F.abs(hundredths)
    number = F.concat(
        F.when(hundredths < 0, F.lit("-")).otherwise(F.lit("")),
        F.call_function("div", magnitude, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad((magnitude % 100).cast("string"), 2, "0"),
    )
    return F.concat_ws("", number, F.lit("%"))
