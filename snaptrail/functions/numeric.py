"""Exact rounding of means.

Means are computed from an integer sum and a count, so no floating-point or
narrow-decimal step rounds twice.  Sums are kept as ``decimal(38,0)`` so that
they cannot overflow on very large groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wide_sum(col: Column | str) -> Column:
    """Sum of an integer column, as ``decimal(38,0)``; NULL when all inputs are NULL."""
    return F.sum(_col(col).cast(WIDE_INTEGER))


def _exact_floor_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative integral decimals ``a`` and positive ``b``."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def div_half_away(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` is an integer sum, ``den`` a count.  Returns ``bigint`` for scale 0
    and otherwise the double nearest the rounded decimal; NULL when ``den`` is
    0 or NULL, or ``num`` is NULL.
    """
    factor = 10**scale
    n = _col(num).cast(WIDE_INTEGER)
    d = F.when(_col(den) > 0, _col(den).cast(WIDE_INTEGER))
    mag = _exact_floor_div(F.abs(n) * F.lit(2 * factor) + d, d * F.lit(2))
    units = F.when(n < 0, -mag).otherwise(mag)
    if scale == 0:
        return units.cast("bigint")
    return units.cast("double") / F.lit(float(factor))


def mean_half_away(col: Column | str, scale: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values of an integer column, rounded half away from zero."""
    c = _col(col)
    return div_half_away(wide_sum(c), F.count(c), scale)
