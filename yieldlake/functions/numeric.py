"""Decimal helpers that make rounding independent of binary floating-point noise.

Values are first taken to 12 decimal places (``snap``) and only then rounded half away
from zero, so 1.0049999999999997 rounds to 1.01 as a person reading the number would
expect.  Money sums stay exact decimals; only ratios go through a double division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAP = "decimal(28,12)"


def snap(c: Column) -> Column:
    """Take a value to 12 decimal places; NULL instead of a failure on overflow."""
    return c.try_cast(SNAP)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double precision, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round2(c: Column) -> Column:
    """Round half away from zero to 2 places after snapping; returned as double."""
    return F.round(snap(c), 2).cast("double")


def percent2(fraction: Column) -> Column:
    """100 x a ratio, rounded to 2 places the way ``round2`` does."""
    return F.round(snap(fraction) * F.lit(100), 2).cast("double")


def mean2(c: Column) -> Column:
    """Aggregate: mean of already rounded values, taken to 12 places, then rounded."""
    return F.round(snap(F.avg(snap(c))), 2).cast("double")
