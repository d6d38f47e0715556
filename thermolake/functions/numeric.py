"""Rounding the way the reporting views present numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Round to 10 decimals, then to `digits` decimals half away from zero.

    Going through DECIMAL first absorbs the last-bit noise that summation order
    leaves in a mean, so a mean of exactly 2.675 always becomes 2.68. Values
    that do not fit the decimal (infinities, NaN) give NULL instead of failing.
    """
    return F.round(c.try_cast("decimal(38,10)"), digits).cast("double")


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half away from zero; NULL when whole is 0."""
    return round_half_away(F.try_divide(part * F.lit(100.0), whole), digits)
