"""Zone-free arithmetic on TIMESTAMP_NTZ wall-clock readings.

``date_trunc`` and casts to TIMESTAMP go through the session time zone and move
wall-clock times inside daylight-saving gaps. These helpers stay in plain
microsecond arithmetic, so results never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp.

    Built from the date and time-of-day fields, which Spark reads from a
    TIMESTAMP_NTZ without any zone; ``timestamp_diff`` would shift times that
    fall into a daylight-saving gap of the session zone.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(ts).cast("long") * F.lit(MICROS_PER_MINUTE)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def diff_micros(later: Column, earlier: Column) -> Column:
    """Exact difference of two wall-clock timestamps in microseconds, zone-free."""
    return epoch_micros(later) - epoch_micros(earlier)


def micros_to_ntz(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`.

    Interval arithmetic on TIMESTAMP_NTZ still consults the session zone, so
    the value is rebuilt from its calendar date and time-of-day fields.
    """
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    rest = micros - days * F.lit(MICROS_PER_DAY)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    hour = F.floor(rest / F.lit(MICROS_PER_HOUR))
    minute = F.floor((rest - hour * F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE))
    seconds = ((rest - hour * F.lit(MICROS_PER_HOUR) - minute * F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND))
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), hour.cast("int"), minute.cast("int"),
        seconds.cast("decimal(16,6)"),
    )


def floor_to(ts: Column, unit_micros: int) -> Column:
    """The timestamp cut down to a whole multiple of `unit_micros` (e.g. the hour)."""
    m = epoch_micros(ts)
    return micros_to_ntz(m - F.pmod(m, F.lit(unit_micros)))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a wall-clock timestamp."""
    return F.trunc(F.to_date(ts), "month")
