"""Aggregate views over the readings table.

Each rollup is a single hash aggregate: partial on the map side, one shuffle on
the (small) grouping key, final on the reduce side. A device carrying a large
share of all readings is therefore no hot spot: its rows are pre-combined in
every input task. Means are rounded with :func:`round_half_away`; counts are
exact. Calendar fields come from the wall clock with no time-zone shift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.numeric import round_half_away
from thermolake.functions.timeutil import MICROS_PER_HOUR, floor_to, month_start


def _stats(prefix_count: bool = True, extremes: bool = False) -> list:
    out = []
    if prefix_count:
        out.append(F.count(F.lit(1)).alias("n_readings"))
    if extremes:
        out += [round_half_away(F.max("temp")).alias("max_temp"), round_half_away(F.min("temp")).alias("min_temp")]
    out.append(round_half_away(F.avg("temp")).alias("avg_temp"))
    return out


def device_summary(readings: DataFrame) -> DataFrame:
    """Per device: rounded mean temperature and number of readings."""
    return readings.groupBy("device_id").agg(*_stats()).select("device_id", "avg_temp", "n_readings")


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Per wall-clock hour of day: readings and rounded mean, pooled over days and devices."""
    return (
        readings.groupBy(F.hour("noted_date").cast("int").alias("hour_of_day"))
        .agg(*_stats())
        .select("hour_of_day", "n_readings", "avg_temp")
    )


def daily_range(readings: DataFrame) -> DataFrame:
    """Per calendar day: rounded maximum, minimum and mean over all devices."""
    return (
        readings.groupBy(F.to_date("noted_date").alias("reading_date"))
        .agg(*_stats(prefix_count=False, extremes=True))
        .select("reading_date", "max_temp", "min_temp", "avg_temp")
    )


def device_hourly_profile(readings: DataFrame) -> DataFrame:
    """Per device and hour of day: readings and rounded mean."""
    return readings.groupBy("device_id", F.hour("noted_date").cast("int").alias("hour_of_day")).agg(*_stats())


def device_daily_range(readings: DataFrame) -> DataFrame:
    """Per device and calendar day: readings, rounded extremes and mean."""
    return readings.groupBy("device_id", F.to_date("noted_date").alias("reading_date")).agg(
        *_stats(extremes=True)
    )


def daily_sums(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per device and calendar day, and any columns `by`: what later parts can be added to (count, sum, extremes)."""
    return readings.groupBy(*by, "device_id", F.to_date("noted_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp").alias("s"), F.max("temp").alias("hi"), F.min("temp").alias("lo")
    )


def combine_daily_sums(parts: DataFrame, new: Column) -> DataFrame:
    """The figures of `device_daily_range` from stored sums; n_new counts readings of parts where `new` holds."""
    return parts.groupBy("device_id", "reading_date").agg(
        F.sum("n").alias("n_readings"),
        round_half_away(F.max("hi")).alias("max_temp"),
        round_half_away(F.min("lo")).alias("min_temp"),
        round_half_away(F.sum("s") / F.sum("n")).alias("avg_temp"),
        F.sum(F.when(new, F.col("n")).otherwise(0)).alias("n_new"),
    )


def device_location_summary(readings: DataFrame) -> DataFrame:
    """Per device and stored location (NULL is one group): readings and rounded mean."""
    return readings.groupBy("device_id", "location").agg(*_stats())


def device_hourly_windows(readings: DataFrame) -> DataFrame:
    """Tumbling one-hour windows per device: readings, rounded extremes and mean."""
    return readings.groupBy("device_id", floor_to(F.col("noted_date"), MICROS_PER_HOUR).alias("window_start")).agg(
        *_stats(extremes=True)
    )


def monthly_range(readings: DataFrame) -> DataFrame:
    """Per calendar month: readings, days with readings, rounded extremes and mean.

    Rolled up from per-day partial sums, so the distinct-day count costs no
    second distinct aggregation; the mean is still over readings, not days.
    """
    daily = readings.groupBy(F.to_date("noted_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temp").alias("s"),
        F.max("temp").alias("hi"),
        F.min("temp").alias("lo"),
    )
    return daily.groupBy(month_start(F.col("d")).alias("month_start")).agg(
        F.sum("n").alias("n_readings"),
        F.count(F.lit(1)).alias("n_days"),
        round_half_away(F.max("hi")).alias("max_temp"),
        round_half_away(F.min("lo")).alias("min_temp"),
        round_half_away(F.sum("s") / F.sum("n")).alias("avg_temp"),
    )


def peak_hour_by_device(readings: DataFrame) -> DataFrame:
    """Per device: the hour of day with most readings (earliest on ties), its count, hours used."""
    per_hour = readings.groupBy("device_id", F.hour("noted_date").cast("int").alias("h")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = F.max(F.struct(F.col("n"), (-F.col("h")).alias("neg_h")))
    return per_hour.groupBy("device_id").agg(best.alias("b"), F.count(F.lit(1)).alias("n_hours")).select(
        "device_id",
        (-F.col("b.neg_h")).cast("int").alias("peak_hour"),
        F.col("b.n").alias("n_readings"),
        "n_hours",
    )


def daily_range_revisions(kept: DataFrame) -> DataFrame:
    """How each day's range changed as files came in: one row per reading date and arrival date of kept rows.

    Counts and extremes cover all rows of the reading date that had arrived by then. Rows are summed up per
    pair of dates first, so the running figures go over one row per arrival date.
    """
    dates = {"reading_date": F.to_date("noted_date"), "arrival_date": F.to_date("arrived_at")}
    per_arrival = kept.withColumns(dates).groupBy(*dates).agg(
        F.count(F.lit(1)).alias("n_new"), F.sum("temp").alias("s"), F.max("temp").alias("hi"), F.min("temp").alias("lo")
    )
    so_far = Window.partitionBy("reading_date").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("n_new").over(so_far)
    return per_arrival.select(
        *dates, "n_new", n.alias("n_readings"), round_half_away(F.max("hi").over(so_far)).alias("max_temp"),
        round_half_away(F.min("lo").over(so_far)).alias("min_temp"), round_half_away(F.sum("s").over(so_far) / n).alias("avg_temp"),
    )
