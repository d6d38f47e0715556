"""Dashboard figures derived from the three views.

Selections are arguments, not widget state: a device list filters the device
summary, a date period filters the daily range. Each figure is a DataFrame
(usually one row) built lazily from the views, so filters reach the Parquet
scan and nothing is collected on the driver.

Figures and the selection that reaches them:

=====================================  =======  =======
figure                                 devices  period
=====================================  =======  =======
mean of device means, device ranking   yes      no
period max / min, daily series         no       yes
total readings, hourly profile         no       no
peak hour, daily amplitude, hottest    no       no
=====================================  =======  =======
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.numeric import round_half_away
from thermolake.operators.keys import rank_by


def _hottest_first() -> list[Column]:
    return [F.col("avg_temp").desc_nulls_last(), F.col("device_id").asc()]


def _temp_bucket() -> Column:
    # Coarse sort key for ranking devices hottest first: whole degrees, descending.
    return F.coalesce(-F.floor(F.col("avg_temp")), F.lit(1 << 62))


def filter_devices(summary: DataFrame, device_ids: Sequence[str | None] | None) -> DataFrame:
    """Device-summary rows whose id equals a selected id exactly; no selection keeps all."""
    ids = sorted({d for d in (device_ids or []) if d is not None})
    if not device_ids:
        return summary
    return summary.where(F.col("device_id").isin(ids))


def filter_period(daily: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Daily rows with start <= reading_date <= end; unless both ends are given, all rows."""
    if start is None or end is None:
        return daily
    return daily.where(F.col("reading_date").between(F.lit(start), F.lit(end)))


def total_readings(readings: DataFrame) -> DataFrame:
    """One row: the number of stored readings, no selection applied."""
    return readings.agg(F.count(F.lit(1)).alias("n_readings"))


def distinct_devices(summary: DataFrame) -> DataFrame:
    """The device filter's choices, positioned hottest first, ties by id."""
    return rank_by(summary.select("device_id", "avg_temp"), _hottest_first(), _temp_bucket()).select(
        "device_id", "position"
    )


def date_bounds(daily: DataFrame) -> DataFrame:
    """One row: first and last date with readings (NULL, NULL when empty)."""
    return daily.agg(F.min("reading_date").alias("first_date"), F.max("reading_date").alias("last_date"))


def mean_of_device_means(summary: DataFrame) -> DataFrame:
    """One row: the unweighted mean of the rounded device means, to 4 decimals."""
    return summary.agg(round_half_away(F.avg("avg_temp"), 4).alias("mean_of_device_means"))


def period_max(daily: DataFrame) -> DataFrame:
    """One row: the highest rounded daily maximum among the given days."""
    return daily.agg(F.max("max_temp").alias("period_max"))


def period_min(daily: DataFrame) -> DataFrame:
    """One row: the lowest rounded daily minimum among the given days."""
    return daily.agg(F.min("min_temp").alias("period_min"))


def mean_daily_amplitude(daily: DataFrame) -> DataFrame:
    """One row: mean over days of (max_temp - min_temp), each day weighing the same."""
    return daily.agg(round_half_away(F.avg(F.col("max_temp") - F.col("min_temp")), 4).alias("mean_daily_amplitude"))


def device_ranking(summary: DataFrame) -> DataFrame:
    """Devices hottest first with their position, as the per-device chart shows them."""
    return rank_by(summary, _hottest_first(), _temp_bucket()).select("position", "device_id", "avg_temp", "n_readings")


def top_hot_devices(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k hottest devices. Each task keeps its own top k before one merge."""
    top = summary.orderBy(*_hottest_first()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_hottest_first())).cast("long").alias("position"),
        "device_id",
        "avg_temp",
        "n_readings",
    )


def overheat_alerts(summary: DataFrame, threshold: float = 40.0, min_readings: int = 10) -> DataFrame:
    """Devices whose rounded mean reaches the threshold with enough readings to trust it."""
    return summary.where((F.col("avg_temp") >= threshold) & (F.col("n_readings") >= min_readings))


def peak_hour(hourly: DataFrame) -> DataFrame:
    """One row: the hour with most readings (earliest on ties) and that count; none if empty."""
    best = hourly.agg(F.max(F.struct(F.col("n_readings"), (-F.col("hour_of_day")).alias("neg_h"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        (-F.col("b.neg_h")).cast("int").alias("peak_hour"), F.col("b.n_readings").alias("n_readings")
    )


def hottest_device(summary: DataFrame) -> DataFrame:
    """One row: the device with the highest rounded mean (smallest id on ties); none if empty."""
    return summary.orderBy(*_hottest_first()).limit(1).select("device_id", "avg_temp")


def ordered_views(summary: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """The three views in reading order, with positions and each row's rounded mean."""
    dev = rank_by(summary, _hottest_first(), _temp_bucket()).select(
        F.lit("device_summary").alias("view_name"), "position", F.col("device_id").alias("item"), "avg_temp"
    )
    hrs = rank_by(hourly, [F.col("hour_of_day")], F.lit(0)).select(
        F.lit("hourly_profile").alias("view_name"), "position", F.col("hour_of_day").cast("string").alias("item"),
        "avg_temp",
    )
    days = rank_by(daily, [F.col("reading_date")], F.year("reading_date")).select(
        F.lit("daily_range").alias("view_name"), "position",
        F.date_format("reading_date", "yyyy-MM-dd").alias("item"), "avg_temp",
    )
    return dev.unionByName(hrs).unionByName(days)


def has_rows(df: DataFrame) -> DataFrame:
    """One row: whether the frame has any row; reads at most one row of it."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))


def dashboard_snapshot(summary: DataFrame, hourly: DataFrame, daily: DataFrame, total: DataFrame) -> DataFrame:
    """Every figure of the dashboard with default selections, as one row.

    Built from the three views and the table count only. When any view is
    empty the dashboard shows a warning instead of figures: no row.
    """
    dev = summary.agg(
        F.count(F.lit(1)).alias("n_devices"),
        round_half_away(F.avg("avg_temp"), 4).alias("mean_of_device_means"),
    )
    days = daily.agg(
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.max("max_temp").alias("period_max"),
        F.min("min_temp").alias("period_min"),
        round_half_away(F.avg(F.col("max_temp") - F.col("min_temp")), 4).alias("mean_daily_amplitude"),
        F.count(F.lit(1)).alias("_n_days"),
    )
    peak = hourly.agg(F.max(F.struct(F.col("n_readings"), (-F.col("hour_of_day")).alias("neg_h"))).alias("b"))
    hot = hottest_device(summary).select(F.col("device_id").alias("hottest_device"), F.col("avg_temp").alias("hottest_avg_temp"))
    one = F.lit(1)
    row = (
        total.select(F.col("n_readings").alias("total_readings"), one.alias("_k"))
        .join(dev.withColumn("_k", one), "_k")
        .join(days.withColumn("_k", one), "_k")
        .join(peak.withColumn("_k", one), "_k")
        .join(hot.withColumn("_k", one), "_k")
    )
    return row.where((F.col("n_devices") > 0) & (F.col("_n_days") > 0) & F.col("b").isNotNull()).select(
        "total_readings",
        "n_devices",
        "first_date",
        "last_date",
        "mean_of_device_means",
        "period_max",
        "period_min",
        (-F.col("b.neg_h")).cast("int").alias("peak_hour"),
        F.col("b.n_readings").alias("peak_hour_readings"),
        "mean_daily_amplitude",
        "hottest_device",
        "hottest_avg_temp",
    )


def daily_range_anomalies(daily: DataFrame, k: float = 3.0) -> DataFrame:
    """Days whose amplitude exceeds the mean amplitude by more than k population std devs."""
    amp = daily.select("reading_date", (F.col("max_temp") - F.col("min_temp")).alias("amplitude"))
    stats = amp.agg(
        F.avg("amplitude").alias("m"), F.stddev_pop("amplitude").alias("s"), F.count(F.lit(1)).alias("n")
    ).withColumn("_k", F.lit(1))
    joined = amp.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    return joined.where(
        (F.col("n") >= 2) & (F.col("s") > 0) & (F.col("amplitude") > F.col("m") + F.lit(k) * F.col("s"))
    ).select("reading_date", "amplitude", ((F.col("amplitude") - F.col("m")) / F.col("s")).alias("z_score"))
