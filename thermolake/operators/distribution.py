"""Percentiles and distinct counts per group, exact and approximate.

Exact percentiles do not collect a group's values into one task (Spark's
``percentile`` does). Values are first counted per (group, value): readings
have few distinct values per device (two decimals), so this frequency table is
small and its map-side partial aggregate absorbs hot groups. A running sum over
the frequency table gives each distinct value its rank range, and the ranks a
percentile needs are looked up by an equi-join on the group.

Approximate versions use mergeable sketches (``percentile_approx``'s quantile
summary, HyperLogLog), whose size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.operators.sequences import consecutive_intervals


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_name: str = "n",
) -> DataFrame:
    """Per group: row count and, for each name -> q, the linear-interpolated percentile.

    The q-percentile of n sorted values v[0..n-1] is the value at position
    q * (n - 1), interpolated between its neighbours when fractional.
    """
    freq = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = freq.withColumn("_hi", F.sum("_c").over(upto)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    totals = freq.groupBy(*group).agg(F.sum("_c").alias(count_name))
    targets = totals
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col(count_name) - 1)
        targets = targets.withColumns(
            {f"_{name}_r0": F.floor(pos), f"_{name}_r1": F.ceil(pos), f"_{name}_f": pos - F.floor(pos)}
        )
    joined = ranked.join(targets, list(group), "inner")

    def at(rank_col: str):
        r = F.col(rank_col)
        return F.max(F.when((F.col("_lo") <= r) & (r < F.col("_hi")), F.col(value)))

    aggs = [F.first(count_name).alias(count_name)]
    for name in quantiles:
        aggs += [at(f"_{name}_r0").alias(f"_{name}_v0"), at(f"_{name}_r1").alias(f"_{name}_v1"),
                 F.first(f"_{name}_f").alias(f"_{name}_f")]
    picked = joined.groupBy(*group).agg(*aggs)
    return picked.select(
        *group,
        count_name,
        *[
            (F.col(f"_{n}_v0") + F.col(f"_{n}_f") * (F.col(f"_{n}_v1") - F.col(f"_{n}_v0"))).alias(n)
            for n in quantiles
        ],
    )


def device_temp_percentiles(readings: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of temperature per device."""
    return exact_percentiles(readings, ["device_id"], "temp", {"p50": 0.5, "p95": 0.95}, "n_readings")


def device_sampling_intervals(readings: DataFrame) -> DataFrame:
    """Per device: distinct reading times and the shortest, median and longest spacing."""
    times = readings.groupBy("device_id").agg(F.count_distinct("noted_date").alias("n_times"))
    intervals = consecutive_intervals(readings)
    stats = exact_percentiles(intervals, ["device_id"], "interval_s", {"median_interval_s": 0.5}, "_n")
    extremes = intervals.groupBy("device_id").agg(
        F.min("interval_s").alias("min_interval_s"), F.max("interval_s").alias("max_interval_s")
    )
    return (
        times.join(stats, "device_id", "left")
        .join(extremes, "device_id", "left")
        .select(
            "device_id",
            "n_times",
            (F.col("n_times") - 1).alias("n_intervals"),
            "min_interval_s",
            "median_interval_s",
            "max_interval_s",
        )
    )


# Relative rank error of the quantile sketch is 1 / accuracy.
SKETCH_ACCURACY = 10_000


def approx_device_percentiles(readings: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per device: exact count and sketch estimates of the median and 95th percentile."""
    est = F.percentile_approx("temp", [0.5, 0.95], accuracy)
    return readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_readings"), est.alias("_p")).select(
        "device_id", "n_readings", F.col("_p")[0].alias("p50_est"), F.col("_p")[1].alias("p95_est")
    )


def approx_daily_median(readings: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per calendar day: exact count and a sketch estimate of the median temperature."""
    return readings.groupBy(F.to_date("noted_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.percentile_approx("temp", 0.5, accuracy).alias("median_est")
    )


def approx_distinct_devices_by_day(readings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per calendar day: exact count and a HyperLogLog estimate of distinct devices.

    The sketch keeps exact coupons at small cardinalities and about
    1.04 / sqrt(2**lg_k) relative error beyond; sketches merge across tasks.
    """
    return readings.groupBy(F.to_date("noted_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).alias("n_devices_est"),
    )
