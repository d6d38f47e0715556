"""Anomaly scores, next-day forecasts and profile clusters for maintenance work.

All three are built from aggregates that combine map-side (counts, sums,
sums of squares per device and hour or day), so their cost grows with the
readings but no device's history is gathered in one place. Clustering uses
Spark MLlib's distributed k-means.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.config import shared_dir
from thermolake.functions.numeric import round_half_away
from thermolake.operators import dashboard, rollups, sequences

SPREAD = 16


def reading_anomaly_scores(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each reading against its device's usual temperature at that hour of day.

    The baseline of (device, hour) is the mean and population standard
    deviation of all its readings; z_score = (temp - mean) / std. Readings with
    |z| above the threshold are flagged. A zero spread gives a NULL score.

    Each baseline, one small row, is repeated under `SPREAD` keys, so that the
    readings of a busy device and hour are joined by as many tasks.
    """
    hour = F.hour("noted_date").cast("int")
    base = readings.groupBy("device_id", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_baseline"),
        F.avg("temp").alias("baseline_mean"),
        F.stddev_pop("temp").alias("baseline_std"),
    )
    base = base.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    keyed = readings.withColumns({"hour_of_day": hour, "_part": F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")})
    scored = keyed.join(base, ["device_id", "hour_of_day", "_part"])
    z = F.when(F.col("baseline_std") > 0, (F.col("temp") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.select(
        "id", "device_id", "noted_date", "temp", "hour_of_day", "n_baseline",
        "baseline_mean", "baseline_std", z.alias("z_score"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def device_temp_forecast(readings: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Per device, the day after its last reading: predicted mean, max and min temperature.

    Daily mean, max and min over all of the device's days are fitted with a
    weighted least-squares line on the day index, from aggregated sums only; a
    day's weight halves every `half_life_days` before the last reading. The line
    is evaluated one day after the last day. With one usable day the forecast is that day's value.
    """
    day = F.to_date("noted_date")
    daily = readings.groupBy("device_id", day.alias("d")).agg(
        F.avg("temp").alias("y_mean"), F.max("temp").alias("y_max"), F.min("temp").alias("y_min")
    )
    last = daily.groupBy("device_id").agg(F.max("d").alias("last_day"))
    aged = daily.join(last, "device_id").withColumn("x", F.datediff("d", "last_day").cast("double"))
    aged = aged.withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life_days))
    wx = F.col("w") * F.col("x")
    sums = [F.count(F.lit(1)).alias("days"), F.sum("w").alias("n"), F.sum(wx).alias("sx"), F.sum(wx * F.col("x")).alias("sxx")]
    for y in ("y_mean", "y_max", "y_min"):
        sums += [F.sum(F.col("w") * F.col(y)).alias(f"s_{y}"), F.sum(wx * F.col(y)).alias(f"sxy_{y}")]
    fit = aged.groupBy("device_id", "last_day").agg(*sums)
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")

    def predict(y: str):
        slope = F.when(denom > 0, (F.col("n") * F.col(f"sxy_{y}") - F.col("sx") * F.col(f"s_{y}")) / denom).otherwise(
            F.lit(0.0)
        )
        intercept = (F.col(f"s_{y}") - slope * F.col("sx")) / F.col("n")
        return round_half_away(intercept + slope * F.lit(1.0))

    return fit.select(
        "device_id",
        F.date_add("last_day", 1).alias("forecast_date"),
        F.col("days").alias("n_days_used"),
        predict("y_mean").alias("predicted_avg_temp"),
        predict("y_max").alias("predicted_max_temp"),
        predict("y_min").alias("predicted_min_temp"),
    )


def forecast_backtest(readings: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Every past day of a device: its mean, the mean of its last day before, and the forecast made after that day.

    The forecast is the one of `device_temp_forecast` on earlier dates only; it
    stands until the device reports again. Its sums are carried from day to day, so
    a device's history, one row per day, is read once.
    """
    daily = readings.groupBy("device_id", F.to_date("noted_date").alias("reading_date")).agg(F.avg("temp").alias("actual"))
    schema = "device_id string, reading_date date, actual double, naive double, forecast double"

    def replay(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("reading_date", ignore_index=True)
        n = sx = sxx = sy = sxy = 0.0
        forecasts, last = [], None
        for date, y in zip(days["reading_date"], days["actual"]):
            if last is not None:
                denom = n * sxx - sx * sx
                slope = (n * sxy - sx * sy) / denom if denom > 0 else 0.0
                forecasts.append((sy - slope * sx) / n + slope)
                # Days are counted back from the latest one, and fade with age.
                gap = (date - last).days
                fade = 2.0 ** (-gap / half_life_days)
                sxx, sxy = fade * (sxx - 2 * gap * sx + gap * gap * n), fade * (sxy - gap * sy)
                n, sx, sy = fade * n, fade * (sx - gap * n), fade * sy
            n, sy, last = n + 1, sy + y, date
        later = days.iloc[1:]
        return later.assign(naive=days["actual"].to_numpy()[:-1], forecast=forecasts)

    replayed = daily.groupBy("device_id").applyInPandas(replay, schema)
    return replayed.select("device_id", "reading_date", *[round_half_away(F.col(c)).alias(f"{c}_avg") for c in ("actual", "naive", "forecast")])


def maintenance_report(readings: DataFrame) -> DataFrame:
    """Per device, hottest first: mean, readings, last reading, and how many warning signs of each kind it shows."""
    signs = {
        "n_gaps": sequences.device_reading_gaps(readings),
        "n_jumps": sequences.temp_jumps(readings),
        "n_stuck": sequences.stuck_runs(readings),
        "n_anomalies": reading_anomaly_scores(readings).where("is_anomaly"),
    }
    report = dashboard.device_ranking(rollups.device_summary(readings))
    report = report.join(readings.groupBy("device_id").agg(F.max("noted_date").alias("last_noted")), "device_id")
    for name, found in signs.items():
        report = report.join(found.groupBy("device_id").agg(F.count(F.lit(1)).alias(name)), "device_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in signs]
    return report.select("position", "device_id", "avg_temp", "n_readings", "last_noted", *counts)


def hourly_profile_vectors(readings: DataFrame) -> DataFrame:
    """Per device: its mean temperature at each hour of day minus its overall mean.

    Hours without readings take 0 (the device's own mean), so profiles compare
    shapes, not levels. Columns h00..h23 plus device_id and n_readings.
    """
    per_hour = readings.groupBy("device_id", F.hour("noted_date").cast("int").alias("h")).agg(
        F.sum("temp").alias("s"), F.count(F.lit(1)).alias("n")
    )
    totals = per_hour.groupBy("device_id").agg((F.sum("s") / F.sum("n")).alias("_mean"), F.sum("n").alias("n_readings"))
    shaped = per_hour.join(totals, "device_id").withColumn("dev", F.col("s") / F.col("n") - F.col("_mean"))
    wide = shaped.groupBy("device_id", "n_readings").pivot("h", list(range(24))).agg(F.first("dev"))
    return wide.select(
        "device_id", "n_readings", *[F.coalesce(F.col(str(h)), F.lit(0.0)).alias(f"h{h:02d}") for h in range(24)]
    )


def device_profile_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group devices whose hourly temperature profiles have a similar shape (k-means).

    Returns device_id, n_readings, cluster and distance (to its cluster centre).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # One row per device; k-means reads it once per iteration, so it is
    # materialised in the shared checkpoint folder first.
    shared_dir(readings.sparkSession)
    vectors = hourly_profile_vectors(readings).checkpoint(eager=True)
    cols = [f"h{h:02d}" for h in range(24)]
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(
        features
    )
    centers = model.clusterCenters()
    assigned = model.transform(features)
    spark = readings.sparkSession
    centre_rows = [(i, [float(v) for v in c]) for i, c in enumerate(centers)]
    centre_df = spark.createDataFrame(centre_rows, "cluster int, centre array<double>")
    arr = F.array(*[F.col(c) for c in cols])
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(arr, F.col("centre"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    # The centre table has k rows, so broadcasting it is bounded.
    out = assigned.join(F.broadcast(centre_df), "cluster").select(
        "device_id", "n_readings", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"),
        *cols,
    )
    return out


def sensor_drift(readings: DataFrame, per_days: int = 30) -> DataFrame:
    """How far and how fast each device moves away from the fleet: the sign of a sensor losing its calibration.

    A device's mean of a day is compared with the mean of all devices' means of that day, so weather and
    seasons cancel out. `drift` is the slope of a line through these deviations, in °C per `per_days` days;
    null for devices with readings on one day only.
    """
    daily = readings.groupBy("device_id", F.to_date("noted_date").alias("_day")).agg(F.avg("temp").alias("_value"))
    fleet = daily.groupBy("_day").agg(F.avg("_value").alias("_fleet"))
    deviation = F.col("_value") - F.col("_fleet")
    slope = F.regr_slope(deviation, F.unix_date("_day").cast("double")) * per_days
    return daily.join(fleet, "_day").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_days"), round_half_away(F.avg(deviation), 6).alias("mean_deviation"),
        F.when(F.count(F.lit(1)) > 1, round_half_away(slope, 6)).alias("drift"),
    )
