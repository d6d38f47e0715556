"""Per-device sequence operators: gaps, sampling intervals, sessions, jumps, rolling means.

A window partitioned by device alone would put a busy device's whole history
into one task; one shared device can carry a large share of all readings. So
every operator here partitions by (device, time bucket) instead, and stitches
bucket borders together through a small per-bucket summary table, whose size is
bounded by the time span, not by the number of readings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.numeric import round_half_away
from thermolake.functions.timeutil import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    diff_micros,
    epoch_micros,
    micros_to_ntz,
)

DEVICE = ("device_id",)


def time_bucket(ts: Column, width_micros: int = MICROS_PER_HOUR) -> Column:
    """Index of the fixed-width time bucket holding `ts` (zone-free)."""
    return F.floor(epoch_micros(ts) / F.lit(width_micros))


def _by_bucket(df: DataFrame, ts: str, group: Sequence[str] = DEVICE, width_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Rows with their time `_bucket`, all rows of one bucket of a group in one place."""
    return df.withColumn("_bucket", time_bucket(F.col(ts), width_micros)).repartition(*group, "_bucket")


def with_previous(
    df: DataFrame,
    order: Sequence[str],
    values: Sequence[str],
    group: Sequence[str] = DEVICE,
    width_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value of the previous row of the group in `order`.

    `order[0]` must be the timestamp column; further order columns break ties.
    Rows inside a (group, bucket) look back there. Only the first and last row of
    every bucket are then put in order per group, which gives the first ones
    theirs. Both parts read the same shuffled rows, so the input is read once.
    """
    prev = [f"prev_{v}" for v in values]
    w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    placed = _by_bucket(df, order[0], group, width_micros).withColumns(
        {p: F.lag(v).over(w) for p, v in zip(prev, values)}
        | {"_first": F.lag(F.lit(1)).over(w).isNull(), "_last": F.lead(F.lit(1)).over(w).isNull()}
    )
    ends = Window.partitionBy(*group).orderBy("_bucket", *order)
    edges = placed.where(F.col("_first") | F.col("_last")).withColumns({p: F.lag(v).over(ends) for p, v in zip(prev, values)})
    return placed.where(~F.col("_first")).unionByName(edges.where("_first")).drop("_bucket", "_first", "_last")


def row_runs(readings: DataFrame, opens: Callable[[Column, Column], Column]) -> DataFrame:
    """Runs of consecutive readings per device, in the order of (noted_date, id).

    `opens(before, now)` tells whether a reading starts a new run, from the structs
    (noted_date, id, temp) of the reading before it and its own. One row per run:
    device, `head` and `tail` (its first and last reading), number of readings, sum
    and maximum of temp, and number of temps.

    Readings are reduced to pieces of runs inside (device, hour bucket). Pieces with
    others of their bucket on both sides are whole runs; only the first and last
    piece of every bucket are put in order per device and joined up.
    """
    now = F.struct("noted_date", "id", "temp")
    w = Window.partitionBy("device_id", "_bucket").orderBy("noted_date", "id")
    rows = _by_bucket(readings.select("device_id", "noted_date", "id", "temp"), "noted_date").withColumn("_now", now)
    rows = rows.withColumn("_before", F.lag("_now").over(w))
    new = F.col("_before").isNotNull() & F.coalesce(opens(F.col("_before"), F.col("_now")), F.lit(False))
    pieces = rows.withColumn("_piece", F.sum(new.cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = pieces.groupBy("device_id", "_bucket", "_piece").agg(
        F.min("_now").alias("head"), F.max("_now").alias("tail"), F.count(F.lit(1)).alias("n_readings"),
        F.sum("temp").alias("sum_temp"), F.count("temp").alias("n_temps"), F.max("temp").alias("max_temp"),
    )
    pieces = pieces.withColumn("_final", F.max("_piece").over(Window.partitionBy("device_id", "_bucket")))
    inner = (F.col("_piece") > 0) & (F.col("_piece") < F.col("_final"))
    per_device = Window.partitionBy("device_id").orderBy("_bucket", "_piece")
    edges = pieces.where(~inner).withColumn("_before", F.lag("tail").over(per_device))
    new = (F.col("_piece") > 0) | F.coalesce(opens(F.col("_before"), F.col("head")), F.lit(False))
    edges = edges.withColumn("_run", F.sum(new.cast("long")).over(per_device.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy("device_id", "_run").agg(
        F.min("head").alias("head"), F.max("tail").alias("tail"), F.sum("n_readings").alias("n_readings"),
        F.sum("sum_temp").alias("sum_temp"), F.sum("n_temps").alias("n_temps"), F.max("max_temp").alias("max_temp"),
    )
    return pieces.where(inner).drop("_bucket", "_piece", "_final").unionByName(joined.drop("_run"))


def _diff_micros(a: str, b: str) -> Column:
    return diff_micros(F.col(a), F.col(b))


def device_reading_gaps(readings: DataFrame, limit_minutes: float = 60.0) -> DataFrame:
    """Silences longer than the limit between consecutive distinct reading times."""
    times = with_previous(readings.select("device_id", "noted_date"), ["noted_date"], ["noted_date"])
    gap = _diff_micros("noted_date", "prev_noted_date")
    return times.where((gap > 0) & (gap > F.lit(limit_minutes * MICROS_PER_MINUTE))).select(
        "device_id",
        F.col("prev_noted_date").alias("gap_start"),
        F.col("noted_date").alias("gap_end"),
        (gap / F.lit(float(MICROS_PER_MINUTE))).alias("gap_minutes"),
    )


def consecutive_intervals(readings: DataFrame) -> DataFrame:
    """Seconds between consecutive distinct reading times, per device."""
    times = with_previous(readings.select("device_id", "noted_date"), ["noted_date"], ["noted_date"])
    gap = _diff_micros("noted_date", "prev_noted_date")
    return times.where(gap > 0).select("device_id", (gap / F.lit(float(MICROS_PER_SECOND))).alias("interval_s"))


def temp_jumps(readings: DataFrame, limit: float = 10.0) -> DataFrame:
    """Readings differing by more than `limit` degrees from the device's previous reading."""
    prev = with_previous(readings, ["noted_date", "id"], ["temp"])
    delta = F.col("temp") - F.col("prev_temp")
    return prev.where(F.col("prev_temp").isNotNull() & (F.abs(delta) > limit)).select(
        "id", "device_id", "noted_date", "temp", "prev_temp", delta.alias("delta")
    )


def device_sessions(readings: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Runs of reporting per device, split where a device is silent for more than the gap."""
    limit = F.lit(gap_minutes * MICROS_PER_MINUTE)
    runs = row_runs(readings, lambda before, now: diff_micros(now["noted_date"], before["noted_date"]) > limit)
    return runs.select(
        "device_id",
        F.col("head.noted_date").alias("session_start"),
        F.col("tail.noted_date").alias("session_end"),
        "n_readings",
        round_half_away(F.col("sum_temp") / F.col("n_temps")).alias("avg_temp"),
    )


def rolling_mean(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Each reading with its device's count and mean temp over (t - hours, t].

    Readings of one time are summed first. The sums are placed in day-long buckets,
    and also copied into the following buckets their window can reach, as context.
    A range window inside (device, bucket) then sees every sum it needs, and only
    the bucket's own times are kept and joined back to their readings.
    """
    width = max(MICROS_PER_DAY, hours * MICROS_PER_HOUR)
    span = hours * MICROS_PER_HOUR
    times = readings.groupBy("device_id", "noted_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("temp").alias("_s"))
    base = times.withColumn("_t", epoch_micros(F.col("noted_date")))
    own = F.floor(F.col("_t") / F.lit(width))
    reach = F.floor((F.col("_t") + F.lit(span - 1)) / F.lit(width))
    copies = base.withColumn("_own", own).withColumn("_bucket", F.explode(F.sequence(own, reach)))
    w = Window.partitionBy("device_id", "_bucket").orderBy("_t").rangeBetween(-(span - 1), 0)
    means = copies.withColumns({"n_window": F.sum("_n").over(w), "_sum": F.sum("_s").over(w)}).where(F.col("_bucket") == F.col("_own"))
    means = means.select("device_id", "noted_date", "n_window", (F.col("_sum") / F.col("n_window")).alias("mean_24h"))
    return readings.join(means, ["device_id", "noted_date"]).select("id", "device_id", "noted_date", "temp", "n_window", "mean_24h")


def latest_marker(df: DataFrame, marker: Column, order: Sequence[str], out: str) -> DataFrame:
    """Add `out`: the latest non-NULL `marker` at or before each row of its device.

    The latest inside (device, hour bucket), or else what the bucket before ended
    with, taken from one row per bucket, so a busy device is never gathered into
    one task. Both read the same shuffled rows. Rows without device or time are left out.
    """
    w = Window.partitionBy("device_id", "_bucket").orderBy(*order)
    # Filtered here, since the join would otherwise filter one of its sides only.
    placed = _by_bucket(df, order[0]).where(F.col("device_id").isNotNull() & F.col("_bucket").isNotNull())
    running = placed.withColumns(
        {"_run": F.last(marker, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), "_last": F.lead(F.lit(1)).over(w).isNull()}
    )
    earlier = Window.partitionBy("device_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = running.where("_last").select("device_id", "_bucket", F.last("_run", ignorenulls=True).over(earlier).alias("_carry"))
    joined = running.join(carry, ["device_id", "_bucket"], "left")
    return joined.withColumn(out, F.coalesce("_run", "_carry")).drop("_bucket", "_run", "_carry", "_last")


def alert_episodes(readings: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Runs of consecutive readings at or above `threshold`, per device.

    Rows are ordered by (noted_date, id). One row per episode: start, end, readings and peak.
    """

    def hot(reading: Column) -> Column:
        return F.coalesce(reading["temp"] >= threshold, F.lit(False))

    return row_runs(readings, lambda before, now: hot(before) != hot(now)).where(hot(F.col("head"))).select(
        "device_id",
        F.col("head.noted_date").alias("episode_start"),
        F.col("tail.noted_date").alias("episode_end"),
        "n_readings",
        F.col("max_temp").alias("peak_temp"),
    )


def stuck_runs(readings: DataFrame, min_readings: int = 3, min_hours: float = 24.0) -> DataFrame:
    """Stretches of at least `min_readings` rows and `min_hours` in which a device repeats one temperature.

    Rows are ordered by (noted_date, id); only another value ends a stretch, silence does not.
    """
    runs = row_runs(readings, lambda before, now: ~now["temp"].eqNullSafe(before["temp"])).select(
        "device_id", F.col("head.id").alias("first_id"), F.col("head.noted_date").alias("run_start"),
        F.col("tail.noted_date").alias("run_end"), "n_readings", F.col("max_temp").alias("temp"),
    )
    return runs.where((F.col("n_readings") >= min_readings) & (_diff_micros("run_end", "run_start") >= F.lit(min_hours * MICROS_PER_HOUR)))


def thin_readings(readings: DataFrame, band: float = 0.5) -> DataFrame:
    """Readings that differ by more than `band` degrees from the last one kept, per device and day.

    Rows are ordered by (noted_date, id) and the first of a day is kept; n_covered
    counts a kept row and the dropped ones it stands for. Whether a row stays depends
    on all before it, so each day of a device is read in order, in batches, by one task.
    """
    schema = "id long, device_id string, noted_date timestamp_ntz, temp double, n_covered long"
    arrow = pa.schema([("id", pa.int64()), ("device_id", pa.string()), ("noted_date", pa.timestamp("us")), ("temp", pa.float64()), ("n_covered", pa.int64())])

    def thin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, day, covered = None, None, 0
        for batch in batches:
            done = []
            for row in zip(*[batch.column(c).to_pylist() for c in arrow.names[:4]]):
                this_day = row[1], row[2].date()
                # A comparison with NaN is false, so such a row is kept.
                if this_day == day and round(abs(row[3] - kept[3]), 6) <= band:
                    covered += 1
                    continue
                if kept is not None:
                    done.append((*kept, covered))
                kept, day, covered = row, this_day, 1
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), arrow.types)], schema=arrow)
        if kept is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*kept, covered), arrow.types)], schema=arrow)

    by_day = readings.select(*arrow.names[:4]).repartition("device_id", F.to_date("noted_date"))
    return by_day.sortWithinPartitions("device_id", "noted_date", "id").mapInArrow(thin, schema)


def indoor_outdoor_difference(readings: DataFrame, max_age_minutes: float = 60.0) -> DataFrame:
    """Each indoor reading beside the outdoor one its device last reported, at most `max_age_minutes` before.

    Outdoor readings of the same minute count as reported before; of several at
    one time the largest id is used. Indoor readings without one are left out.
    """
    placed = readings.where(F.col("location").isin("In", "Out")).withColumn("_inside", F.col("location") == "In")
    seen = F.when(~F.col("_inside"), F.struct("noted_date", "id", "temp"))
    columns = placed.select("id", "device_id", "noted_date", "temp", "_inside")
    inside = latest_marker(columns, seen, ["noted_date", "_inside", "id"], "_out").where("_inside")
    age = diff_micros(F.col("noted_date"), F.col("_out.noted_date"))
    return inside.where(age <= F.lit(max_age_minutes * MICROS_PER_MINUTE)).select(
        "id", "device_id", "noted_date", "temp",
        F.col("_out.id").alias("outdoor_id"), F.col("_out.temp").alias("outdoor_temp"), (F.col("temp") - F.col("_out.temp")).alias("difference"),
    )


def hourly_series(readings: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Mean temperature per device and clock hour, with short gaps filled on a straight line.

    Empty hours are filled where the hours with readings around them start at most
    `max_gap_hours` apart; filled hours have no readings.
    """
    hour = F.floor(epoch_micros(F.col("noted_date")) / F.lit(MICROS_PER_HOUR))
    hours = readings.groupBy("device_id", hour.alias("_h")).agg(F.count(F.lit(1)).alias("n"), F.avg("temp").alias("value"))
    hours = hours.withColumn("hour_start", micros_to_ntz(F.col("_h") * MICROS_PER_HOUR))
    prev = with_previous(hours, ["hour_start"], ["_h", "value"], width_micros=32 * MICROS_PER_DAY)
    near = F.col("_h") - F.col("prev__h") <= max_gap_hours
    filled = prev.withColumn("_at", F.explode(F.sequence(F.when(near, F.col("prev__h") + 1).otherwise(F.col("_h")), F.col("_h"))))
    own = F.col("_at") == F.col("_h")
    part = (F.col("_at") - F.col("prev__h")) / (F.col("_h") - F.col("prev__h"))
    return filled.select(
        "device_id",
        micros_to_ntz(F.col("_at") * MICROS_PER_HOUR).alias("hour_start"),
        F.when(own, F.col("n")).otherwise(0).cast("long").alias("n_readings"),
        F.when(own, F.col("value")).otherwise(F.col("prev_value") + (F.col("value") - F.col("prev_value")) * part).alias("temp"),
    )
