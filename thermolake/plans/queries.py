"""Runnable jobs: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. These are
the entry points a scheduler or notebook calls; the logic lives in
:mod:`thermolake.operators`. Jobs that write (loads, publishes, repairs) keep
their files in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.config import READINGS_TABLE, VIEW_NAMES, new_run_dir, table_path
from thermolake.operators import (
    analytics,
    cleaning,
    conform,
    dashboard,
    distribution,
    quality,
    reports,
    rollups,
    selections,
    sequences,
)
from thermolake.plans import jobs
from thermolake.plans.warehouse import ReadingsWarehouse, read_stored_view, register_stored_views
from thermolake.sources.tables import (
    read_dashboard_filters,
    read_landed_lines,
    read_raw_readings,
    read_readings,
)


# ---------------------------------------------------------------- views


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which devices run hottest: rounded mean temperature and readings per device."""
    return rollups.device_summary(read_readings(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and rounded mean per hour of day, pooled over days and devices."""
    return rollups.hourly_profile(read_readings(spark, data_dir))


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded daily maximum, minimum and mean over all devices."""
    return rollups.daily_range(read_readings(spark, data_dir))


def device_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and rounded mean per device and hour of day, for sampling schedules."""
    return rollups.device_hourly_profile(read_readings(spark, data_dir))


def device_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded daily extremes and mean per device, for thermal anomalies by date and sensor."""
    return rollups.device_daily_range(read_readings(spark, data_dir))


def device_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and rounded mean per device and stored location."""
    return rollups.device_location_summary(read_readings(spark, data_dir))


def monthly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly extremes, mean, readings and days with readings over all devices."""
    return rollups.monthly_range(read_readings(spark, data_dir))


def device_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling clock-hour windows per device: readings, extremes and mean."""
    return rollups.device_hourly_windows(read_readings(spark, data_dir))


def peak_hour_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, the busiest hour of day and its count."""
    return rollups.peak_hour_by_device(read_readings(spark, data_dir))


# ---------------------------------------------------------------- dashboard


def _views(spark: SparkSession, data_dir: str):
    r = read_readings(spark, data_dir)
    return rollups.device_summary(r), rollups.hourly_profile(r), rollups.daily_range(r)


def ordered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three views in reading order, with positions."""
    return dashboard.ordered_views(*_views(spark, data_dir))


def total_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of stored readings, unfiltered."""
    return dashboard.total_readings(read_readings(spark, data_dir))


def distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with readings, positioned hottest first: the device filter's choices."""
    return dashboard.distinct_devices(device_summary(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date with readings: the dashboard's default period."""
    return dashboard.date_bounds(daily_range(spark, data_dir))


def filter_devices(spark: SparkSession, data_dir: str, device_ids=None) -> DataFrame:
    """Device-summary rows of the selected devices; no selection keeps all."""
    return dashboard.filter_devices(device_summary(spark, data_dir), device_ids)


def filter_period(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily rows inside an inclusive period; no filtering unless both ends are given."""
    return dashboard.filter_period(daily_range(spark, data_dir), start, end)


def mean_of_device_means(spark: SparkSession, data_dir: str, device_ids=None) -> DataFrame:
    """Headline mean: unweighted mean of rounded device means over the selection."""
    return dashboard.mean_of_device_means(filter_devices(spark, data_dir, device_ids))


def period_max(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Highest daily maximum within the period."""
    return dashboard.period_max(filter_period(spark, data_dir, start, end))


def period_min(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Lowest daily minimum within the period."""
    return dashboard.period_min(filter_period(spark, data_dir, start, end))


def mean_daily_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over all days of daily maximum minus daily minimum."""
    return dashboard.mean_daily_amplitude(daily_range(spark, data_dir))


def device_ranking(spark: SparkSession, data_dir: str, device_ids=None) -> DataFrame:
    """Selected devices hottest first, with positions."""
    return dashboard.device_ranking(filter_devices(spark, data_dir, device_ids))


def top_hot_devices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hottest devices, for maintenance checks."""
    return dashboard.top_hot_devices(device_summary(spark, data_dir), k)


def overheat_alerts(spark: SparkSession, data_dir: str, threshold: float = 40.0, min_readings: int = 10) -> DataFrame:
    """Devices whose rounded mean reaches the alert threshold with enough readings."""
    return dashboard.overheat_alerts(device_summary(spark, data_dir), threshold, min_readings)


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of day and its readings."""
    return dashboard.peak_hour(hourly_profile(spark, data_dir))


def hottest_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device with the highest rounded mean, and that mean."""
    return dashboard.hottest_device(device_summary(spark, data_dir))


def daily_range_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with an unusually large temperature amplitude (over mean + 3 std devs)."""
    return dashboard.daily_range_anomalies(daily_range(spark, data_dir))


# ---------------------------------------------------------------- cleaning


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log with the device and location columns under their canonical names."""
    return conform.rename_columns(read_raw_readings(spark, data_dir))


def drop_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log without the exporter's record id."""
    return conform.drop_source_id(read_raw_readings(spark, data_dir))


def project_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log conformed to file order plus the four canonical text columns."""
    return conform.project_canonical(read_raw_readings(spark, data_dir))


def _distinct_lines(raw: DataFrame, *cols: str) -> DataFrame:
    # Copies of one landed line are equal, so one row per (source_file, line_no).
    return raw.select("source_file", "line_no", *cols).dropDuplicates(["source_file", "line_no"])


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's reading time text and its day-first parse."""
    from thermolake.functions.parse import parse_day_first

    lines = _distinct_lines(read_raw_readings(spark, data_dir), "noted_date")
    return lines.select(
        "source_file", "line_no", F.col("noted_date").alias("noted_text"),
        parse_day_first(F.col("noted_date")).alias("noted_date"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's temperature text and its numeric value."""
    from thermolake.functions.parse import parse_temperature

    lines = _distinct_lines(read_raw_readings(spark, data_dir), "temp")
    return lines.select(
        "source_file", "line_no", F.col("temp").alias("temp_text"), parse_temperature(F.col("temp")).alias("temp")
    )


def normalize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's location text and the location kept (exactly In or Out)."""
    from thermolake.functions.parse import normalize_location as norm

    lines = _distinct_lines(read_raw_readings(spark, data_dir), "out_in")
    return lines.select(
        "source_file", "line_no", F.col("out_in").alias("location_text"), norm(F.col("out_in")).alias("location")
    )


_STAGE_COLUMNS = ("source_file", "line_no", "device_id", "noted_date", "temp", "location")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_raw(read_raw_readings(spark, data_dir))


def drop_null_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """First cleaning stage: rows with device, time and temperature present and parsed."""
    return cleaning.drop_null_required(_parsed(spark, data_dir)).select(*_STAGE_COLUMNS)


def filter_valid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second cleaning stage: rows with 0 <= temp <= 80."""
    return cleaning.filter_valid_range(cleaning.drop_null_required(_parsed(spark, data_dir))).select(*_STAGE_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last cleaning stage: one row per device and parsed time, the first in file order."""
    return cleaning.kept_rows(read_raw_readings(spark, data_dir)).select(
        "device_id", "noted_date", "temp", "location", "source_file", "line_no"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids 1..N of the kept readings in raw file order."""
    kept = cleaning.kept_rows(read_raw_readings(spark, data_dir))
    return jobs.number_kept_rows(kept).select("id", "source_file", "line_no")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, rows removed by each stage, kept rows and the yield."""
    return reports.cleaning_report(_parsed(spark, data_dir))


def _parsed_and_kept(spark: SparkSession, data_dir: str):
    parsed = _parsed(spark, data_dir)
    return parsed, cleaning.kept_from_groups(cleaning.stage_groups(parsed))


def cleaning_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning report per landed file."""
    return reports.cleaning_report_by_file(_parsed(spark, data_dir))


def cleaning_report_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning report per device."""
    return reports.cleaning_report_by_device(_parsed(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw lines with the stage that rejected them, as the load job stores them beside the table."""
    wh = ReadingsWarehouse(spark, new_run_dir(spark, "ingest"))
    jobs.load_readings(wh, lambda: read_raw_readings(spark, data_dir))
    return wh.read_output("quarantine").drop("load_batch")


def quarantine_by_reason_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows per landing day and reason: exporter health over time."""
    parsed, kept = _parsed_and_kept(spark, data_dir)
    return reports.quarantine_by_reason_and_day(read_raw_readings(spark, data_dir), parsed, kept)


def null_cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required field, values missing and values that do not parse."""
    return reports.null_cause_counts(read_raw_readings(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-time keys read more than once: disagreement and the copy kept."""
    return reports.duplicate_conflicts(_parsed(spark, data_dir))


def arrival_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each landed file arrived after its readings."""
    return reports.arrival_lag_by_file(read_raw_readings(spark, data_dir))


# ---------------------------------------------------------------- sequences and distributions


def device_reading_gaps(spark: SparkSession, data_dir: str, limit_minutes: float = 60.0) -> DataFrame:
    """Periods of more than an hour without a reading from a device."""
    return sequences.device_reading_gaps(read_readings(spark, data_dir), limit_minutes)


def device_sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, shortest, median and longest spacing between distinct reading times."""
    return distribution.device_sampling_intervals(read_readings(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Runs of continuous reporting per device, split at silences over 30 minutes."""
    return sequences.device_sessions(read_readings(spark, data_dir), gap_minutes)


def rolling_mean_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its device's mean over the preceding 24 hours."""
    return sequences.rolling_mean(read_readings(spark, data_dir), 24)


def temp_jumps(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    """Readings more than 10 degrees away from the device's previous reading."""
    return sequences.temp_jumps(read_readings(spark, data_dir), limit)


def device_alert_episodes(spark: SparkSession, data_dir: str, threshold: float = 40.0) -> DataFrame:
    """Runs of consecutive readings at or above 40 degrees per device, for maintenance tickets."""
    return sequences.alert_episodes(read_readings(spark, data_dir), threshold)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen sensors: a day or more of exactly the same temperature."""
    return sequences.stuck_runs(read_readings(spark, data_dir))


def thin_readings(spark: SparkSession, data_dir: str, band: float = 0.5) -> DataFrame:
    """Only readings that tell something new, to see how far sampling rates could drop."""
    return sequences.thin_readings(read_readings(spark, data_dir), band)


def indoor_outdoor_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each indoor reading is from the outdoor one its device last reported."""
    return sequences.indoor_outdoor_difference(read_readings(spark, data_dir))


def fill_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """An even hourly series per device, gaps of up to a day filled, as input for forecasts."""
    return sequences.hourly_series(read_readings(spark, data_dir))


def device_temp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 95th percentile of temperature per device."""
    return distribution.device_temp_percentiles(read_readings(spark, data_dir))


def approx_device_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of each device's median and 95th percentile."""
    return distribution.approx_device_percentiles(read_readings(spark, data_dir))


def approx_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the median temperature per day."""
    return distribution.approx_daily_median(read_readings(spark, data_dir))


def approx_distinct_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the devices reporting each day."""
    return distribution.approx_distinct_devices_by_day(read_readings(spark, data_dir))


# ---------------------------------------------------------------- audits and analytics


def check_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the stored table against the load rules: one row per rule."""
    return quality.check_readings_table(read_readings(spark, data_dir))


def reconcile_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Day by day, whether the readings table holds what the raw log should have given.

    The missing and differing readings are written to the folder `to_reload` under
    `root`, with their source file and line.
    """
    root = root or new_run_dir(spark, "reconcile")
    kept = cleaning.kept_rows(read_raw_readings(spark, data_dir))
    quality.compare_with_log(kept, read_readings(spark, data_dir)).write.parquet(f"{root}/compared")
    compared = spark.read.parquet(f"{root}/compared")
    compared.where(F.col("state").isin("missing", "differing")).write.parquet(f"{root}/to_reload")
    return quality.agreement_by_day(compared)


def device_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids differing only in case or outer white space."""
    return quality.device_id_variants(read_readings(spark, data_dir))


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's z-score against its device's usual temperature at that hour."""
    return analytics.reading_anomaly_scores(read_readings(spark, data_dir))


def device_temp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's next-day mean, max and min temperature from its recent trend."""
    return analytics.device_temp_forecast(read_readings(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily forecast replayed over past days, beside repeating the last known day."""
    return analytics.forecast_backtest(read_readings(spark, data_dir))


def maintenance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All warning signs of every device side by side, for planning inspections."""
    return analytics.maintenance_report(read_readings(spark, data_dir))


def device_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Devices grouped by the shape of their hourly temperature profile."""
    return analytics.device_profile_clusters(read_readings(spark, data_dir), k)


# ---------------------------------------------------------------- saved selections


def dashboard_for_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered dashboard figures for every saved selection at once."""
    devices, _, days = _views(spark, data_dir)
    return selections.dashboard_for_saved_filters(read_dashboard_filters(spark, data_dir), devices, days)


def has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every saved selection, whether its filters leave rows to show."""
    devices, _, days = _views(spark, data_dir)
    return selections.has_data(read_dashboard_filters(spark, data_dir), devices, days)


def ranking_for_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest-first device ranking of every saved selection."""
    return selections.ranking_for_saved_filters(read_dashboard_filters(spark, data_dir), device_summary(spark, data_dir))


def daily_series_for_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series inside every saved selection's period."""
    return selections.daily_series_for_saved_filters(read_dashboard_filters(spark, data_dir), daily_range(spark, data_dir))


# ---------------------------------------------------------------- views and warehouse jobs


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three views over the readings table; one row per view with its row count."""
    register_stored_views(spark, table_path(data_dir, READINGS_TABLE))
    counts = [
        read_stored_view(spark, name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("n_rows"))
        for name in VIEW_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def read_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    """Rows of one registered view by name; other names raise ValueError."""
    register_stored_views(spark, table_path(data_dir, READINGS_TABLE))
    return read_stored_view(spark, view_name)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure with default selections, from the views and the table count.

    Without readings there is no row, and a warning says so.
    """
    readings = read_readings(spark, data_dir)
    if readings.isEmpty():
        warnings.warn("the dashboard has no data: the readings table is empty", stacklevel=2)
    register_stored_views(spark, table_path(data_dir, READINGS_TABLE))
    return dashboard.dashboard_snapshot(*[read_stored_view(spark, name) for name in VIEW_NAMES], readings.agg(F.count(F.lit(1)).alias("n_readings")))


def ingest_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole load job into a fresh warehouse; returns the loaded table's rows."""
    wh = ReadingsWarehouse(spark, root or new_run_dir(spark, "ingest"))
    jobs.load_readings(wh, lambda: read_raw_readings(spark, data_dir))
    return wh.rows()


def apply_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw log, then bring the table up to date with values from re-sent files."""
    wh = ReadingsWarehouse(spark, root or new_run_dir(spark, "corrections"))
    raw = read_raw_readings(spark, data_dir)
    loaded = jobs.load_readings(wh, lambda: raw)
    jobs.apply_corrections(wh, raw, parsed=jobs.parsed_rows(wh, loaded.batch) if loaded.loaded else None)
    return jobs.read_with_first_values(wh)


def publish_partitioned_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The readings table written into date partitions and read back."""
    root = root or new_run_dir(spark, "by-date")
    name = f"readings_by_date_{uuid.uuid4().hex[:8]}"
    return jobs.publish_partitioned(spark, read_readings(spark, data_dir), root, name)


def _loaded(spark: SparkSession, data_dir: str, purpose: str) -> tuple[ReadingsWarehouse, str]:
    wh = ReadingsWarehouse(spark, new_run_dir(spark, purpose))
    return wh, jobs.load_readings(wh, lambda: read_raw_readings(spark, data_dir)).batch


def load_record(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Load the raw log by landing day and archive old readings; returns the record of all loads."""
    wh = ReadingsWarehouse(spark, new_run_dir(spark, "daily-loads"))
    jobs.load_by_arrival_day(wh, read_raw_readings(spark, data_dir))
    jobs.archive_before(wh, cutoff)
    return jobs.load_record(wh)


def withdraw_files(
    spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2025, 1, 1), until: dt.datetime = dt.datetime(2025, 2, 1)
) -> DataFrame:
    """Load the raw log, then take out the files that landed from `since` until before `until`."""
    (wh, log), raw = _loaded(spark, data_dir, "withdrawal"), read_raw_readings(spark, data_dir)
    landed = (F.col("arrived_at") >= F.lit(since).cast("timestamp_ntz")) & (F.col("arrived_at") < F.lit(until).cast("timestamp_ntz"))
    batch = jobs.withdraw_files(wh, raw, raw.where(landed).select("source_file").distinct(), jobs.parsed_rows(wh, log))
    restored = F.col("load_batch") == F.lit(batch or "")
    return wh.stored_rows().select("id", "device_id", "noted_date", "temp", "location", "source_file", "line_no", restored.alias("restored"))


def recover_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log, then add readings whose time or temperature is only written in another notation."""
    wh, _ = _loaded(spark, data_dir, "recovery")
    batch = jobs.recover_rejected(wh, read_raw_readings(spark, data_dir))
    added = [p for p in wh.parts() if p.batch == batch]
    return wh.stored_rows(added).select("id", "device_id", "noted_date", "temp", "location", "source_file", "line_no")


def daily_range_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's temperature range changed as files came in, over the readings first to arrive."""
    order = ("arrived_at", "source_file", "line_no")
    parsed = cleaning.parse_fields(conform.project_canonical(read_raw_readings(spark, data_dir), keep=order))
    groups = cleaning.stage_groups(parsed.withColumn("stage", cleaning.stage_expr()), order)
    return rollups.daily_range_revisions(cleaning.kept_from_groups(groups, order))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that slowly move away from the rest of the fleet."""
    return analytics.sensor_drift(read_readings(spark, data_dir))
