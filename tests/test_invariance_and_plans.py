"""Results ignore partitioning and the session time zone; plans stay in the JVM and push filters."""

import datetime as dt
import os

import pytest

from thermolake.operators import cleaning, dashboard, reports, rollups, selections
from thermolake.plans import queries as q
from thermolake.sources.tables import read_raw_readings, read_readings


def collect_sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_cleaning_ignores_partitioning(spark, odd_dir):
    raw = read_raw_readings(spark, odd_dir)
    a = cleaning.kept_rows(raw)
    b = cleaning.kept_rows(raw.repartition(13, "temp"))
    assert collect_sorted(a) == collect_sorted(b)


def test_results_ignore_session_time_zone(spark, odd_dir):
    names = ["hourly_profile", "daily_range", "device_hourly_windows", "device_sessions", "cleaning_report"]
    utc = {n: collect_sorted(getattr(q, n)(spark, odd_dir)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        for n in names:
            assert collect_sorted(getattr(q, n)(spark, odd_dir)) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_report_adds_up_and_keys_are_unique(spark, odd_dir):
    parsed = cleaning.parse_raw(read_raw_readings(spark, odd_dir))
    r = reports.cleaning_report(parsed).first()
    assert r.n_raw == r.n_null + r.n_outlier + r.n_duplicate + r.n_valid
    kept = cleaning.kept_from_groups(cleaning.stage_groups(parsed))
    assert kept.count() == kept.select("device_id", "noted_date").distinct().count() == r.n_valid


def test_views_sum_to_total_and_extremes_bracket_mean(spark, odd_dir):
    t = read_readings(spark, odd_dir)
    total = t.count()
    assert rollups.device_summary(t).agg({"n_readings": "sum"}).first()[0] == total
    assert rollups.hourly_profile(t).agg({"n_readings": "sum"}).first()[0] == total
    bad = rollups.daily_range(t).where("NOT (min_temp <= avg_temp AND avg_temp <= max_temp)").count()
    assert bad == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_core_plans(spark, odd_dir):
    for name in ["cleaning_report", "dedup_keep_first", "device_summary", "device_sessions", "rolling_mean_24h",
                 "dashboard_for_saved_filters", "surrogate_key"]:
        plan = _plan(getattr(q, name)(spark, odd_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_device_and_period_filters_reach_the_scan(spark, odd_dir):
    devices = q.filter_devices(spark, odd_dir, ["dc-hall-A"])
    scan = [line for line in _plan(devices).splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(device_id,dc-hall-A)" in scan
    period = q.filter_period(spark, odd_dir, dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    assert "Filter" in _plan(period)
    assert period.count() == 31


def test_sequences_never_use_a_single_partition_window(spark, odd_dir):
    for name in ["device_sessions", "temp_jumps", "device_reading_gaps", "rolling_mean_24h", "surrogate_key"]:
        plan = _plan(getattr(q, name)(spark, odd_dir))
        windows_on_rows = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
        for line in windows_on_rows:
            assert "[]" not in line.split("row_number")[1][:200] or "_bk" in line, name


def test_selections_are_never_sent_through_the_driver_once_unfolded(spark, scratch):
    """A selection of everything stands for a row per device, however small the table of selections is."""
    schema = "filter_id long, device_ids array<string>, period_start date, period_end date"
    rows = [(1, None, None, None), (2, ["d7", "d7", None, "d40"], dt.date(2024, 1, 2), dt.date(2024, 1, 3)), (3, [], None, None)]
    # Read from files, since the planner knows the size of those.
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/filters")
    devices = [(f"d{i}", 90.0 - i, i + 1) for i in range(50)]
    summary = spark.createDataFrame(devices, "device_id string, avg_temp double, n_readings long")
    ranking = selections.ranking_for_saved_filters(spark.read.parquet(f"{scratch}/filters"), summary)
    everything = [(i + 1, *d) for i, d in enumerate(devices)]
    expected = [(1, *r) for r in everything] + [(2, 1, *devices[7]), (2, 2, *devices[40])] + [(3, *r) for r in everything]
    assert collect_sorted(ranking) == expected
    assert not _broadcast_after_explode(ranking)
    daily = spark.createDataFrame([(dt.date(2024, 1, i), 3.0, 1.0, 2.0) for i in range(1, 31)], "reading_date date, max_temp double, min_temp double, avg_temp double")
    series = selections.daily_series_for_saved_filters(spark.read.parquet(f"{scratch}/filters"), daily)
    assert series.groupBy("filter_id").count().orderBy("filter_id").collect() == [(1, 30), (2, 2), (3, 30)]
    assert not _broadcast_after_explode(series)


def _broadcast_after_explode(df):
    """Whether a Generate stands below a broadcast in the plan."""
    broadcast = None
    for line in _plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if broadcast is not None and depth <= broadcast:
            broadcast = None
        if "BroadcastExchange" in line and broadcast is None:
            broadcast = depth
        if broadcast is not None and "Generate explode" in line:
            return True
    return False


def test_rejected_lines_are_counted_in_sorted_order(spark):
    """No task holds a group for each of its lines; copies of a line count together."""
    line = "source_file string, line_no long, device_id string, noted_date string, temp string, location string"
    rows = [("a", 2, "d", "1-1-2024 10:00", "20", "In")] * 3 + [("a", 3, "d", "1-1-2024 10:00", "21", "In"), ("b", 2, "d", "x", "20", None)] * 2
    parsed = cleaning.parse_raw(spark.createDataFrame([*rows, ("b", 3, "d", "1-1-2024 11:00", "99", "In")], line))
    rejected = reports.rejected_rows(parsed, cleaning.kept_from_groups(cleaning.stage_groups(parsed)))
    assert collect_sorted(rejected) == [("a", 2, "duplicate", 2), ("a", 3, "duplicate", 2), ("b", 2, "null", 2), ("b", 3, "outlier", 1)]
    assert "HashAggregate(keys=[source_file" not in (plan := _plan(rejected).replace("(key=[", "(keys=[")) and "HashAggregate(keys=[line_no" not in plan


def test_cleaning_sorts_by_time_first(spark, odd_dir):
    """Nearly all rows share a stage, so a sort by stage would compare whole rows."""
    sorts = [s for s in _plan(cleaning.kept_rows(read_raw_readings(spark, odd_dir))).splitlines() if "Sort [" in s]
    assert sorts and all("Sort [noted_date" in s for s in sorts)
