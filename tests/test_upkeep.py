"""Corrections, archive, stored summary, thinning, back-tests and the maintenance report."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from thermolake.operators import analytics, cleaning, rollups, sequences
from thermolake.plans import jobs, queries
from thermolake.plans.warehouse import ReadingsWarehouse
from thermolake.sources.tables import read_readings

RAW = "source_file string, line_no bigint, arrived_at timestamp_ntz, id string, room_id string, noted_date string, temp string, out_in string"
T = "01-01-2024 10:00"


def raw_log(spark, rows):
    return spark.createDataFrame([(f, n, dt.datetime(2024, 1, day), None, d, t, v, o) for f, n, day, d, t, v, o in rows], RAW)


@pytest.fixture()
def raw(spark):
    # Made up for the test: file b corrects A, its second line for A does not count, file c holds only an invalid value.
    return raw_log(spark, [
        ("a", 2, 2, "A", T, "20", "In"), ("a", 3, 2, "B", T, "30", "Out"), ("a", 4, 2, "C", T, "40", None),
        ("b", 2, 3, "A", T, "21", None), ("b", 3, 3, "A", T, "22", "In"), ("c", 2, 4, "B", T, "99", "In"), ("b", 4, 3, "C", T, "40", None),
    ])


@pytest.fixture()
def wh(spark, scratch):
    return ReadingsWarehouse(spark, os.path.join(scratch, "wh"))


def stop_before_switch(wh, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(wh, "_insert", stop)


def test_corrections(spark, raw, wh, monkeypatch):
    jobs.load_readings(wh, lambda: raw)
    with monkeypatch.context() as m:
        stop_before_switch(wh, m)
        with pytest.raises(RuntimeError):
            jobs.apply_corrections(wh, raw)
    assert not jobs.read_with_first_values(wh).where("corrected").count()
    expected = {("A", 21.0, None, 20.0, "In", True), ("B", 30.0, "Out", 30.0, "Out", False), ("C", 40.0, None, 40.0, None, False)}
    for _ in range(2):
        jobs.apply_corrections(wh, raw)
        got = jobs.read_with_first_values(wh)
        assert {tuple(r)[1:2] + tuple(r)[3:] for r in got.collect()} == expected
    record = wh.read_change_output("corrections", jobs.CORRECTION_SCHEMA).collect()
    assert [(r.old_temp, r.new_temp, r.source_file, r.line_no) for r in record] == [(20.0, 21.0, "b", 2)]
    assert wh.read_view("device_summary").where("device_id = 'A'").first().avg_temp == 21.0
    later = raw.union(raw_log(spark, [("d", 2, 9, "A", T, "25", "Out")]))
    jobs.apply_corrections(wh, later)
    row = jobs.read_with_first_values(wh).where("device_id = 'A'").first()
    assert (row.temp, row.first_temp, row.first_location) == (25.0, 20.0, "In")


def count_parses(monkeypatch):
    parsed, parse = [], cleaning.parse_fields
    monkeypatch.setattr(cleaning, "parse_fields", lambda *rows: parsed.append(1) or parse(*rows))
    return parsed


def test_corrections_parse_the_log_once(spark, raw, scratch, monkeypatch):
    raw.write.parquet(os.path.join(scratch, "raw_readings.parquet"))
    parsed = count_parses(monkeypatch)
    got = {(r.device_id, r.temp, r.first_temp, r.corrected) for r in queries.apply_corrections(spark, scratch).collect()}
    assert got == {("A", 21.0, 20.0, True), ("B", 30.0, 30.0, False), ("C", 40.0, 40.0, False)}
    assert len(parsed) == 1


def test_withdrawal_parses_the_log_once(spark, raw, scratch, monkeypatch):
    raw.write.parquet(os.path.join(scratch, "raw_readings.parquet"))
    parsed = count_parses(monkeypatch)
    left = queries.withdraw_files(spark, scratch, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3))
    assert {(r.id, r.device_id, r.temp, r.source_file, r.line_no, r.restored) for r in left.collect()} == {(4, "A", 21.0, "b", 2, True), (5, "C", 40.0, "b", 4, True)}
    assert len(parsed) == 1


def test_second_pass_checks_each_temperature_once(spark, raw):
    """Nearly all rows of a log were loaded before, so what sets them aside decides how long the second pass takes."""
    plan = cleaning.rows_in_other_notation(raw)._jdf.queryExecution().optimizedPlan().toString()
    first_pass = max((line for line in plan.splitlines() if "Filter" in line), key=len)
    assert first_pass.count("trim(temp") <= 6, first_pass


def test_archive(spark, wh, monkeypatch):
    times = [dt.datetime(2024, 12, 31, 23, 59), dt.datetime(2025, 1, 1), dt.datetime(2024, 12, 31, 23, 59), dt.datetime(2025, 3, 1)]
    rows = spark.createDataFrame([(i + 1, "A", t, -999.0, "In") for i, t in enumerate(times)], "id long, device_id string, noted_date timestamp_ntz, temp double, location string")
    wh.create_table()
    wh.register_views()
    wh.publish(rows)
    with monkeypatch.context() as m:
        stop_before_switch(wh, m)
        with pytest.raises(RuntimeError):
            jobs.archive_before(wh, dt.datetime(2025, 1, 1))
    assert jobs.read_with_archive(wh).where("archived").isEmpty()
    for cutoff, archived in [(dt.datetime(2025, 1, 1), {1, 3}), (dt.datetime(2025, 1, 1), {1, 3}), (dt.datetime(2026, 1, 1), {1, 2, 3, 4})]:
        jobs.archive_before(wh, cutoff)
        got = jobs.read_with_archive(wh)
        assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4]
        assert {r.id for r in got.where("archived").collect()} == archived
        assert sum(r.n_readings for r in wh.read_view("device_summary").collect()) == 4 - len(archived)
    assert wh.max_id() == 4


def test_stored_summary_follows_merges(spark, raw, wh, monkeypatch):
    wh.create_table()
    first = cleaning.kept_rows(raw.where("source_file = 'a' AND line_no < 4"))
    jobs.merge_new_readings(wh, first)
    kept = cleaning.kept_rows(raw)
    with monkeypatch.context() as m:
        stop_before_switch(wh, m)
        with pytest.raises(RuntimeError):
            jobs.merge_new_readings(wh, kept)
    for new in ({"A": 0, "B": 0, "C": 1}, {"A": 0, "B": 0, "C": 0}):
        got = jobs.read_daily_summary(wh, jobs.merge_new_readings(wh, kept))
        assert {r.device_id: r.n_new for r in got.collect()} == new
        fresh = rollups.device_daily_range(wh.rows())
        assert set(map(tuple, got.select(*fresh.columns).collect())) == set(map(tuple, fresh.collect()))


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return read_readings(spark, os.path.join(data_root, "sf0.001")).repartition(5)


def test_thinned_readings(readings):
    days = defaultdict(list)
    for r in readings.collect():
        days[r.device_id, r.noted_date.date()].append((r.noted_date, r.id, r.temp))
    expected = {}
    for rows in days.values():
        kept = None
        for _, i, temp in sorted(rows):
            if kept is None or round(abs(temp - kept[1]), 6) > 0.5:
                kept = i, temp
                expected[i] = 0
            expected[kept[0]] += 1
    assert {r.id: r.n_covered for r in sequences.thin_readings(readings).collect()} == expected


def test_backtest_repeats_the_forecast_without_looking_ahead(readings):
    replayed = analytics.forecast_backtest(readings)
    assert not replayed.where("forecast_avg IS NULL OR isnan(forecast_avg) OR naive_avg IS NULL").count()
    last = readings.groupBy("device_id").agg(F.to_date(F.max("noted_date")).alias("last"))
    earlier = readings.join(last, "device_id").where(F.to_date("noted_date") < F.col("last"))
    forecast = {r.device_id: r.predicted_avg_temp for r in analytics.device_temp_forecast(earlier).collect()}
    got = {r.device_id: r.forecast_avg for r in replayed.join(last, "device_id").where("reading_date = last").collect()}
    assert got == pytest.approx(forecast, abs=0.011)


def test_maintenance_report_counts_every_sign(readings):
    report = analytics.maintenance_report(readings)
    totals = report.agg(F.count("*"), F.sum("n_gaps"), F.sum("n_jumps"), F.sum("n_stuck"), F.sum("n_anomalies")).first()
    assert tuple(totals) == (
        readings.select("device_id").distinct().count(),
        sequences.device_reading_gaps(readings).count(),
        sequences.temp_jumps(readings).count(),
        sequences.stuck_runs(readings).count(),
        analytics.reading_anomaly_scores(readings).where("is_anomaly").count(),
    )
