"""Edge cases of parsing, cleaning, selections and the load job."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from thermolake.functions.parse import parse_day_first, parse_temperature
from thermolake.operators import cleaning, conform, dashboard, reports, rollups
from thermolake.plans import jobs
from thermolake.plans.warehouse import ReadingsWarehouse

RAW = "source_file string, line_no bigint, arrived_at timestamp_ntz, id string, room_id string, noted_date string, temp string, out_in string"
READINGS = "id bigint, device_id string, noted_date timestamp_ntz, temp double, location string"
T0 = dt.datetime(2024, 1, 1)


def raw(spark, lines, file="f1.csv"):
    data = [(file, i + 2, T0, None, *line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, RAW)


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_parse_day_first_shapes(spark):
    cases = {
        "08-12-2018 09:30": dt.datetime(2018, 12, 8, 9, 30),
        "8-12-2018 9:30": dt.datetime(2018, 12, 8, 9, 30),
        "29-02-2024 10:00": dt.datetime(2024, 2, 29, 10, 0),
        "29-02-2025 10:00": None,
        "31-02-2025 10:00": None,
        "00-01-2025 10:00": None,
        "01-13-2025 10:00": None,
        "01-01-2025 24:00": None,
        "2025-01-01 10:00": None,
        "01-01-2025 10:00:00": None,
        "01/01/2025 10:00": None,
        " 01-01-2025 10:00": None,
        "01-01-2025 10:0": None,
        "NA": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_day_first(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_dst_gap_time_stays_as_written(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = raw(spark, [("A", "04-11-2018 00:30", "20", "In")])
        kept = cleaning.kept_rows(df)
        row = kept.select("noted_date", F.hour("noted_date").alias("h")).first()
        assert row.noted_date == dt.datetime(2018, 11, 4, 0, 30) and row.h == 0
        windows = rollups.device_hourly_windows(kept.withColumn("id", F.lit(1)))
        assert windows.first().window_start == dt.datetime(2018, 11, 4, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_temperature_forms(spark):
    cases = {
        "31.5": 31.5, "0031.50": 31.5, "2.95e1": 29.5, "+31.5": 31.5, ".5": 0.5, "3.1E1": 31.0, "-0": -0.0,
        "inf": float("inf"), "-Infinity": float("-inf"), "INF": float("inf"),
        "NaN": None, "nan": None, "-nan": None, "29,5": None, "30d": None, "31f": None, "0x1p3": None,
        "1_000": None, "err": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_temperature(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_missing_location_column_keeps_rows(spark):
    df = raw(spark, [("A", "01-01-2024 10:00", "20", "In")]).drop("out_in")
    conformed = conform.project_canonical(df)
    assert conformed.columns == ["source_file", "line_no", "device_id", "noted_date", "temp", "location"]
    kept = cleaning.kept_rows(df)
    assert [(r.device_id, r.location) for r in kept.collect()] == [("A", None)]


def test_missing_temp_column_rejects_every_row(spark):
    df = raw(spark, [("A", "01-01-2024 10:00", "20", "In"), ("B", "01-01-2024 10:00", "21", "In")]).drop("temp")
    r = reports.cleaning_report(cleaning.parse_raw(df)).first()
    assert (r.n_raw, r.n_null, r.n_valid) == (2, 2, 0)


def test_unpadded_time_is_a_duplicate_of_padded(spark):
    df = raw(spark, [("A", "08-12-2018 09:30", "20", "In"), ("A", "8-12-2018 9:30", "25", "Out")])
    r = reports.cleaning_report(cleaning.parse_raw(df)).first()
    assert (r.n_duplicate, r.n_valid) == (1, 1)
    assert cleaning.kept_rows(df).first().temp == 20.0


def test_duplicates_across_files_keep_earliest_path_and_line(spark):
    a = raw(spark, [("A", "08-12-2018 09:30", "30", "In")], file="b/2.csv")
    b = raw(spark, [("X", "08-12-2018 09:31", "1", "In"), ("A", "08-12-2018 09:30", "10", "In")], file="a/1.csv")
    kept = cleaning.kept_rows(a.unionByName(b).repartition(5))
    row = kept.where("device_id = 'A'").first()
    assert (row.source_file, row.line_no, row.temp) == ("a/1.csv", 3, 10.0)


def test_ties_earliest_hour_and_smallest_device(spark):
    t = readings(spark, [
        (1, "b", dt.datetime(2024, 1, 1, 5), 30.0, None),
        (2, "a", dt.datetime(2024, 1, 1, 3), 30.0, None),
        (3, "c", dt.datetime(2024, 1, 1, 9), 10.0, None),
    ])
    assert tuple(dashboard.peak_hour(rollups.hourly_profile(t)).first()) == (3, 1)
    assert tuple(dashboard.hottest_device(rollups.device_summary(t)).first()) == ("a", 30.0)
    ranking = [(r.position, r.device_id) for r in dashboard.device_ranking(rollups.device_summary(t)).collect()]
    assert sorted(ranking) == [(1, "a"), (2, "b"), (3, "c")]


def test_selections_empty_one_end_and_no_data(spark):
    t = readings(spark, [(1, "a", dt.datetime(2024, 1, 1, 5), 30.0, None), (2, "b", dt.datetime(2024, 1, 2), 10.0, None)])
    summary, daily = rollups.device_summary(t), rollups.daily_range(t)
    assert dashboard.filter_devices(summary, []).count() == 2
    assert dashboard.filter_devices(summary, None).count() == 2
    assert dashboard.filter_devices(summary, ["A", None, "zz"]).count() == 0
    assert dashboard.filter_period(daily, dt.date(2024, 1, 2), None).count() == 2
    empty = dashboard.filter_period(daily, dt.date(2025, 1, 1), dt.date(2025, 2, 1))
    assert tuple(dashboard.period_max(empty).first()) == (None,)
    assert dashboard.filter_period(daily, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0


def test_load_twice_and_into_existing_empty_table(spark, scratch):
    def src():
        return raw(spark, [("A", "01-01-2024 10:00", "20", "In")])

    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    wh.create_table()
    assert jobs.load_readings(wh, src).loaded
    assert not jobs.load_readings(wh, src).loaded
    assert wh.rows().count() == 1


def test_guard_skips_before_reading_source(spark, scratch):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    jobs.load_readings(wh, lambda: raw(spark, [("A", "01-01-2024 10:00", "20", "In")]))

    def missing_source():
        raise FileNotFoundError("no export")

    assert not jobs.load_readings(wh, missing_source).loaded


def test_long_device_id_fails_and_publishes_nothing(spark, scratch):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))

    def src():
        return raw(spark, [("A", "01-01-2024 10:00", "20", "In"), ("x" * 51, "01-01-2024 10:00", "20", "In")])

    with pytest.raises(Exception):
        jobs.load_readings(wh, src)
    assert wh.rows().count() == 0
    assert not wh.has_rows()


def test_unknown_view_names_are_refused(spark, scratch):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    wh.create_table()
    wh.register_views()
    for bad in ["Daily_Range", " daily_range", "daily_range; DROP TABLE x", "temperature_readings"]:
        with pytest.raises(ValueError):
            wh.read_view(bad)
    assert wh.read_view("daily_range").count() == 0


def test_views_follow_appends(spark, scratch):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    wh.create_table()
    wh.register_views()
    jobs.append_readings(wh, cleaning.kept_rows(raw(spark, [("A", "01-01-2024 10:00", "20", "In")])))
    assert wh.read_view("device_summary").count() == 1
    jobs.append_readings(wh, cleaning.kept_rows(raw(spark, [("B", "01-01-2024 10:00", "20", "In")])))
    assert wh.read_view("device_summary").count() == 2
    assert sorted(r.id for r in wh.rows().collect()) == [1, 2]
