"""The parts of the readings table: what stays on record, what a change rewrites, what a merge opens, and packing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from thermolake.functions.parse import TIME_NOTATIONS, parse_time
from thermolake.operators import rollups
from thermolake.plans import jobs
from thermolake.plans.warehouse import ReadingsWarehouse

RAW = "source_file string, line_no bigint, arrived_at timestamp_ntz, room_id string, noted_date string, temp string, out_in string"


def raw_log(spark, *lines, file="f.csv"):
    return spark.createDataFrame([(file, i + 2, dt.datetime(2024, 6, 1), *line, "In") for i, line in enumerate(lines)], RAW)


@pytest.fixture()
def wh(spark, scratch):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    wh.create_table()
    wh.register_views()
    return wh


def merge(wh, raw):
    batch, kept = jobs.clean_batch(wh, raw)
    return jobs.merge_new_readings(wh, kept, batch)


def reports(wh):
    return sorted((r.n_raw, r.n_valid) for r in wh.read_output("cleaning_report").collect())


def summary_agrees(wh):
    fresh = rollups.device_daily_range(wh.rows())
    return set(map(tuple, fresh.collect())) == set(map(tuple, jobs.read_daily_summary(wh).select(*fresh.columns).collect()))


def test_batches_without_readings_keep_report_and_rejected_lines(spark, wh):
    broken = raw_log(spark, ("A", "x", "20"), ("A", "01-01-2024 10:00", "99"))
    assert jobs.load_readings(wh, lambda: broken).report.first().n_raw == 2
    assert not wh.has_rows() and wh.rows().columns == ["id", "device_id", "noted_date", "temp", "location"]
    good = raw_log(spark, ("A", "01-01-2024 10:00", "20"))
    merge(wh, good)
    merge(wh, good)
    assert reports(wh) == [(1, 1), (1, 1), (2, 0)]
    jobs.archive_before(wh, dt.datetime(2025, 1, 1))
    assert wh.rows().isEmpty() and reports(wh) == [(1, 1), (1, 1), (2, 0)]
    assert {r.reason for r in wh.read_output("quarantine").collect()} == {"null", "outlier"}
    assert wh.max_id() == 1 and summary_agrees(wh)


def test_changes_rewrite_only_touched_parts(spark, wh):
    first = raw_log(spark, ("A", "01-01-2024 10:00", "20"), ("A", "01-02-2024 10:00", "20"), ("B", "01-03-2024 10:00", "20"))
    merge(wh, first)
    merge(wh, raw_log(spark, ("C", "01-01-2024 10:00", "20"), file="g.csv"))
    before = set(wh.parts())
    later = raw_log(spark, ("A", "01-02-2024 10:00", "25"), file="z.csv")
    jobs.apply_corrections(wh, first.union(later))
    after = set(wh.parts())
    assert len(before) == 4 and {(p.month) for p in before - after} == {"2024-02"} and len(after - before) == 1
    assert wh.rows().where("temp = 25").count() == 1 and summary_agrees(wh)
    jobs.archive_before(wh, dt.datetime(2024, 1, 31))
    assert {p.month for p in after - set(wh.parts())} == {"2024-01"} and summary_agrees(wh)


def test_a_merge_opens_only_parts_that_can_hold_its_keys(spark, wh):
    for month in range(1, 5):
        merge(wh, raw_log(spark, ("A", f"05-{month}-2024 10:00", "20"), (f"D{month}", "06-03-2024 10:00", "20"), file=f"{month}.csv"))
    new = raw_log(spark, ("D2", "06-03-2024 10:00", "21"), ("D2", "06-03-2024 11:00", "21"), ("E", "05-01-2024 10:00", "21"))
    _, kept = jobs.clean_batch(wh, new)
    (near,) = wh.parts_near(kept)
    opened = wh.stored_rows([near])
    assert [r.device_id for r in opened.collect()] == ["D2"]
    assert sorted((r.device_id, r.noted_date.hour) for r in jobs.unknown_readings(wh, kept).collect()) == [("D2", 11), ("E", 10)]


def test_files_with_bad_headers_are_refused_and_counted(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    for name, text in {"good": "device_id,noted_date,temp\nA,01-01-2024 10:00,20\n", "bad": "device_id,temp\nA,20\n\nB,30\n"}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write(text)
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    report = jobs.load_csv_folder(wh, folder).report.first()
    assert (report.n_raw, report.n_null, report.n_valid) == (3, 2, 1)
    assert [(r.source_file, r.missing, r.n_data) for r in wh.read_output("refused_files").collect()] == [("bad.csv", ["noted_date"], 2)]
    assert not jobs.load_csv_folder(wh, folder).loaded


def test_mixed_time_notations(spark):
    texts = ["31-1-2025 9:05", "2025-01-31 9:05", "2025-1-31 09:05:59", "1-2-2025 9:05:60", "2025-31-01 9:05", "31-01-2025 9:5", "31-1-2025 9:05\n", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time(F.col("t"), TIME_NOTATIONS)).collect()
    at = dt.datetime(2025, 1, 31, 9, 5)
    assert [r[0] for r in got] == [at, at, at.replace(second=59), None, None, None, None, None]


def test_a_load_of_many_days_writes_few_files(spark, wh):
    """However many tasks share the work, a part's sums and a batch's rejected lines are one small file."""
    start = dt.datetime(2024, 1, 1)
    # Made up for the test: on each of six days 40 devices send a reading, and each sends it twice.
    rows = [("f.csv", 100 * day + i, start + dt.timedelta(days=day), f"D{i % 40}", f"{day + 1}-01-2024 10:00", "20", "In")
            for day in range(6) for i in range(80)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.load_by_arrival_day(wh, spark.createDataFrame(rows, RAW))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert wh.rows().count() == 240 and len(wh.parts()) == 6
    for name in ("daily_sums", "quarantine"):
        assert sum(f.endswith(".parquet") for _, _, files in os.walk(f"{wh.root}/{name}") for f in files) == 6
