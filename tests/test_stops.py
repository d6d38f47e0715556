"""Load and repair jobs that are stopped at every step, and views that follow the stored readings."""

import os

import pytest
from pyspark.sql import functions as F

from thermolake.config import READINGS_TABLE, table_path
from thermolake.operators.keys import number_sorted
from thermolake.plans import jobs, queries
from thermolake.plans.warehouse import ReadingsWarehouse

RAW = "source_file string, line_no bigint, id string, room_id string, noted_date string, temp string, out_in string"


@pytest.fixture()
def raw(spark):
    # Made up for the test: one kept row, one copy, one without a time, one too hot.
    lines = [("A", "01-01-2024 10:00", "20"), ("A", "1-1-2024 10:00", "21"), ("A", None, "20"), ("B", "01-01-2024 10:00", "99")]
    return spark.createDataFrame([("f.csv", n + 2, None, d, t, v, "In") for n, (d, t, v) in enumerate(lines)], RAW)


def stopped(*_, **__):
    raise RuntimeError("stopped")


def outcome(wh):
    report = wh.read_output("cleaning_report").select("n_raw", "n_null", "n_outlier", "n_duplicate", "n_valid").collect()
    rejected = wh.read_output("quarantine").select("line_no", "reason", "n_rows").collect()
    return [tuple(r) for r in wh.rows().select("id", "device_id", "temp").collect()], [tuple(r) for r in report], sorted(map(tuple, rejected))


LOADED = [(1, "A", 20.0)], [(4, 1, 1, 1, 1)], [(3, "duplicate", 1), (4, "null", 1), (5, "outlier", 1)]


@pytest.mark.parametrize("step", ["write_output", "max_id", "_insert", "publish"])
def test_a_load_stopped_before_the_publish_is_completed_by_the_next(spark, scratch, raw, monkeypatch, step):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    with monkeypatch.context() as m:
        m.setattr(wh, step, stopped)
        with pytest.raises(RuntimeError):
            jobs.load_readings(wh, lambda: raw)
    assert not wh.has_rows()
    assert jobs.load_readings(wh, lambda: raw).loaded
    assert outcome(wh) == LOADED


def test_a_load_stopped_just_after_the_publish_is_complete(spark, scratch, raw, monkeypatch):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    insert = wh._insert

    def insert_and_stop(*args):
        insert(*args)
        stopped()

    with monkeypatch.context() as m:
        m.setattr(wh, "_insert", insert_and_stop)
        with pytest.raises(RuntimeError):
            jobs.load_readings(wh, lambda: raw)
    assert not jobs.load_readings(wh, lambda: raw).loaded
    assert outcome(wh) == LOADED
    # The batch has no log entry, yet its ids are not used again.
    assert wh.max_id() == 1


def test_repair_replaces_all_rows_or_none(spark, scratch, monkeypatch):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "wh"))
    wh.create_table()
    wh.register_views()
    rows = [(1, "A", 20.0, "in"), (2, "A", 30.0, "In"), (3, "B", 90.0, "In")]
    wh.publish(spark.createDataFrame(rows, "id bigint, device_id string, temp double, location string").withColumn("noted_date", F.lit("2024-01-01").cast("timestamp_ntz")))
    run = spark.sql

    def stop_at_switch(text, *args, **kwargs):
        return stopped() if text.startswith("ALTER VIEW") else run(text, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(spark, "sql", stop_at_switch)
        with pytest.raises(RuntimeError):
            jobs.repair_table(wh)
    assert wh.rows().count() == 3
    for _ in range(2):
        jobs.repair_table(wh)
        assert [(r.id, r.temp, r.location) for r in wh.rows().collect()] == [(1, 20.0, None)]
        assert [tuple(r) for r in wh.read_view("device_summary").collect()] == [("A", 20.0, 1)]
    assert wh.max_id() == 3


def test_registered_views_follow_appended_rows(spark, scratch):
    path = table_path(scratch, READINGS_TABLE)
    row = spark.sql("SELECT 1L AS id, 'a' AS device_id, TIMESTAMP_NTZ '2025-01-01 00:00:00' AS noted_date, 20.0D AS temp, 'In' AS location")
    row.write.parquet(path)
    for _ in range(2):
        assert {tuple(r) for r in queries.register_views(spark, scratch).collect()} == {("device_summary", 1), ("hourly_profile", 1), ("daily_range", 1)}
    row.selectExpr("2L AS id", "'b' AS device_id", "noted_date + INTERVAL 25 HOURS AS noted_date", "temp", "location").write.mode("append").parquet(path)
    assert [spark.table(v).count() for v in ("device_summary", "hourly_profile", "daily_range")] == [2, 2, 2]


def test_an_empty_dashboard_warns(spark, scratch):
    empty = "id bigint, device_id string, noted_date timestamp_ntz, temp double, location string"
    spark.createDataFrame([], empty).write.parquet(table_path(scratch, READINGS_TABLE))
    with pytest.warns(UserWarning, match="no data"):
        assert queries.dashboard_snapshot(spark, scratch).count() == 0


def test_numbering_follows_the_order_over_many_tasks(spark):
    rows = spark.range(5000).select(F.format_string("f%02d", F.col("id") % 37).alias("source_file"), F.col("id").alias("line_no"))
    got = number_sorted(rows.repartition(9), ["source_file", "line_no"], start=5).collect()
    expected = sorted((r.source_file, r.line_no) for r in got)
    assert [(r.source_file, r.line_no) for r in sorted(got, key=lambda r: r.id)] == expected
    assert sorted(r.id for r in got) == list(range(5, 5005))
