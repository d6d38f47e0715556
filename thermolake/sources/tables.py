"""Readers for the stored tables the jobs start from.

Each reader returns a lazy DataFrame over Parquet; Catalyst prunes columns and
pushes filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.config import READINGS_TABLE, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_readings(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw reading log as landed: one row per CSV data line, all text.

    Columns: source_file, line_no, arrived_at, id, room_id, noted_date, temp,
    out_in. (source_file, line_no) is the file order; copies of a line that
    landed twice share it. Pass `partitions` to spread a table that is stored in
    too few row groups to be parsed in parallel.
    """
    raw = read_table(spark, data_dir, "raw_readings")
    return raw.repartition(partitions) if partitions else raw


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed readings table: id, device_id, noted_date, temp, location."""
    return read_table(spark, data_dir, READINGS_TABLE)


def read_dashboard_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved dashboard selections: filter_id, device_ids, period_start, period_end."""
    return read_table(spark, data_dir, "dashboard_filters")


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of landed CSV files: source_file, line_no, arrived_at, line."""
    return read_table(spark, data_dir, "landed_lines")
