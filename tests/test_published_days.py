"""Readings written by date, and approximate daily medians."""

import os
import statistics
from collections import defaultdict

import pytest

from thermolake.plans import queries
from thermolake.sources.tables import read_readings


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_readings_by_date_are_pruned_by_date(spark, folder):
    published = queries.publish_partitioned_readings(spark, folder)
    given = read_readings(spark, folder)
    assert {tuple(r) for r in published.select(*given.columns).collect()} == {tuple(r) for r in given.collect()}
    day = published.first().reading_date
    one_day = published.where(published.reading_date == day)
    assert 0 < len(one_day.inputFiles()) and "PartitionFilters: [isnotnull(reading_date" in one_day._jdf.queryExecution().toString()


def test_approximate_daily_medians_are_close(spark, folder):
    days = defaultdict(list)
    for r in read_readings(spark, folder).collect():
        days[r.noted_date.date()].append(r.temp)
    got = {r.reading_date: r for r in queries.approx_daily_median(spark, folder).collect()}
    assert got.keys() == days.keys()
    for day, temps in days.items():
        low, high = statistics.median_low(temps), statistics.median_high(temps)
        assert low - 0.01 <= got[day].median_est <= high + 0.01
