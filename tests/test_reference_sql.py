"""Every query with a reference SQL statement returns the same rows as DuckDB."""

import os

import pytest

from compare import compare
from thermolake.plans import queries as q
from thermolake.plans.reference_sql import BY_QUERY

FAST = sorted(BY_QUERY)


@pytest.mark.parametrize("name", FAST)
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{dataset} tables not present")
    problems = compare(getattr(q, name)(spark, data_dir), data_dir, BY_QUERY[name])
    assert not problems, problems


@pytest.mark.parametrize(
    "name", ["cleaning_report", "surrogate_key", "rejected_rows", "device_sessions", "rolling_mean_24h",
             "dashboard_for_saved_filters", "ranking_for_saved_filters", "device_temp_percentiles"]
)
def test_matches_reference_sql_sf001(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    problems = compare(getattr(q, name)(spark, data_dir), data_dir, BY_QUERY[name])
    assert not problems, problems
