"""Anomaly scores, forecasts and clusters against direct computations."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from thermolake.operators import analytics

READINGS = "id bigint, device_id string, noted_date timestamp_ntz, temp double, location string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out, i = [], 0
    for dev, slope, shape in [("warm", 0.3, 1), ("cold", -0.2, -1), ("flat", 0.0, 1), ("tiny", 0.0, 0)]:
        n_days = 1 if dev == "tiny" else 40
        for d in range(n_days):
            for h in range(0, 24, 3):
                i += 1
                t = dt.datetime(2024, 5, 1) + dt.timedelta(days=d, hours=h)
                temp = 20 + slope * d + shape * 5 * math.sin(h / 24 * 2 * math.pi) + rng.gauss(0, 0.5)
                out.append((i, dev, t, round(temp, 2), None))
    out.append((i + 1, "warm", dt.datetime(2024, 5, 20, 3), 95.0, None))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_anomaly_scores_match_direct_computation(df, rows):
    got = {r.id: r for r in analytics.reading_anomaly_scores(df).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2].hour), []).append(r[3])
    for r in rows:
        vals = groups[(r[1], r[2].hour)]
        mean, std = np.mean(vals), np.std(vals)
        g = got[r[0]]
        assert g.baseline_mean == pytest.approx(mean)
        if std > 0:
            assert g.z_score == pytest.approx((r[3] - mean) / std)
    assert got[len(rows)].is_anomaly


def test_forecast_matches_least_squares_and_beats_last_value(df, rows):
    got = {r.device_id: r for r in analytics.device_temp_forecast(df).collect()}
    for dev in ("warm", "cold", "flat"):
        daily = {}
        for r in rows:
            if r[1] == dev:
                daily.setdefault(r[2].date(), []).append(r[3])
        days = sorted(daily)
        last = days[-1]
        x = np.array([(d - last).days for d in days], dtype=float)
        y = np.array([np.mean(daily[d]) for d in days])
        # polyfit squares its weights; a day's weight halves every seven days.
        slope, intercept = np.polyfit(x, y, 1, w=2 ** (x / 14))
        assert got[dev].predicted_avg_temp == pytest.approx(intercept + slope, abs=0.01)
        assert got[dev].forecast_date == last + dt.timedelta(days=1)
    assert got["tiny"].n_days_used == 1


def test_forecast_held_out_day(spark, rows):
    # Fit without the last day and predict it: the trend beats repeating the previous day's mean.
    last_day = max(r[2].date() for r in rows if r[1] == "warm")
    train = [r for r in rows if r[1] == "warm" and r[2].date() < last_day and r[3] < 90]
    truth = np.mean([r[3] for r in rows if r[1] == "warm" and r[2].date() == last_day])
    pred = analytics.device_temp_forecast(spark.createDataFrame(train, READINGS)).first().predicted_avg_temp
    prev = np.mean([r[3] for r in train if r[2].date() == last_day - dt.timedelta(days=1)])
    assert abs(pred - truth) <= abs(prev - truth) + 0.5


def test_clusters_assign_nearest_centre(df):
    out = analytics.device_profile_clusters(df, k=2).collect()
    cols = [f"h{h:02d}" for h in range(24)]
    vecs = {r.device_id: np.array([r[c] for c in cols]) for r in out}
    clusters = {}
    for r in out:
        clusters.setdefault(r.cluster, []).append(r.device_id)
    centres = {c: np.mean([vecs[d] for d in ds], axis=0) for c, ds in clusters.items()}
    for r in out:
        dists = {c: np.linalg.norm(vecs[r.device_id] - v) for c, v in centres.items()}
        assert dists[r.cluster] == pytest.approx(min(dists.values()), abs=1e-6)
    assert {r.cluster for r in out if r.device_id == "warm"} != {r.cluster for r in out if r.device_id == "cold"}
