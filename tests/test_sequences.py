"""Sequence and distribution operators against brute-force Python versions.

The inputs include a busy device whose readings span many hour buckets (to
exercise the bucket borders), repeated times, silences and a single reading.
"""

import datetime as dt
import itertools
import random
import statistics

import pytest

from thermolake.operators import distribution, sequences

READINGS = "id bigint, device_id string, noted_date timestamp_ntz, temp double, location string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out, i = [], 0
    base = dt.datetime(2024, 3, 30, 22, 0)
    for dev, n, step in [("busy", 400, 7), ("sparse", 40, 95), ("single", 1, 1), ("twins", 30, 31)]:
        t = base
        for _ in range(n):
            t = t + dt.timedelta(minutes=rng.choice([step, step, 0, step * 3, 61]), seconds=rng.choice([0, 0, 30]))
            i += 1
            out.append((i, dev, t, round(rng.uniform(-5, 90), 2), rng.choice(["In", "Out", None])))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, READINGS).repartition(7)


def by_device(rows):
    out = {}
    for r in rows:
        out.setdefault(r[1], []).append(r)
    return out


def test_temp_jumps(df, rows):
    expected = set()
    for dev, rs in by_device(rows).items():
        rs = sorted(rs, key=lambda r: (r[2], r[0]))
        for a, b in zip(rs, rs[1:]):
            if abs(b[3] - a[3]) > 10:
                expected.add((b[0], round(a[3], 6)))
    got = {(r.id, round(r.prev_temp, 6)) for r in sequences.temp_jumps(df).collect()}
    assert got == expected


def test_reading_gaps(df, rows):
    expected = set()
    for dev, rs in by_device(rows).items():
        ts = sorted({r[2] for r in rs})
        for a, b in zip(ts, ts[1:]):
            if (b - a) > dt.timedelta(minutes=60):
                expected.add((dev, a, b, (b - a).total_seconds() / 60))
    got = {(r.device_id, r.gap_start, r.gap_end, r.gap_minutes) for r in sequences.device_reading_gaps(df).collect()}
    assert got == expected


def test_sessions(df, rows):
    expected = set()
    for dev, rs in by_device(rows).items():
        rs = sorted(rs, key=lambda r: (r[2], r[0]))
        session = [rs[0]]
        for prev, cur in zip(rs, rs[1:]):
            if cur[2] - prev[2] > dt.timedelta(minutes=30):
                expected.add((dev, session[0][2], session[-1][2], len(session)))
                session = []
            session.append(cur)
        expected.add((dev, session[0][2], session[-1][2], len(session)))
    got = {(r.device_id, r.session_start, r.session_end, r.n_readings) for r in sequences.device_sessions(df).collect()}
    assert got == expected


def runs_of(rows, key):
    """Each device's readings in order, cut where the key changes."""
    for dev, rs in by_device(rows).items():
        for k, run in itertools.groupby(sorted(rs, key=lambda r: (r[2], r[0])), key):
            yield dev, k, list(run)


@pytest.mark.parametrize("threshold", [-10.0, 20.0, 40.0, 85.0, 100.0])
def test_alert_episodes(df, rows, threshold):
    expected = {
        (dev, run[0][2], run[-1][2], len(run), max(r[3] for r in run))
        for dev, hot, run in runs_of(rows, lambda r: r[3] >= threshold)
        if hot
    }
    assert set(map(tuple, sequences.alert_episodes(df, threshold).collect())) == expected


def test_stuck_runs_over_many_hours(spark, rows):
    # Temperatures in steps of 50 degrees, so that runs end inside of hours and also last for many.
    coarse = [(*r[:3], r[3] // 50 * 50, r[4]) for r in rows]
    expected = {
        (dev, run[0][0], run[0][2], run[-1][2], len(run), temp)
        for dev, temp, run in runs_of(coarse, lambda r: r[3])
        if len(run) >= 2 and run[-1][2] - run[0][2] >= dt.timedelta(hours=1)
    }
    got = sequences.stuck_runs(spark.createDataFrame(coarse, READINGS).repartition(7), min_readings=2, min_hours=1)
    assert expected and set(map(tuple, got.collect())) == expected


def test_indoor_outdoor_difference(df, rows):
    expected = set()
    for rs in by_device(rows).values():
        seen = None
        for r in sorted((r for r in rs if r[4]), key=lambda r: (r[2], r[4] == "In", r[0])):
            if r[4] == "Out":
                seen = r
            elif seen and r[2] - seen[2] <= dt.timedelta(minutes=180):
                expected.add((r[0], seen[0]))
    got = {(r.id, r.outdoor_id) for r in sequences.indoor_outdoor_difference(df, 180).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "operator", ["device_reading_gaps", "consecutive_intervals", "temp_jumps", "device_sessions", "alert_episodes", "stuck_runs", "indoor_outdoor_difference"]
)
def test_readings_are_scanned_and_shuffled_once(spark, df, scratch, operator):
    df.write.parquet(f"{scratch}/readings")
    found = getattr(sequences, operator)(spark.read.parquet(f"{scratch}/readings"))
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert (final.count("FileScan"), final.count("ReusedExchange")) == (1, 1)


def test_rolling_mean(df, rows):
    got = {r.id: (r.n_window, r.mean_24h) for r in sequences.rolling_mean(df, 24).collect()}
    for r in rows:
        window = [x[3] for x in rows if x[1] == r[1] and r[2] - dt.timedelta(hours=24) < x[2] <= r[2]]
        assert got[r[0]][0] == len(window)
        assert got[r[0]][1] == pytest.approx(sum(window) / len(window))


def test_exact_percentiles_and_intervals(df, rows):
    got = {r.device_id: r for r in distribution.device_temp_percentiles(df).collect()}
    for dev, rs in by_device(rows).items():
        temps = sorted(r[3] for r in rs)

        def q(p):
            pos = p * (len(temps) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(temps) - 1)
            return temps[lo] + (pos - lo) * (temps[hi] - temps[lo])

        assert got[dev].n_readings == len(temps)
        assert got[dev].p50 == pytest.approx(q(0.5))
        assert got[dev].p95 == pytest.approx(q(0.95))
    intervals = {r.device_id: r for r in distribution.device_sampling_intervals(df).collect()}
    for dev, rs in by_device(rows).items():
        ts = sorted({r[2] for r in rs})
        gaps = [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
        r = intervals[dev]
        assert (r.n_times, r.n_intervals) == (len(ts), len(ts) - 1)
        if gaps:
            assert (r.min_interval_s, r.max_interval_s) == (min(gaps), max(gaps))
            assert r.median_interval_s == pytest.approx(statistics.median(gaps))
        else:
            assert r.median_interval_s is None


def test_approximate_estimates_within_bounds(df, rows):
    got = {r.device_id: r for r in distribution.approx_device_percentiles(df).collect()}
    for dev, rs in by_device(rows).items():
        temps = sorted(r[3] for r in rs)
        n = len(temps)
        for q, est in ((0.5, got[dev].p50_est), (0.95, got[dev].p95_est)):
            ranks = [i + 1 for i, t in enumerate(temps) if t == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)
    days = {r.reading_date: r.n_devices_est for r in distribution.approx_distinct_devices_by_day(df).collect()}
    exact = {}
    for r in rows:
        exact.setdefault(r[2].date(), set()).add(r[1])
    assert days == {d: len(v) for d, v in exact.items()}
