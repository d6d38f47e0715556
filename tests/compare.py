"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("raw_readings", "landed_lines", "temperature_readings", "dashboard_filters")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def _close(a, b, tol: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 1:
        x, y = a[1], b[1]
        if x == y:
            return True
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return a == b


def compare(spark_df, data_dir: str, sql: str, tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {got_cols} sql {cols}")
        return problems
    got = sorted(tuple(_norm(v) for v in r) for r in spark_df.collect())
    exp = sorted(tuple(_norm(v) for v in r) for r in expected)
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} sql {len(exp)}")
    for g, e in zip(got, exp):
        if not all(_close(a, b, tol) for a, b in zip(g, e)):
            problems.append(f"spark {g} != sql {e}")
            if len(problems) >= limit:
                break
    return problems
