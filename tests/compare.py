"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ["client_master", "zone_master", "counter_readings", "crossings", "detections"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.timedelta):
        return ("iv", round(v.total_seconds() * 1_000_000))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def _split(record, columns):
    """Exact part (everything but floats) and float part of a row."""
    exact, floats = [], []
    for c in columns:
        v = record[c]
        if isinstance(v, float):
            exact.append(("f",))
            floats.append(v)
        else:
            exact.append(norm(v))
    return tuple(exact), tuple(floats)


def rows_of(records, columns):
    out = {}
    for r in records:
        k, f = _split(r, columns)
        out.setdefault(k, []).append(f)
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None or math.isnan(x) or math.isnan(y):
            if not ((x is None or math.isnan(x)) and (y is None or math.isnan(y))):
                return False
        elif abs(x - y) > max(abs_, rel * max(abs(x), abs(y))):
            return False
    return True


def spark_rows(df, columns):
    return rows_of([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)


def diff(df, con, sql):
    """Rows only in the Spark result, rows only in the SQL result, and both row counts.

    Rows match when all non-float values are equal and floats agree to about
    nine significant digits.
    """
    cols = df.columns
    a, b = spark_rows(df, cols), duck_rows(con, sql, cols)
    only_a, only_b = Counter(), Counter()
    for k in set(a) | set(b):
        xs = sorted(a.get(k, []), key=lambda t: tuple(-1e300 if v is None else v for v in t))
        ys = sorted(b.get(k, []), key=lambda t: tuple(-1e300 if v is None else v for v in t))
        unmatched = list(ys)
        for x in xs:
            hit = next((i for i, y in enumerate(unmatched) if _close(x, y)), None)
            if hit is None:
                only_a[(k, x)] += 1
            else:
                unmatched.pop(hit)
        for y in unmatched:
            only_b[(k, y)] += 1
    return only_a, only_b, sum(len(v) for v in a.values()), sum(len(v) for v in b.values())
