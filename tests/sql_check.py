"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

# Relative tolerance for doubles: sums may add the same values in another order.
REL_TOL = 1e-9


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(row):
    """Row key without its doubles, to pair rows that differ only in the last
    bits of a sum."""
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _close(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=REL_TOL, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, label=""):
    a, e = _bag(actual), _bag(expected)
    missing, extra = e - a, a - e
    if missing or extra:
        # Pair the leftovers that agree up to floating-point summation order.
        pool: dict = {}
        for row, n in extra.items():
            pool.setdefault(_coarse(row), []).extend([row] * n)
        unmatched = []
        for row, n in missing.items():
            for _ in range(n):
                cands = pool.get(_coarse(row), [])
                hit = next((i for i, c in enumerate(cands) if _close(row, c)), None)
                if hit is None:
                    unmatched.append(row)
                else:
                    cands.pop(hit)
        leftover = [r for rows in pool.values() for r in rows]
        if unmatched or leftover:
            raise AssertionError(
                f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected;"
                f" missing {unmatched[:5]}; extra {leftover[:5]}"
            )


def assert_matches_sql(df, sql: str, tables_dir: str, label: str = "") -> int:
    con = duck_views(tables_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == names, f"{label}: columns {df.columns} != {names}"
    actual = spark_rows(df)
    assert_same_rows(actual, expected, label)
    return len(actual)
