"""Compare a Spark result with a DuckDB statement or with rows computed another way."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["area_income", "area_income_updates", "raw_csv_lines"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    # Exact columns first; floats only coarsely, as a tie-breaker.
    key = []
    for x in row:
        if isinstance(x, float):
            key.append((2, "nan" if math.isnan(x) else f"{x:.5g}"))
        else:
            key.append((x is None, str(type(x)), str(x)))
    exact = [k for k, x in zip(key, row) if not isinstance(x, float)]
    return exact, key


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=rel)
    return a == b


def normalized(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=_sort_key)


def assert_rows_close(got, expected, rel: float = 1e-9, ordered: bool = False):
    g = [tuple(_plain(v) for v in r) for r in got]
    e = [tuple(_plain(v) for v in r) for r in expected]
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for a, b in zip(g, e):
        assert _close(a, b, rel), (a, b)


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False):
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    assert_rows_close([tuple(r) for r in df.collect()], expected, rel, ordered)
