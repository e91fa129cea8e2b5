"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("customers", "purchases", "product_returns", "marketing_spend")


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, decimal.Decimal):
            out.append((1, f"{float(v):.6e}"))
        elif isinstance(v, int) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6e}"))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return out


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (tuple, list)) or isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (float, decimal.Decimal, int)) and isinstance(b, (float, decimal.Decimal, int)):
        if isinstance(a, float) or isinstance(b, float):
            fa, fb = float(a), float(b)
            if math.isinf(fa) or math.isinf(fb):
                return fa == fb
            return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def assert_matches_sql(df, sql: str, source_dir: str, tol: float = 1e-9, check_names: bool = True):
    """Assert that ``df`` holds the same multiset of rows as ``sql`` run by DuckDB."""
    names, expected = duckdb_rows(sql, source_dir)
    if check_names:
        assert list(df.columns) == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert _same(g, e, tol), f"row differs:\n spark  {g}\n duckdb {e}"
