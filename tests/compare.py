"""Helpers to compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("sold_homes", "unsold_homes", "sale_outcomes", "price_submissions", "home_csv_lines",
          "home_columns")


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def normalized(rows, digits: int = 10):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def sql_rows(root: str, sql: str, columns=None):
    """Rows of ``sql``; with ``columns``, reordered to those names (case-insensitive)."""
    con = duck(root)
    try:
        cur = con.execute(sql)
        names = [d[0].lower() for d in cur.description]
        rows = cur.fetchall()
    finally:
        con.close()
    if columns is None:
        return rows
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def assert_same(df, root: str, sql: str, digits: int = 10):
    got = normalized([tuple(r) for r in df.collect()], digits)
    want = normalized(sql_rows(root, sql, df.columns), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
