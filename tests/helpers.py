"""Comparison of query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["ledger_rows", "ledger_uploads", "city_directory", "domain_codes", "upload_slips"]


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (2, float(v), v)
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, float(f"{v:.9g}"), v)
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if v is None:
        return (0,)
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    return (7, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        x, y = float(a[2]), float(b[2])
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    if a[0] == 6:
        return len(a[1]) == len(b[1]) and all(
            _close(p, q, rel, abs_) for p, q in zip(a[1], b[1])
        )
    return a == b


def sorted_rows(rows):
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda t: tuple(x[:2] for x in t))


def rows_match(got, want, rel: float = 1e-9, abs_: float = 1e-9):
    """Return None when the two row lists hold the same rows, else a short
    description of the first difference."""
    g, w = sorted_rows(got), sorted_rows(want)
    if len(g) != len(w):
        return f"row counts differ: {len(g)} vs {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return f"row {i} differs: {a} vs {b}"
    return None


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')"
        )
    return con
