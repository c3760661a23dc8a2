"""Comparing a Spark result with a DuckDB result, order-insensitively."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["coins", "daily_prices", "search_interest", "investor_survey", "coin_rankings"]


def duckdb_result(base: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def rows_match(a, b, rel=1e-9):
    """True when two row lists hold the same rows, floats equal within ``rel``."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted(a, key=lambda r: tuple(_sortable(x) for x in r))
    sb = sorted(b, key=lambda r: tuple(_sortable(x) for x in r))
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if not _same(x, y, rel):
                return False, f"first difference: {ra} vs {rb}"
    return True, ""


def _sortable(x):
    if x is None:
        return (0, "")
    if isinstance(x, bool):
        return (1, str(x))
    if isinstance(x, (int, float)) or hasattr(x, "__float__"):
        f = float(x)
        return (2, float("inf") if math.isnan(f) else float(f"{f:.6g}"))
    return (3, str(x))


def _same(x, y, rel):
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, bool) or isinstance(y, bool):
        return bool(x) == bool(y)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) or hasattr(y, "__float__") and not isinstance(y, str):
        fx, fy = float(x), float(y)
        if math.isnan(fx) or math.isnan(fy):
            return math.isnan(fx) and math.isnan(fy)
        return abs(fx - fy) <= rel * max(1.0, abs(fx), abs(fy))
    return x == y
