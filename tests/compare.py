"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDING_TABLES = ("price_bars", "profile_payloads", "statement_payloads", "landed_files", "watchlists")


def duckdb_rows(root: str, sql: str):
    """Run reference SQL over the landing tables of ``root``; returns (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def multiset(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, ref_rows, digits: int = 10, show: int = 5):
    """Rows only on one side (up to ``show`` each); empty lists mean equal."""
    a, b = multiset(spark_rows, digits), multiset(ref_rows, digits)
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return only_a, only_b
