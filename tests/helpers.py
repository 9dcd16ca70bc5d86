"""Helpers for comparing Spark results with DuckDB and with expectations."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("D", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("T", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6))
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(folder: str):
    """DuckDB with every Parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()
