"""Run reference SQL in DuckDB over Parquet tables and compare row multisets with Spark."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
          "qualifying", "status")


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def assert_same(df, sql: str, folder: str, digits: int = 6) -> None:
    cols, rows = duck(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(norm(v, digits) for v in r) for r in df.collect())
    want = Counter(tuple(norm(v, digits) for v in r) for r in rows)
    missing, extra = list((want - got).elements())[:5], list((got - want).elements())[:5]
    assert got == want, f"missing {missing} extra {extra}"
