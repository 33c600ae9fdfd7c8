"""Order-insensitive comparison of a Spark result with an expected-result DuckDB query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("mushroom", "specimens", "users", "recommendations", "events_recommendation",
          "signups", "deletions", "proposals", "commands", "specimen_identifications", "command_attempts")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def rows_of_df(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(a, b) -> tuple[bool, str]:
    key = lambda r: tuple((x is None, str(x)) for x in r)
    sa, sb = sorted(a, key=key), sorted(b, key=key)
    if len(sa) != len(sb):
        return False, f"{len(sa)} rows vs {len(sb)} rows"
    for x, y in zip(sa, sb):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return True, ""
