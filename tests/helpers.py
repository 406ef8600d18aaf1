"""Comparison helpers: Spark results against DuckDB SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

TABLES = ["users", "patients", "menu_items", "meal_orders", "tiffin_orders", "order_commands",
          "patient_commands", "tiffin_commands", "service_events", "login_attempts", "requests",
          "revocations"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in tuple(r)) for r in df.collect()]


def duck_rows(sql: str, tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same(spark_rows, expected, ordered: bool = False):
    a, b = list(spark_rows), list(expected)
    if not ordered:
        a, b = sorted(a, key=key), sorted(b, key=key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
