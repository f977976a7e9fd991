"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ["yellow_trips", "green_trips", "taxi_zones", "trip_files", "weather_responses"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), places)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_bag(a, b) -> tuple[bool, str]:
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"spark-only {only_a} / sql-only {only_b} (sizes {len(a)} vs {len(b)})"
