"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, columns, digits: int):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def spark_rows(df, digits: int = 6):
    return rows_of([r.asDict() for r in df.collect()], df.columns, digits)


def duck_rows(con, sql: str, columns, digits: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    out = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(out, columns, digits)


def assert_same_rows(df, con, sql: str, digits: int = 6):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, df.columns, digits)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")
