"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "spend_aggregated", "customers", "framework_category_pillar", "transformed_spend",
    "series_watchlist", "tuned_parameters", "uk_holidays",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, rel: float):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(rel * max(abs(a), abs(b)), 1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(values, columns, rel):
    return [tuple(_norm(v, rel) for v in r) for r in values]


def assert_same_rows(spark_df, sql: str, root: str, rel: float = 1e-7, ordered: bool = False):
    """Spark rows equal the statement's rows as a multiset (or in order), doubles to ``rel``."""
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], cols, rel)
    con = duck(root)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall(), want_cols, rel)
    assert [c.lower() for c in want_cols] == [c.lower() for c in cols], (want_cols, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        ok = len(g) == len(w) and all(_close(x, y, rel) for x, y in zip(g, w))
        assert ok, f"row {i}: {g} != {w}"
