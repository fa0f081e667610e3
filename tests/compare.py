"""Run reference SQL in DuckDB over the raw tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = (
    "market_status",
    "company_listings",
    "daily_bars",
    "news_articles",
    "portfolio_holdings",
    "api_responses",
)


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return _day_or_time(v.to_pydatetime())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _day_or_time(v)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _day_or_time(v: dt.datetime):
    """Midnight datetimes compare as dates: pandas turns DuckDB dates into datetimes."""
    return v.date() if v.time() == dt.time(0) else v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_frames_match(spark_df, sql: str, root: str, key: list[str], rel: float = 1e-9, ignore: tuple = ()):
    """Spark result equals the DuckDB result: same columns, same rows (matched by ``key``)."""
    got = spark_df.toPandas()
    exp = duck(sql, root)
    cols = [c for c in got.columns if c not in ignore]
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    g, e = rows(got[cols]), rows(exp[cols])
    idx = [cols.index(k) for k in key]
    g.sort(key=lambda r: _sort_key(r, idx))
    e.sort(key=lambda r: _sort_key(r, idx))
    for rg, re_ in zip(g, e):
        assert all(_same(x, y, rel) for x, y in zip(rg, re_)), f"\nspark:  {rg}\nduckdb: {re_}\ncolumns: {cols}"
