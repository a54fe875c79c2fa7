"""Comparing Spark results with DuckDB results row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from recordshift.sources.extract import REFERENCE_TABLES, SOURCE_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duckdb(sql: str, source_dir: str, columns):
    con = duckdb.connect()
    for name in (*SOURCE_TABLES, *REFERENCE_TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=_key)


def assert_same_rows(df, sql: str, source_dir: str):
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duckdb(sql, source_dir, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got {g}\nwant {w}"
