"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ledger_rows", "session_rows", "plan_rows", "context_requests")


def duckdb_frame(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, str, bool, dt.date)):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, data_dir: str, sql: str, max_report: int = 5):
    """Return a list of differences between a Spark DataFrame and a DuckDB query (empty if equal)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rows, names = duckdb_frame(data_dir, sql)
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rows]
    got.sort(key=_key)
    want.sort(key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:max_report]
    missing = [r for r in want if r not in gs][:max_report]
    if extra:
        problems.append(f"only in spark: {extra}")
    if missing:
        problems.append(f"only in sql: {missing}")
    return problems
