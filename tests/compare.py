"""Helpers that compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("issue_docs", "comment_docs", "user_docs", "listing_pages", "repositories", "gazetteer",
          "issue_vectors", "search_requests", "issue_refetches", "recorded_responses")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps([_norm(x) for x in v.values()], ensure_ascii=False)
    if isinstance(v, (list, tuple, np.ndarray)):
        return json.dumps([_norm(x) for x in list(v)], ensure_ascii=False)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns=None) -> list:
    columns = columns or df.columns
    rows = df.select(*columns).collect()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck_rows(con, sql: str, columns) -> list:
    pdf = con.execute(sql).df()
    return rows_of_pandas(pdf, columns)


def diff(a: list, b: list, limit: int = 3):
    """Rows only in ``a`` and rows only in ``b`` (multiset difference), a few of each."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)
