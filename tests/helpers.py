"""Comparison of a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ad_clicks", "ad_catalog", "user_labels", "model_scores", "token_vectors"]


def duck_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), places)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def normalise(pdf: pd.DataFrame, cols, places=6):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray, dict)) and pd.isna(x)) else x, places) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str, places: int = 6):
    got = spark_df.toPandas()
    want = duck_rows(sql, data_dir)
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = normalise(got, cols, places), normalise(want, cols, places)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
