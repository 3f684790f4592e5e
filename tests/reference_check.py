"""Compare a Spark query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (np.floating,)):
        return _cell(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalised_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(_cell(x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare_with_sql(spark_df, sql: str, folder: str, con: duckdb.DuckDBPyConnection | None = None) -> tuple[int, list]:
    """Return (row count, list of mismatches); empty list when both sides agree."""
    con = con or duckdb_over(folder)
    expected = con.execute(sql).fetchdf()
    actual = spark_df.toPandas()
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(("columns", list(actual.columns), list(expected.columns)))
        return len(actual), problems
    cols = list(actual.columns)
    a = normalised_rows(actual, cols)
    e = normalised_rows(expected, cols)
    if len(a) != len(e):
        problems.append(("row count", len(a), len(e)))
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    if diffs:
        problems.append(("rows", diffs[:5], len(diffs)))
    return len(a), problems
