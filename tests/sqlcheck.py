"""Compare a Spark result with DuckDB running SQL that states the same result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ("review_corpus", "review_messages", "review_pages", "product_seeds")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, datetime.datetime):
        # Both sides compared as naive UTC (PySpark gives naive local time).
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(sdf) -> list:
    cols = sdf.columns
    return rows_of(pd.DataFrame([tuple(r) for r in sdf.collect()], columns=cols, dtype=object),
                   cols)


def assert_same_rows(sdf, sql: str, tables_dir: str) -> None:
    expected = duckdb_frame(sql, tables_dir)
    cols = sdf.columns
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = spark_rows(sdf)
    want = rows_of(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
