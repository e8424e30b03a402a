"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

from ledgerscope.operators.sqltext import render
from ledgerscope.plans.settings import RunSettings

# The last day of the test tables.
AS_OF = "2026-12-31"

TABLES = ["chain_transactions", "traces", "logs", "token_transfers", "lp_events",
          "contract_embedding", "token_explanations", "protocols"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str, settings: RunSettings | None = None) -> pd.DataFrame:
    s = settings or RunSettings.of(AS_OF)
    return duck(data_dir).sql(render(sql, s.as_of, s.now)).to_arrow_table().to_pandas()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, settings: RunSettings | None = None,
                cols: list[str] | None = None) -> int:
    got = spark_df.toPandas()
    want = run_sql(data_dir, sql, settings)
    cols = cols or list(got.columns)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    g = sorted(_rows(got, cols), key=_sort_key)
    w = sorted(_rows(want, cols), key=_sort_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert _close(a, b), f"row {i}: spark {a} != duckdb {b}"
    return len(g)
