"""Comparison of a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["factory", "material", "product", "bom", "inventory", "company", "sales_order",
          "order_line", "purchase", "purchase_line", "status_change", "request_log", "courier", "vendor", "employee",
          "product_weight"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    import datetime as _dt
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        if np.isnan(v):
            return None
        return int(v) if float(v).is_integer() else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9):
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == list(expected.columns), (list(got_pd.columns), list(expected.columns))
    got, exp = rows_of(got_pd), rows_of(expected)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b or (a is None and b is None), (g, e)
