"""Run a DuckDB reference query over the same parquet tables and compare it with a Spark result."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(x):
    if x is None or x is pd.NaT or (isinstance(x, float) and x != x):
        return None
    if isinstance(x, (float, decimal.Decimal)):
        return f"{float(x):.6f}"
    if hasattr(x, "tolist") and not isinstance(x, str):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return str([_cell(v) for v in x])
    return str(x)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        else:
            out[c] = s.map(_cell)
    out = out.astype(object).where(pd.notna(out), None)
    return out.sort_values(list(out.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def differences(spark_df, expected: pd.DataFrame, float_cols=()) -> str:
    """'' when the Spark DataFrame holds exactly the expected rows (as a multiset)."""
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    a, b = _normal(got), _normal(expected)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs reference {len(b)}"
    diff = a.astype(str).compare(b.astype(str))
    if len(diff):
        return f"{len(diff)} rows differ:\n{diff.head(10).to_string()}"
    return ""
