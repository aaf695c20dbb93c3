"""Comparing a Spark result with a DuckDB result, row by row on a key."""

from __future__ import annotations

import datetime
import json
import os

import numpy as np
import pandas as pd

TABLES = ["trade_records", "depth_records", "kline_records", "other_records", "ws_frames"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.sql(sql).df()


def _is_date_column(s: pd.Series) -> bool:
    first = s.dropna().head(1).tolist()
    return s.dtype == object and bool(first) and isinstance(first[0], datetime.date)


def _normalise(df: pd.DataFrame, keys: list[str], json_columns: tuple[str, ...]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if _is_date_column(s):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True) if getattr(s.dt, "tz", None) is None else s.dt.tz_convert("UTC")
            micros = (s - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
            df[c] = micros.astype("Int64")
        elif c in json_columns:
            df[c] = s.map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
        elif s.dtype == object:
            df[c] = s.map(lambda v: v.tolist() if isinstance(v, np.ndarray) else v).map(
                lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v
            )
    return df.sort_values(keys).reset_index(drop=True)


def differences(spark_df: pd.DataFrame, duck_df: pd.DataFrame, keys: list[str], json_columns: tuple[str, ...] = (), rtol: float = 1e-9) -> list[str]:
    """Human-readable differences; empty when the two results agree."""
    problems: list[str] = []
    if list(spark_df.columns) != list(duck_df.columns):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}")
        return problems
    a = _normalise(spark_df, keys, json_columns)
    b = _normalise(duck_df, keys, json_columns)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    m = a.merge(b, on=keys, how="outer", suffixes=("_s", "_d"), indicator=True)
    only = m[m["_merge"] != "both"]
    if len(only):
        problems.append(f"{len(only)} keys on one side only, e.g. {only[keys + ['_merge']].head(3).to_dict('records')}")
    m = m[m["_merge"] == "both"]
    for c in a.columns:
        if c in keys:
            continue
        x, y = m[c + "_s"], m[c + "_d"]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xx, yy = x.astype(float), y.astype(float)
            ok = np.isclose(xx, yy, rtol=rtol, atol=1e-12, equal_nan=True) | (xx.isna() & yy.isna())
        else:
            ok = [(p is None or p is pd.NA or (isinstance(p, float) and np.isnan(p))) and (q is None or q is pd.NA or (isinstance(q, float) and np.isnan(q))) or p == q for p, q in zip(x, y)]
            ok = np.array(ok, dtype=bool)
        bad = int((~np.asarray(ok)).sum())
        if bad:
            sample = m.loc[~np.asarray(ok), keys + [c + "_s", c + "_d"]].head(3).to_dict("records")
            problems.append(f"{bad} rows differ in {c}, e.g. {sample}")
    return problems
