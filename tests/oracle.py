"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import os

import datetime

import duckdb
import pandas as pd

_EPOCH = datetime.date(1970, 1, 1)


def _scalar(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        return (v - _EPOCH).days * 86_400_000_000
    if isinstance(v, (int, str, bool)):
        return v
    return str(v)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for col in frame.columns:
        s = frame[col]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            out[col] = s.astype("object")
        else:
            out[col] = s.map(_scalar)
    out = out.astype("object").where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda c: c.map(repr)).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _normalise(got), _normalise(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = (a.map(repr) != b.map(repr)).any(axis=1)
    assert not diff.any(), f"first differing rows:\n{a[diff].head()}\n{b[diff].head()}"
