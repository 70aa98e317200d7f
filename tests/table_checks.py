"""Test tables and the comparison of results.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ["records", "commits", "landed_files", "source_positions", "topic_configs", "record_deletions"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable form of a result: UTC-naive microsecond timestamps, plain
    Python values, rows sorted."""
    import datetime as dt

    df = df.copy()
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]")
        elif col.dtype == object and col.map(lambda v: isinstance(v, dt.date)).any():
            df[c] = pd.to_datetime(col).astype("datetime64[us]")
        elif col.dtype == object:
            df[c] = col.map(
                lambda v: None
                if v is None or (isinstance(v, float) and v != v)
                else (bytes(v) if isinstance(v, (bytes, bytearray)) else v)
            )
        elif pd.api.types.is_float_dtype(col) or pd.api.types.is_integer_dtype(col):
            df[c] = col.astype("float64")
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    expected = expected.copy()
    expected.columns = list(got.columns)
    a, b = normalize(got), normalize(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    pd.testing.assert_frame_equal(a, b, check_dtype=False, check_exact=False, rtol=1e-9)
