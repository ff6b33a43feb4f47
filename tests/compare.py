"""Helpers for tests: run reference SQL in DuckDB over a data folder and compare with Spark output."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("measurements", "archive_files", "file_records")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(values) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in values]


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, columns: list[str] | None = None, rel: float = 1e-9):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows (floats within `rel`)."""
    cols = columns or spark_df.columns
    got = _rows(spark_df.select(*[f"`{c}`" for c in cols]).collect())
    ref_df = duckdb_frame(sql, data_dir)
    ref = _rows(ref_df[cols].itertuples(index=False, name=None))
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"
    got_s = sorted(got, key=_key)
    ref_s = sorted(ref, key=_key)
    bad = [(g, r) for g, r in zip(got_s, ref_s) if not all(_close(x, y, rel) for x, y in zip(g, r))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
