"""Helpers to compare Spark results with DuckDB reference SQL."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["archive", "messages", "crawl_lines", "id_lists"]


def tables_dir(name: str) -> str:
    """'odd' or an 'sfX' folder under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_norm_value, v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if type(v) is dt.date:  # DuckDB hands dates over as times
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item())
    if isinstance(v, int):
        return int(v)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm_value(None if (not isinstance(v, (str, bytes, list, np.ndarray)) and pd.isna(v)) else v)
                         for v in rec))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return rows(df.toPandas())


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got = spark_rows(spark_df)
    want = rows(expected)
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
