"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "log_files", "serial_lines", "adapter_replies", "can_frames",
          "condition_tests", "detectors", "detector_nodes"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        return _norm(pd.Timestamp(v), digits)
    if isinstance(v, dt.date):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def rows(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x,
                               digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits: int = 6) -> list[tuple]:
    pdf = df.toPandas()
    return rows(pdf, digits)


def assert_same(spark_df, duck_pdf: pd.DataFrame, digits: int = 6) -> None:
    assert list(spark_df.columns) == list(duck_pdf.columns), (spark_df.columns, list(duck_pdf.columns))
    a, b = spark_rows(spark_df, digits), rows(duck_pdf, digits)
    assert len(a) == len(b), f"{len(a)} Spark rows vs {len(b)} SQL rows"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
