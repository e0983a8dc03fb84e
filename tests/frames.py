"""Helpers for comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bars", "instruments", "dividends", "price_csv_lines", "training_log_lines", "train_settings", "models"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_ts(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s


def spark_pdf(df) -> pd.DataFrame:
    pdf = df.toPandas()
    return pdf.apply(_norm_ts)


def _is_null(a) -> bool:
    return (a is None or a is pd.NaT or a is pd.NA
            or (isinstance(a, (float, np.floating)) and math.isnan(a)))


def _same(a, b, rel: float, abs_: float) -> bool:
    a_null, b_null = _is_null(a), _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (list, np.ndarray)) or isinstance(b, (list, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    if isinstance(a, (datetime.date, pd.Timestamp)) or isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Rows must match one to one on ``key``; values within the tolerances."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got = _norm_frame(got).sort_values(key, kind="mergesort").reset_index(drop=True)
    want = _norm_frame(want).sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())):
            if not _same(a, b, rel, abs_):
                bad.append((col, i, a, b, {k: got[k][i] for k in key}))
                if len(bad) > 10:
                    break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def _norm_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.apply(_norm_ts)
