"""Shared test helpers: DuckDB over the data folder, frame comparison, typed-line builders."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from specguard.schema import TYPED_COLUMNS

TABLES = ["order_lines", "new_order_lines", "score_requests", "feature_meta", "feature_glossary",
          "variable_glossary", "model_runs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        elif str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype(str)
    return df


def _as_text(s: pd.Series) -> pd.Series:
    return s.astype(str)


def assert_frames_equal(a: pd.DataFrame, b: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; numbers within tolerance."""
    a, b = _norm(a), _norm(b)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    num = [c for c in a.columns if pd.api.types.is_numeric_dtype(a[c]) and pd.api.types.is_numeric_dtype(b[c])]
    for df in (a, b):
        for c in df.columns:
            if c not in num:
                df[c] = df[c].astype(object).where(df[c].notna(), None)
    a = a.sort_values(by=list(a.columns), key=_as_text).reset_index(drop=True)
    b = b.sort_values(by=list(b.columns), key=_as_text).reset_index(drop=True)
    for c in a.columns:
        if c in num:
            ok = np.isclose(a[c].astype(float), b[c].astype(float), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = (a[c].astype(str) == b[c].astype(str)).to_numpy()
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}"


_NUMERIC = {"timeutc", "p_quantity", "aff_commission", "offer_final_price", "offer_price", "discount_amount",
            "aff_est_cost", "p_subtotal", "p_totalprice", "p_totalorderamount"}


def typed_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Typed order lines from partial dicts: ts given as 'yyyy-MM-dd HH:mm:ss'; date, time
    and timeutc derived; other columns default to null (numbers to 0 where noted)."""
    out = []
    for r in rows:
        ts = dt.datetime.strptime(r["ts"], "%Y-%m-%d %H:%M:%S")
        full = {c: None for c in TYPED_COLUMNS}
        full.update({"aff_commission": 0.0, "offer_final_price": 100.0, "offer_price": 100.0, "p_quantity": 1.0,
                     "discount_amount": 0.0, "aff_est_cost": 0.0, "p_subtotal": 100.0, "p_totalprice": 100.0,
                     "p_totalorderamount": 100.0})
        full.update(r)
        full["ts"] = ts
        full["date"] = ts.date()
        full["time"] = ts.strftime("%H:%M:%S")
        full["timeutc"] = (ts - dt.datetime(1970, 1, 1)).total_seconds() / 86400.0
        out.append(tuple(full[c] for c in TYPED_COLUMNS))
    schema = ", ".join(
        f"{c} {'timestamp_ntz' if c == 'ts' else 'date' if c == 'date' else 'double' if c in _NUMERIC else 'string'}"
        for c in TYPED_COLUMNS
    )
    return spark.createDataFrame(out, schema)
