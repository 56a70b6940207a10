"""Helpers to compare a Spark result with a reference result, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = (
    "trips", "drivers", "trip_messages", "enriched_messages", "aggregated_messages", "metric_totals", "cache_entries",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype("string")
        elif col.dtype == object:
            out[c] = col.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    keys = [c for c in a.columns if c not in floats]
    if keys:
        a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    else:
        a = a.sort_values(floats).reset_index(drop=True)
        e = e.sort_values(floats).reset_index(drop=True)
    for c in keys:
        left = a[c].astype("string").fillna("<null>")
        right = e[c].astype("string").fillna("<null>")
        bad = left != right
        assert not bad.any(), f"column {c} differs:\n{pd.concat([a[bad].head(), e[bad].head()])}"
    for c in floats:
        x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
        y = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
        same = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        assert same.all(), f"column {c} differs at rows {np.where(~same)[0][:5]}: {x[~same][:5]} vs {y[~same][:5]}"
