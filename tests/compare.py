"""Order-insensitive comparison of result frames."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(got.columns)
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
