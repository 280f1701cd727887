"""Row-set comparison of a Spark result with a DuckDB result, for tests.

Rows are matched as multisets. Floating-point columns compare with a small
relative tolerance because sums may add in a different order; everything
else compares exactly.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """``None`` when both frames hold the same rows (same columns, any order), else a message."""
    if list(got.columns) != list(expected.columns):
        return f"columns differ: {list(got.columns)} != {list(expected.columns)}"
    a, b = sorted(_rows(got), key=_key), sorted(_rows(expected), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"first differing row: {x} != {y}"
    return None
