"""Row-set comparison of Arrow tables: rows as multisets, floats to a relative 1e-6,
instants compared in UTC, NULL and NaN kept apart."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        v = float(v)
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def normalise(table, columns: list[str]) -> list[tuple]:
    data = [table.column(c).to_pylist() for c in columns]
    rows = [tuple(norm_value(x) for x in rec) for rec in zip(*data)]
    return sorted(rows, key=repr)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_pdf, duck_pdf) -> str | None:
    """Compare two Arrow tables as multisets of rows, floats to a relative 1e-6."""
    if set(spark_pdf.column_names) != set(duck_pdf.column_names):
        return f"columns differ: {spark_pdf.column_names} vs {duck_pdf.column_names}"
    cols = list(spark_pdf.column_names)
    a, b = normalise(spark_pdf, cols), normalise(duck_pdf, cols)
    if len(a) != len(b):
        return f"row count {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if not close(ra, rb):
            return f"first difference: {ra} vs {rb}"
    return None
