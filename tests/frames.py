"""Comparison of result frames: same rows, NULLs equal, floats within a tolerance."""

from __future__ import annotations

import math

import pandas as pd


def normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64") or str(out[c].dtype).startswith("date"):
            out[c] = pd.to_datetime(out[c]).dt.date
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(out[c]).dt.date
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (1, "")
    if isinstance(v, float):
        return (0, f"{v:.6e}")
    return (0, str(v))


def _rows(pdf: pd.DataFrame, columns, key):
    recs = [tuple(None if (x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT) else x for x in r)
            for r in pdf[columns].itertuples(index=False, name=None)]
    idx = [columns.index(k) for k in key]
    return sorted(recs, key=lambda r: tuple(_sort_key(r[i]) for i in idx) + tuple(_sort_key(x) for x in r))


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rel=1e-9, abs_tol=1e-9, max_report=5):
    """Rows of ``actual`` equal rows of ``expected`` as multisets (ordered by ``key``)."""
    actual, expected = normalise(actual), normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    columns = list(actual.columns)
    key = list(key or columns)
    bad = []
    for ra, re_ in zip(_rows(actual, columns, key), _rows(expected, columns, key)):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
