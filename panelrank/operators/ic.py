"""Information coefficient: rolling correlation of each factor with the next return.

The IC of factor ``f`` at row ``t`` is the Pearson correlation of ``f`` with
``next_return`` over the current and up to ``window - 1`` earlier rows, using
only rows where both are present, and only once ``min_periods`` such pairs
exist.  The value at ``t`` uses the return from ``t`` to ``t + 1`` (look-ahead);
``ic_lag = 1`` lags it one row so that it only uses information up to ``t``.

Two equivalent plans are offered.  Both partition by instrument only, so the
work spreads over instruments and each group is one instrument's series, which
the trading calendar bounds however many instruments the panel holds.

* ``method="series"`` (default): a grouped map over each instrument's series.
  A vectorised NumPy kernel takes every trailing window at once and computes the
  two-pass Pearson correlation, O(rows x window) floating-point work in Arrow
  batches.
* ``method="window"``: Spark sliding-frame windows, ``covar_samp / (stddev_samp
  * stddev_samp)`` (not ``corr``, which raises on a constant window).  Spark
  re-aggregates the whole frame for every row, which measured several times
  slower for eight factors over 60 rows.

A window where either side is constant yields NULL in both plans.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelrank.operators.factors import series_window, trailing

KEY = ["ts_code", "trade_date"]
LABEL = "next_return"
IC_SUFFIX = "_ic"


def add_next_return(df: DataFrame, source: str = "prev_return", label: str = LABEL) -> DataFrame:
    """``next_return`` = the next row's ``prev_return``; kept if already supplied."""
    if label in df.columns:
        return df
    return df.withColumn(label, F.lead(source, 1).over(series_window()))


def factor_names(df: DataFrame, label: str = LABEL) -> list[str]:
    """Every column but the key and the label is a factor."""
    return [c for c in df.columns if c not in (*KEY, label)]


def pearson_over(x: Column, y: Column, window, min_periods: int) -> Column:
    """Pearson correlation over complete pairs in ``window``; NULL below ``min_periods``
    pairs or when either side is constant.  Clamped to [-1, 1] against rounding."""
    pair = x.isNotNull() & y.isNotNull()
    xp, yp = F.when(pair, x), F.when(pair, y)
    corr = F.try_divide(
        F.covar_samp(xp, yp).over(window),
        F.stddev_samp(xp).over(window) * F.stddev_samp(yp).over(window),
    )
    return F.when(F.count(xp).over(window) >= F.lit(min_periods), corr)


def _clamp(c: Column) -> Column:
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def trailing_pearson(x: np.ndarray, y: np.ndarray, window: int, min_periods: int) -> np.ndarray:
    """Pearson correlation of ``x`` and ``y`` over each trailing window of one series.

    Only positions where both are present count; NaN below ``min_periods`` pairs
    or when either side is constant in the window.  Two-pass per window.
    """
    n = len(x)
    if n == 0:
        return np.empty(0)
    ok = ~np.isnan(x) & ~np.isnan(y)
    pad = np.zeros(window - 1)
    view = np.lib.stride_tricks.sliding_window_view
    m = view(np.concatenate([pad, ok.astype(float)]), window)
    xs = view(np.concatenate([pad, np.where(ok, x, 0.0)]), window)
    ys = view(np.concatenate([pad, np.where(ok, y, 0.0)]), window)
    mask = m > 0
    count = m.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        mx = xs.sum(axis=1) / count
        my = ys.sum(axis=1) / count
        dx = np.where(mask, xs - mx[:, None], 0.0)
        dy = np.where(mask, ys - my[:, None], 0.0)
        r = (dx * dy).sum(axis=1) / np.sqrt((dx * dx).sum(axis=1) * (dy * dy).sum(axis=1))
    x_const = np.where(mask, xs, -np.inf).max(axis=1) == np.where(mask, xs, np.inf).min(axis=1)
    y_const = np.where(mask, ys, -np.inf).max(axis=1) == np.where(mask, ys, np.inf).min(axis=1)
    r[(count < min_periods) | x_const | y_const | ~np.isfinite(r)] = np.nan
    return np.clip(r, -1.0, 1.0)


def _ship_by_value() -> None:
    """Serialise this module's kernel by value, so executors need not have the
    library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _series_kernel(names, label, windows, min_periods, ic_lag, keep):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="stable").reset_index(drop=True)
        if label in pdf.columns:
            nxt = pdf[label].to_numpy(dtype=float, na_value=np.nan)
        else:
            prev = pdf["prev_return"].to_numpy(dtype=float, na_value=np.nan)
            nxt = np.append(prev[1:], np.nan)
        out = pdf[[*KEY, *keep]].copy()
        for f in names:
            for suffix, window in windows.items():
                ic = trailing_pearson(pdf[f].to_numpy(dtype=float, na_value=np.nan), nxt, window, min_periods)
                if ic_lag:
                    ic = np.concatenate([np.full(min(ic_lag, len(ic)), np.nan), ic[: max(len(ic) - ic_lag, 0)]])
                out[f + suffix] = ic
        return out

    return run


def ic_suffixes(window: int | Sequence[int]) -> dict[str, int]:
    """Suffix of the IC columns for each window length: ``_ic``, or ``_ic<length>`` if there are several."""
    return {IC_SUFFIX: window} if isinstance(window, int) else {f"{IC_SUFFIX}{w}": w for w in window}


def rolling_ic(
    factors: DataFrame,
    factor_cols: Sequence[str] | None = None,
    window: int | Sequence[int] = 60,
    min_periods: int = 20,
    ic_lag: int = 0,
    label: str = LABEL,
    keep_factors: bool = True,
    method: str = "series",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Adds ``<factor>_ic`` for every factor (wide form), one row per input row.

    ``factors`` holds the key and the factor columns, with ``prev_return`` among
    them unless ``label`` is supplied.  ``ic_lag = 1`` shifts every IC one row
    later within the instrument, which makes the weights causal.

    Several ``window`` lengths give one column each, ``<factor>_ic<length>``, from a
    single pass over the series.  ``carry`` columns are passed through (both with
    ``method="series"`` only).
    """
    names = list(factor_cols) if factor_cols is not None else factor_names(factors, label)
    keep = [*(names if keep_factors else []), *carry]
    if method != "series" and (carry or not isinstance(window, int)):
        raise ValueError("several windows and carried columns need method='series'")
    if method == "series":
        windows = ic_suffixes(window)
        extra = [label] if label in factors.columns else ["prev_return"]
        source = factors.select(*KEY, *dict.fromkeys([*names, *extra, *carry]))
        fields = [source.schema[c] for c in [*KEY, *keep]]
        fields += [StructField(f + suffix, DoubleType()) for f in names for suffix in windows]
        _ship_by_value()
        kernel = _series_kernel(names, label, windows, min_periods, ic_lag, keep)
        return source.groupBy("ts_code").applyInPandas(kernel, StructType(fields))
    labelled = add_next_return(factors, label=label)
    w = trailing(window)
    raw = labelled.withColumns(
        {f + IC_SUFFIX: pearson_over(F.col(f), F.col(label), w, min_periods) for f in names}
    )
    wide = raw.withColumns({f + IC_SUFFIX: _clamp(F.col(f + IC_SUFFIX)) for f in names})
    if ic_lag:
        wide = wide.withColumns(
            {f + IC_SUFFIX: F.lag(f + IC_SUFFIX, ic_lag).over(series_window()) for f in names}
        )
    kept = [*KEY, *keep, *[f + IC_SUFFIX for f in names]]
    return wide.select(*kept)


def ic_long(wide: DataFrame, factor_cols: Sequence[str]) -> DataFrame:
    """Wide ``<factor>_ic`` columns to rows ``(ts_code, trade_date, factor, ts_ic)``,
    without missing values."""
    renamed = wide.select(*KEY, *[F.col(f + IC_SUFFIX).alias(f) for f in factor_cols])
    return (
        renamed.unpivot(KEY, list(factor_cols), "factor", "ts_ic")
        .where(F.col("ts_ic").isNotNull())
    )


def ic_wide(long: DataFrame, factor_cols: Sequence[str]) -> DataFrame:
    """Long IC rows to one row per key with a ``<factor>_ic`` column per factor.

    Repeated ``(key, factor)`` rows are averaged.
    """
    pivoted = long.groupBy(*KEY).pivot("factor", list(factor_cols)).agg(F.avg("ts_ic"))
    return pivoted.select(*KEY, *[F.col(f).alias(f + IC_SUFFIX) for f in factor_cols])


def wide_ic_rows(wide: DataFrame, factor_cols: Sequence[str]) -> DataFrame:
    """Keys with at least one IC, IC columns only: the wide table straight from
    :func:`rolling_ic`, equal to ``ic_wide(ic_long(...))`` without the round trip."""
    ic_cols = [f + IC_SUFFIX for f in factor_cols]
    any_present = F.lit(False)
    for c in ic_cols:
        any_present = any_present | F.col(c).isNotNull()
    return wide.where(any_present).select(*KEY, *ic_cols)


def attach_ic(factors: DataFrame, wide: DataFrame) -> DataFrame:
    """Left join of a wide IC table (``<factor>_ic`` columns) onto factor rows by key.

    Only needed when the ICs come from elsewhere (a stored ``etf_ts_ic`` table
    pivoted with :func:`ic_wide`); ICs computed by :func:`rolling_ic` are already
    on the factor rows.
    """
    return factors.join(wide, KEY, "left")
