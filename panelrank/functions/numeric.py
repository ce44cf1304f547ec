"""Null-safe arithmetic: no NaN or infinity leaves an operator, and a division by
zero or by NULL gives NULL instead of an error under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """NaN, +inf and -inf become NULL; other values pass unchanged."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def growth(current: Column | str, earlier: Column | str) -> Column:
    """``current / earlier - 1``, NULL when ``earlier`` is 0 or either is NULL."""
    return ratio(current, earlier) - F.lit(1.0)


def clip_between(x: Column | str, lo: Column, hi: Column) -> Column:
    """Clip to ``[lo, hi]`` keeping NULL as NULL (``least``/``greatest`` skip NULLs)."""
    v = _col(x)
    return F.when(v.isNotNull(), F.least(F.greatest(v, lo), hi))
