"""Per-instrument time-series factors.

Offsets count rows, not days: ``x[-k]`` is the value ``k`` bars earlier for the
same instrument, absent before its first bar, so suspensions do not matter.
All factors of one table share one window specification, so Spark plans a single
exchange by instrument and a single sort for all of them.  An instrument's
series is bounded by the trading calendar, so these partitions stay small
however many instruments the panel holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions.numeric import finite_or_null, growth, ratio

# The eight factor columns, in stored order.
FACTOR_COLUMNS = [
    "volatility_ratio",
    "deviation_5d",
    "prev_return",
    "momentum_7d",
    "volume_momentum_7d",
    "momentum_21d",
    "volatility_21d",
    "bias_10d",
]


def series_window(code: str | Sequence[str] = "ts_code", date: str = "trade_date"):
    """Rows of one instrument in date order."""
    return Window.partitionBy(code if isinstance(code, str) else list(code)).orderBy(date)


def trailing(n: int, code: str = "ts_code", date: str = "trade_date"):
    """The current row and the ``n - 1`` rows before it."""
    return series_window(code, date).rowsBetween(1 - n, Window.currentRow)


def running(code: str | Sequence[str] = "ts_code", date: str = "trade_date"):
    """Every row up to and including the current one."""
    return series_window(code, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_window(agg, column: str, n: int) -> Column:
    """``agg(column)`` over the last ``n`` rows, NULL unless all ``n`` are present."""
    w = trailing(n)
    return F.when(F.count(column).over(w) == F.lit(n), agg(column).over(w))


def volatility_ratio(pct_chg="pct_chg", high="high", low="low", pre_close="pre_close") -> Column:
    """``pct_chg / ((high - low) / pre_close)``; NULL on a flat bar.

    ``pct_chg`` is in percent and the range is a fraction, so the ratio is the
    range-normalised move times 100.
    """
    return ratio(pct_chg, ratio(F.col(high) - F.col(low), pre_close))


def prev_return(close: str = "close") -> Column:
    """``close / close[-1] - 1``: the return into the current row."""
    return growth(close, F.lag(close, 1).over(series_window()))


def momentum(column: str, n: int) -> Column:
    """``x / x[-n] - 1``."""
    return growth(column, F.lag(column, n).over(series_window()))


def moving_average(column: str, n: int) -> Column:
    """Mean of the current and ``n - 1`` earlier values, NULL unless all exist."""
    return full_window(F.avg, column, n)


def ma_deviation(close: str, ma: Column) -> Column:
    """``(close - ma) / ma``."""
    return ratio(F.col(close) - ma, ma)


def carried_close(close: str = "close") -> Column:
    """Close carried forward over missing values."""
    return F.last(close, ignorenulls=True).over(running())


def add_daily_return(df: DataFrame, close: str = "close", out: str = "daily_return") -> DataFrame:
    """Return on the forward-filled close, so a missing close does not break the series."""
    filled = df.withColumn("_filled", carried_close(close))
    return filled.withColumn(out, growth("_filled", F.lag("_filled", 1).over(series_window()))).drop("_filled")


def rolling_volatility(returns: str = "daily_return", n: int = 21) -> Column:
    """Sample standard deviation over ``n`` rows, NULL unless all are present (not annualised)."""
    return full_window(F.stddev_samp, returns, n)


def factor_table(bars: DataFrame, extra: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """The eight factors for every bar, warm-up rows kept.

    ``bars`` needs ts_code, trade_date, close, high, low, pre_close, pct_chg, vol.
    ``extra`` columns are carried through unchanged after the factors (for
    instance an additional factor joined beforehand), and so are ``carry`` columns of
    any type, which are no factors.
    """
    base = bars.select("ts_code", "trade_date", "close", "high", "low", "pre_close", "pct_chg", "vol", *extra, *carry)
    with_returns = add_daily_return(base)
    out = with_returns.select(
        "ts_code",
        "trade_date",
        volatility_ratio().alias("volatility_ratio"),
        ma_deviation("close", moving_average("close", 5)).alias("deviation_5d"),
        prev_return().alias("prev_return"),
        momentum("close", 7).alias("momentum_7d"),
        momentum("vol", 7).alias("volume_momentum_7d"),
        momentum("close", 21).alias("momentum_21d"),
        rolling_volatility("daily_return", 21).alias("volatility_21d"),
        ma_deviation("close", moving_average("close", 10)).alias("bias_10d"),
        *extra,
        *carry,
    )
    return out.select("ts_code", "trade_date", *[finite_or_null(c).alias(c) for c in [*FACTOR_COLUMNS, *extra]], *carry)


def index_factor_input(clean_index: DataFrame) -> DataFrame:
    """Index bars renamed to the ETF layout: ``pct_chg`` is ``pct_change``.

    ``pre_close`` is already derived as ``close - change`` by the cleaning step.
    """
    return clean_index.withColumnRenamed("pct_change", "pct_chg")
