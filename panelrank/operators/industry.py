"""Industry constituents and their statistics.

Industries map to ETFs, stocks belong to industries, and the share of an ETF's
constituent stocks that fell on a day (the loss ratio) is an extra factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text the vendor uses for "no ETF" in the industry -> ETF map.
MISSING_CODE_TEXT = ("nan", "")


def present_code(column: str) -> F.Column:
    """A code column with the missing markers ``nan`` and empty text turned into NULL."""
    c = F.col(column)
    return F.when(~c.isin(*MISSING_CODE_TEXT), c)


def loss_ratio(stock_bars: DataFrame) -> DataFrame:
    """Per ETF and day, the share of constituent rows with ``pct_chg < 0``.

    Rows without an ``etf_code`` are dropped; a missing ``pct_chg`` counts in the
    denominator only.  Partial aggregation runs before the shuffle, so an ETF
    that holds a large share of all stock rows costs one row per map task.
    """
    mapped = stock_bars.where(F.col("etf_code").isNotNull())
    return mapped.groupBy("etf_code", "trade_date").agg(
        (F.count_if(F.col("pct_chg") < F.lit(0.0)) / F.count(F.lit(1))).alias("loss_ratio")
    )


def attach_loss_ratio(factors: DataFrame, losses: DataFrame) -> DataFrame:
    """Left join of the loss ratio onto ETF rows (``ts_code = etf_code``, same day)."""
    renamed = losses.select(F.col("etf_code").alias("ts_code"), "trade_date", "loss_ratio")
    return factors.join(renamed, ["ts_code", "trade_date"], "left")


def tag_constituents(bars: DataFrame, mapping: DataFrame) -> DataFrame:
    """Adds ``etf_code`` to stock bars from a ``(con_code, etf_code)`` map (left join).

    A stock mapped to several ETFs keeps one row, with the smallest code.
    """
    m = mapping.groupBy(F.col("con_code").alias("ts_code")).agg(F.min("etf_code").alias("etf_code"))
    return bars.join(m, "ts_code", "left")
