"""Scores of constituent stocks within their industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.cleaning import clean_stock_daily
from panelrank.operators.factors import FACTOR_COLUMNS, factor_table
from panelrank.operators.ic import rolling_ic
from panelrank.operators.scoring import daily_scores, robust_scores
from panelrank.sources.landed import LandedTables


def stock_scores(bars: DataFrame) -> DataFrame:
    """Score each stock of ``bars`` (clean, with ``etf_code``) against the others of its industry and day.

    Factors and ICs follow the stock's own series, whatever industry its rows name.  Rows
    without an industry count there, but are not scored.  A missing score blanks only its
    own row.
    """
    industry = ["etf_code"]
    wide = rolling_ic(factor_table(bars, carry=industry), FACTOR_COLUMNS, carry=industry)
    scores = daily_scores(wide.where(F.col("etf_code").isNotNull()), FACTOR_COLUMNS, within=industry)
    ranked = robust_scores(scores, skip_missing=True, within=industry)
    return ranked.select("ts_code", "trade_date", "etf_code", F.col("etf_score").alias("stock_score"), "robust_z", "score_rank", "signal")


def stock_scores_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Composite score and robust signal of every stored stock bar within its industry."""
    return stock_scores(clean_stock_daily(LandedTables(spark, folder).stock_daily))
