"""Adjusted price histories and the gaps to fill in the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.cleaning import clean_fund_bars, clean_stock_daily, valid_dated
from panelrank.operators.history import PRICES, adjusted_prices, market_calendar, missing_ranges
from panelrank.operators.membership import member_etf_map
from panelrank.session import materialize
from panelrank.sources.landed import LandedTables


def adjusted_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Prices of every ETF and stock, adjusted for payouts."""
    landed = LandedTables(spark, folder)
    columns = ["ts_code", "trade_date", "pre_close", *PRICES]
    funds = clean_fund_bars(landed.fund_bars).select(F.lit("fund").alias("source"), *columns)
    stocks = clean_stock_daily(landed.stock_daily).select(F.lit("stock").alias("source"), *columns)
    days = valid_dated(landed.fund_bars).select("trade_date").unionByName(valid_dated(landed.stock_daily).select("trade_date"))
    calendar = materialize(market_calendar(days), "market_days")
    return adjusted_prices(funds.unionByName(stocks), calendar, ["source", "ts_code"])


def backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Days missing inside the stored history of each listed stock, as ranges to request again."""
    landed = LandedTables(spark, folder)
    listed = member_etf_map(landed.industry_members, landed.industry_etf).select(F.col("con_code").alias("ts_code"))
    calendar = materialize(market_calendar(valid_dated(landed.stock_daily)), "market_days")
    bars = clean_stock_daily(landed.stock_daily).join(listed, "ts_code", "left_semi")
    return missing_ranges(bars.select("ts_code", "trade_date", "close", "pre_close"), calendar, valid_dated(landed.stock_feed))
