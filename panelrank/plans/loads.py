"""Load jobs over the landed feeds: universe, snapshots, incremental loads, watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.dates import parse_trade_date, parse_vendor_date
from panelrank.functions.numeric import finite_or_null
from panelrank.operators import loads as ld
from panelrank.operators.cleaning import (
    FUND_BAR_COLUMNS,
    INDEX_BAR_COLUMNS,
    STOCK_BAR_COLUMNS,
    bar_quarantine,
    clean_fund_bars,
    clean_index_bars,
    clean_stock_daily,
)
from panelrank.operators.industry import loss_ratio
from panelrank.operators.membership import industry_member_list as member_list
from panelrank.operators.membership import load_universe as universe_of
from panelrank.operators.membership import member_etf_map as etf_map
from panelrank.sources.landed import LandedTables

AS_OF = "2026-06-30"
SNAPSHOT_YEARS = 3
STOCK_LOOKBACK_DAYS = 365


def _landed(spark: SparkSession, folder: str) -> LandedTables:
    return LandedTables(spark, folder)


def _codes(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    landed = _landed(spark, folder)
    return universe_of(landed.industry_etf, landed.industry_list).where(F.col("kind") == kind)


def load_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Codes the bar loads fetch: listed industry ETFs (fund) and industry indices (index)."""
    landed = _landed(spark, folder)
    return universe_of(landed.industry_etf, landed.industry_list)


def bar_quality_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bar rows that fail validation, with the reason."""
    landed = _landed(spark, folder)
    return bar_quarantine(landed.fund_bars, landed.index_bars, landed.stock_feed)


def stock_daily_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Stored stock bars with parsed dates, one row per stock and day."""
    return clean_stock_daily(_landed(spark, folder).stock_daily)


def constituent_loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each ETF's constituents that fell, per day (the ``etf_loss_ratio`` table)."""
    return loss_ratio(clean_stock_daily(_landed(spark, folder).stock_daily))


def bar_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Three-year snapshot of the listed ETFs' clean bars as of the as-of date."""
    bars = clean_fund_bars(_landed(spark, folder).fund_bars)
    snap = ld.snapshot_load(bars, _codes(spark, folder, "fund"), AS_OF, SNAPSHOT_YEARS)
    return snap.select("ts_code", "trade_date", *FUND_BAR_COLUMNS)


def index_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Three-year snapshot of the listed industry indices' clean bars."""
    bars = clean_index_bars(_landed(spark, folder).index_bars)
    snap = ld.snapshot_load(bars, _codes(spark, folder, "index"), AS_OF, SNAPSHOT_YEARS)
    return snap.select("ts_code", "trade_date", *INDEX_BAR_COLUMNS)


def landing_candidates(feed: DataFrame, codes: DataFrame, columns: list[str], text=("name",)) -> DataFrame:
    """Valid rows of listed codes with their run number, NaN/inf read as NULL."""
    listed = codes.select(F.col("code").alias("ts_code"))
    values = [F.col(c) if c in text else finite_or_null(c).alias(c) for c in columns]
    return (
        feed.withColumn("trade_date", parse_trade_date("trade_date"))
        .where(F.col("trade_date").isNotNull())
        .join(listed, "ts_code", "left_semi")
        .select("batch_no", "arrival_id", "ts_code", "trade_date", *values)
    )


def bar_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ETF table after every landing run, loaded with one table-wide watermark."""
    feed = _landed(spark, folder).fund_bars
    cands = landing_candidates(feed, _codes(spark, folder, "fund"), FUND_BAR_COLUMNS)
    added = ld.replay_runs(cands, AS_OF, SNAPSHOT_YEARS)
    return added.select("ts_code", "trade_date", *FUND_BAR_COLUMNS, F.col("batch_no").cast("int"))


def index_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The index table after every landing run, loaded with one table-wide watermark."""
    feed = _landed(spark, folder).index_bars
    cands = landing_candidates(feed, _codes(spark, folder, "index"), INDEX_BAR_COLUMNS)
    added = ld.replay_runs(cands, AS_OF, SNAPSHOT_YEARS)
    return added.select("ts_code", "trade_date", *INDEX_BAR_COLUMNS, F.col("batch_no").cast("int"))


def load_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid trade date of the stored stock table."""
    stored = _landed(spark, folder).stock_daily.select(parse_trade_date("trade_date").alias("trade_date"))
    return ld.table_watermark(stored)


def code_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid trade date per stored stock."""
    return ld.parsed_watermarks(_landed(spark, folder).stock_daily.select("ts_code", "trade_date"))


def member_etf_map(spark: SparkSession, folder: str) -> DataFrame:
    """Current members of industries with an ETF, with that ETF."""
    landed = _landed(spark, folder)
    return etf_map(landed.industry_members, landed.industry_etf)


def _listed_ranges(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    listed = member_etf_map(spark, folder).select(F.col("con_code").alias("ts_code"), "etf_code")
    marks = ld.parsed_watermarks(landed.stock_daily.select("ts_code", "trade_date"))
    return ld.pending_ranges(listed, marks, AS_OF, STOCK_LOOKBACK_DAYS)


def pending_load_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed stock, the inclusive date range still to load."""
    return _listed_ranges(spark, folder).select("ts_code", "start_date", "end_date")


def industry_member_list(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every listed industry with the list's code and name."""
    landed = _landed(spark, folder)
    return member_list(landed.industry_members, landed.industry_list)


def stock_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """New stock bars to append: each listed stock's landed rows after its watermark.

    Ranges start after each stock's latest stored date, so no stored key can fall
    inside them; the append job still drops stored keys (``new_rows``) so that a
    rerun cannot double a row.
    """
    feed = _landed(spark, folder).stock_feed
    dated = feed.withColumn("trade_date", parse_vendor_date("trade_date")).where(F.col("trade_date").isNotNull())
    rows = ld.rows_in_ranges(dated, _listed_ranges(spark, folder))
    values = [finite_or_null(c).alias(c) for c in STOCK_BAR_COLUMNS]
    first = ld.first_by(
        rows.select("ts_code", "trade_date", "arrival_id", *values, "etf_code"),
        ["ts_code", "trade_date"], ["arrival_id"], [*STOCK_BAR_COLUMNS, "etf_code"],
    )
    return first.select("ts_code", "trade_date", *STOCK_BAR_COLUMNS, "etf_code")


def stock_feed_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming load of the stock feed into a fresh stored table; returns the appended rows.

    The stream runs to completion (available-now trigger) with its checkpoint in a
    new folder under the session's shared folder.
    """
    from panelrank.session import fresh_dir
    from panelrank.streaming.stock_feed import run_stream_load, starting_marks

    landed = _landed(spark, folder)
    listed = member_etf_map(spark, folder).select(F.col("con_code").alias("ts_code"), "etf_code")
    marks = starting_marks(listed, ld.parsed_watermarks(landed.stock_daily.select("ts_code", "trade_date")), AS_OF)
    root = fresh_dir(spark, "stock_feed_stream")
    run_stream_load(spark, landed.path("stock_feed"), marks, f"{root}/stock_daily_appended", f"{root}/checkpoint", AS_OF)
    return spark.read.parquet(f"{root}/stock_daily_appended")


def industry_loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per industry and day, the share of its current member stocks that fell.

    Bars are the clean stored stock bars plus the landed feed's bars for keys not
    stored yet (valid ``yyyyMMdd`` dates, first arrival per key), so industries
    whose stocks are only in the feed (those without an ETF) are covered too.
    A stock counts in every industry where it has a current membership spell.
    """
    landed = _landed(spark, folder)
    stored = clean_stock_daily(landed.stock_daily).select("ts_code", "trade_date", "pct_chg")
    feed = landed.stock_feed.withColumn("trade_date", parse_vendor_date("trade_date")).where(F.col("trade_date").isNotNull())
    landed_first = ld.first_by(
        feed.select("ts_code", "trade_date", "arrival_id", finite_or_null("pct_chg").alias("pct_chg")),
        ["ts_code", "trade_date"], ["arrival_id"], ["pct_chg"],
    )
    bars = stored.unionByName(ld.new_rows(landed_first, stored))
    members = (
        landed.industry_members.where(F.col("out_date").isNull())
        .select(F.col("con_code").alias("ts_code"), F.col("l1_code").alias("industry_code"))
        .distinct()
    )
    return bars.join(members, "ts_code").groupBy("industry_code", "trade_date").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        (F.count_if(F.col("pct_chg") < F.lit(0.0)) / F.count(F.lit(1))).alias("loss_ratio"),
    )
