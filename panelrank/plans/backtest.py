"""Top-N strategies on the robust scores: selection, grid, positions, equity, metrics, shared account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.ranking import average_rank
from panelrank.operators import backtest as bt
from panelrank.operators.cleaning import clean_fund_bars, clean_index_bars
from panelrank.operators.factors import FACTOR_COLUMNS, factor_table, index_factor_input, series_window
from panelrank.operators.ic import ic_suffixes, rolling_ic
from panelrank.operators.membership import industry_names
from panelrank.operators.portfolio import account_curve, account_weights, rebalance_orders
from panelrank.operators.scoring import daily_scores, robust_scores
from panelrank.plans.etf import robust_scores_signals
from panelrank.session import materialize
from panelrank.sources.landed import LandedTables
from panelrank.sources.tables import BOM, read_csv

TOP_N = 10
INIT_CASH = 1_000_000.0
FEE = 0.0001


def top_n_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top-10 by ``score_rank`` (descending average rank at most 10)."""
    return bt.top_n_signals(robust_scores_signals(spark, folder), TOP_N)


def strategy_grid(bars: DataFrame, n: int) -> DataFrame:
    """Clean bars to the dense grid of days and instruments with the close and the top-``n`` flag.

    Each bar's close travels with its factors and scores, so prices and selection never
    have to be joined.  The grid reads them more than once; they are written first.
    """
    priced = ["price"]
    factors = factor_table(bars.withColumn("price", F.col("close")), carry=priced)
    scores = daily_scores(rolling_ic(factors, FACTOR_COLUMNS, carry=priced), FACTOR_COLUMNS, carry=priced)
    entries = bt.top_n_signals(robust_scores(scores, carry=priced), n, carry=priced)
    entries = materialize(entries.select("ts_code", "trade_date", F.col("price").alias("close"), "entry"), "top_n_entries")
    return bt.dense_grid(entries).withColumn("entry", F.coalesce("entry", F.lit(False)))


def aligned_signal_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Common days x common ETFs with the close and the entry flag."""
    return strategy_grid(clean_fund_bars(LandedTables(spark, folder).fund_bars), TOP_N)


def position_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Long position and entry/exit events per ETF and day."""
    return bt.positions(aligned_signal_grid(spark, folder)).select(
        "ts_code", "trade_date", "position", "entered", "exited"
    )


def equity_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Account value and cumulative return per ETF and day."""
    return bt.equity_curve(aligned_signal_grid(spark, folder), INIT_CASH, FEE)


def instrument_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Total and annualised return, maximum drawdown and Sharpe ratio per ETF."""
    return bt.instrument_performance(equity_curves(spark, folder))


def top_n_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Means over ETFs of the four metrics, rounded to four decimals."""
    return bt.performance_summary(instrument_performance(spark, folder))


def signal_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many ETFs the top-10 selection holds, enters and drops.

    An ETF is entered on a day when it is selected and was not selected on its
    previous scored row (or has none), and dropped when it was selected on its
    previous row but not now.  Turnover drives trading costs.
    """
    entries = top_n_entries(spark, folder)
    before = F.coalesce(F.lag("entry", 1).over(series_window()), F.lit(False))
    flagged = entries.select("trade_date", "entry", (F.col("entry") & ~before).alias("_in"), (~F.col("entry") & before).alias("_out"))
    return flagged.groupBy("trade_date").agg(
        F.count_if("entry").alias("n_selected"),
        F.count_if("_in").alias("n_entered"),
        F.count_if("_out").alias("n_dropped"),
    )


INDUSTRY_TOP_N = 5


def industry_rotation_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Sector rotation: the account value per industry and day of the top-5 strategy on industry indices.

    The five industries with the highest ``score_rank`` are held each day, priced on
    the index close, with the same all-in accounts and fee as the ETF strategy.
    """
    landed = LandedTables(spark, folder)
    grid = strategy_grid(index_factor_input(clean_index_bars(landed.index_bars)), INDUSTRY_TOP_N)
    curve = bt.equity_curve(grid, INIT_CASH, FEE).join(industry_names(landed.industry_list), "ts_code", "left")
    return curve.select("ts_code", "industry_name", "trade_date", "position", "ret", "equity", "cum_return")


def industry_rotation_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The summary metrics of the sector rotation, to compare it with the ETF strategy."""
    return bt.performance_summary(bt.instrument_performance(industry_rotation_curves(spark, folder)))


def _shared_account(spark: SparkSession, folder: str) -> DataFrame:
    return account_weights(aligned_signal_grid(spark, folder))


def rebalance_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What one account in equal parts of the selected ETFs buys, sells and trims each day."""
    return rebalance_orders(_shared_account(spark, folder))


def portfolio_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value of that account after fees, against holding all ETFs equally."""
    return account_curve(_shared_account(spark, folder), INIT_CASH, FEE)


def portfolio_curve_from_csv(spark: SparkSession, prices: str, scores: str, n: int = TOP_N) -> DataFrame:
    """The same curve from CSV files of prices (ts_code, trade_date, close) and scores
    (ts_code, trade_date, score_rank).

    Columns may stand in any order beside others, and dates may be written as
    ``yyyyMMdd`` or ``yyyy-MM-dd``.  Rows without a valid date are left out, and of
    rows that repeat a key the one with the largest value counts.
    """

    def table(path: str, value: str) -> DataFrame:
        header = spark.read.csv(path, header=True).columns
        types = {"trade_date": "date", value: "double"}
        rows = read_csv(spark, path, ", ".join(f"`{c}` {types.get(c.lstrip(BOM), 'string')}" for c in header))
        return rows.where(F.col("trade_date").isNotNull()).groupBy("ts_code", "trade_date").agg(F.max(value).alias(value))

    grid = bt.align_panels(table(prices, "close"), bt.top_n_signals(table(scores, "score_rank"), n))
    return account_curve(account_weights(grid), INIT_CASH, FEE)


def strategy_parameter_sweep(
    spark: SparkSession, folder: str, windows: Sequence[int] = (40, 60, 120), sizes: Sequence[int] = (5, 10, 15)
) -> DataFrame:
    """The strategy's summary metrics for each IC window and selection size, free of look-ahead.

    The bars are read and their factors computed once.  One pass over each series gives
    the ICs of all windows; from there on the parameters are columns like any other, and
    each combination has its own accounts on the same days and ETFs.
    """
    priced = ["price"]
    bars = clean_fund_bars(LandedTables(spark, folder).fund_bars).withColumn("price", F.col("close"))
    wide = rolling_ic(factor_table(bars, carry=priced), FACTOR_COLUMNS, window=windows, ic_lag=1, carry=priced)
    suffixes = ic_suffixes(windows)
    scores = daily_scores(wide, FACTOR_COLUMNS, carry=priced, suffixes=list(suffixes))
    by_window = F.array(*[F.struct(F.lit(w).alias("ic_window"), F.col(f"etf_score{s}").alias("etf_score")) for s, w in suffixes.items()])
    scores = robust_scores(scores.select("ts_code", "trade_date", "price", F.inline(by_window)), within=["ic_window"], carry=priced)
    rank = average_rank("score_rank", ["ic_window", "trade_date"], descending=True)
    ranked = scores.select("ts_code", "trade_date", "price", F.struct("ic_window", rank.alias("rank")).alias("at"))
    ranked = ranked.groupBy("ts_code", "trade_date").agg(F.max("price").alias("close"), F.map_from_entries(F.collect_list("at")).alias("ranks"))
    settings = F.array(*[F.struct(F.lit(w).alias("ic_window"), F.lit(n).alias("top_n")) for w in windows for n in sizes])
    grid = bt.dense_grid(materialize(ranked, "ranks_by_window")).select("*", F.inline(settings))
    grid = grid.withColumn("entry", F.coalesce(F.try_element_at("ranks", "ic_window") <= F.col("top_n"), F.lit(False)))
    account = ["ic_window", "top_n", "ts_code"]
    curve = bt.equity_curve(grid.drop("ranks"), INIT_CASH, FEE, account)
    return bt.performance_summary(bt.instrument_performance(curve, account=account), by=["ic_window", "top_n"])
