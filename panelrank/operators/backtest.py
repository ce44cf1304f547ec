"""Top-N strategy performance, computed in closed form with window functions.

Each instrument is its own long-only account that buys with all its cash at
the close on entry and sells everything at the close on exit.  With ``px`` the
close carried forward over missing prices and ``pos`` the held position, one
day's growth factor is::

    g = (px / px[-1] if pos[-1] = 1 else 1) * (1/(1+fee) on entry, (1-fee) on exit, else 1)

and the account value is ``init_cash * product(g)`` over the days so far, a
running product per instrument.  No order-by-order simulation is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.ranking import average_rank
from panelrank.operators.factors import running, series_window
from panelrank.session import materialize

PERIODS_PER_YEAR = 365
#: Columns that tell one account from another.
ACCOUNT = ("ts_code",)


def top_n_signals(scores: DataFrame, n: int = 10, column: str = "score_rank", carry: Sequence[str] = ()) -> DataFrame:
    """Per day, ``entry`` where the descending average rank of ``column`` is at most ``n``.

    A missing value has no rank and is not an entry; ``exit`` is ``not entry``.
    Ties can select more or fewer than ``n`` rows.  ``carry`` columns are kept.
    """
    ranked = scores.select(
        "ts_code", "trade_date", *carry, column,
        average_rank(column, ["trade_date"], descending=True).alias("avg_rank"),
    )
    entry = F.coalesce(F.col("avg_rank") <= F.lit(float(n)), F.lit(False))
    return ranked.withColumns({"entry": entry, "exit": ~entry})


def dense_grid(rows: DataFrame, days: DataFrame | None = None, codes: DataFrame | None = None) -> DataFrame:
    """Every code on every day, with the columns of ``rows`` where it has a row, else NULL.

    ``rows`` has one row per (ts_code, trade_date); days and codes are its own if none are
    given.  It is read more than once, so pass a written table.  All days fit in one
    array, as only the trading calendar bounds their number: it is sent to each code, and
    the grid meets ``rows`` in a single join.
    """
    days = rows if days is None else days
    codes = rows.select("ts_code").distinct() if codes is None else codes
    calendar = days.agg(F.collect_set("trade_date").alias("_days")).withColumn("_k", F.lit(0))
    grid = codes.withColumn("_k", F.lit(0)).join(F.broadcast(calendar), "_k").select("ts_code", F.explode("_days").alias("trade_date"))
    return grid.join(rows, ["ts_code", "trade_date"], "left")


def align_panels(prices: DataFrame, entries: DataFrame) -> DataFrame:
    """Dense grid of common days x common codes with ``close`` and ``entry``.

    ``prices`` has (ts_code, trade_date, close); ``entries`` has (ts_code,
    trade_date, entry), each with one row per key.  A missing price is NULL, a missing
    entry is false.  Both are read once and brought together by a keyed aggregate.
    """
    px = prices.select("ts_code", "trade_date", "close", F.lit(True).alias("_priced"))
    en = entries.select("ts_code", "trade_date", "entry", F.lit(True).alias("_ranked"))
    names = ["close", "entry", "_priced", "_ranked"]
    both = px.unionByName(en, allowMissingColumns=True).groupBy("ts_code", "trade_date").agg(*[F.max(c).alias(c) for c in names])
    both = materialize(both, "priced_entries")

    def common(column: str) -> DataFrame:
        seen = both.groupBy(column).agg(F.max("_priced").alias("_p"), F.max("_ranked").alias("_r"))
        return seen.where(F.col("_p") & F.col("_r")).select(column)

    grid = dense_grid(both, common("trade_date"), common("ts_code"))
    return grid.select("ts_code", "trade_date", "close", F.coalesce("entry", F.lit(False)).alias("entry"))


def positions(grid: DataFrame, account: Sequence[str] = ACCOUNT) -> DataFrame:
    """Adds ``position`` (0/1), ``entered`` and ``exited``.

    The position follows ``entry`` on rows with a price and is carried over rows
    without one; it starts flat.  Each combination of the ``account`` columns is an
    account of its own.
    """
    decided = F.when(F.col("close").isNotNull(), F.col("entry").cast("int"))
    with_pos = grid.withColumn(
        "position", F.coalesce(F.last(decided, ignorenulls=True).over(running(account)), F.lit(0)).cast("int")
    )
    before = F.coalesce(F.lag("position", 1).over(series_window(account)), F.lit(0))
    return with_pos.withColumns(
        {
            "entered": (F.col("position") == 1) & (before == 0),
            "exited": (F.col("position") == 0) & (before == 1),
        }
    )


def equity_curve(
    grid: DataFrame, init_cash: float = 1_000_000.0, fee: float = 0.0001, account: Sequence[str] = ACCOUNT
) -> DataFrame:
    """Per account and day: position, daily return ``ret``, ``equity`` and ``cum_return``."""
    ts = series_window(account)
    pos = positions(grid, account).withColumn("_px", F.last("close", ignorenulls=True).over(running(account)))
    held = F.coalesce(F.lag("position", 1).over(ts), F.lit(0)) == 1
    price_move = F.when(held, F.try_divide(F.col("_px"), F.lag("_px", 1).over(ts))).otherwise(F.lit(1.0))
    cost = (
        F.when(F.col("entered"), F.lit(1.0) / F.lit(1.0 + fee))
        .when(F.col("exited"), F.lit(1.0 - fee))
        .otherwise(F.lit(1.0))
    )
    growth = pos.withColumn("_g", price_move * cost)
    curve = growth.withColumn("equity", F.lit(init_cash) * F.product("_g").over(running(account)))
    return curve.select(
        *account, "trade_date", "position",
        (F.col("_g") - F.lit(1.0)).alias("ret"),
        "equity",
        (F.col("equity") / F.lit(init_cash) - F.lit(1.0)).alias("cum_return"),
    )


def instrument_performance(
    curve: DataFrame, periods_per_year: int = PERIODS_PER_YEAR, account: Sequence[str] = ACCOUNT
) -> DataFrame:
    """Per account: days, total and annualised return, maximum drawdown, Sharpe ratio.

    The Sharpe ratio is ``mean(ret) / std(ret) * sqrt(periods)`` without a
    risk-free rate, NULL when the deviation is 0 or undefined.
    """
    peak = F.max("equity").over(running(account))
    with_dd = curve.withColumn("_dd", F.col("equity") / peak - F.lit(1.0))
    agg = with_dd.groupBy(*account).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max_by("cum_return", "trade_date").alias("total_return"),
        F.min("_dd").alias("max_drawdown"),
        F.avg("ret").alias("_mean"),
        F.stddev_samp("ret").alias("_std"),
    )
    sharpe = F.try_divide(F.col("_mean"), F.col("_std")) * F.lit(periods_per_year ** 0.5)
    annual = F.pow(F.lit(1.0) + F.col("total_return"), F.lit(float(periods_per_year)) / F.col("n_days")) - F.lit(1.0)
    return agg.select(
        *account, "n_days", "total_return", annual.alias("annualized_return"),
        "max_drawdown", F.when(F.col("_std") != F.lit(0.0), sharpe).alias("sharpe_ratio"),
    )


def performance_summary(perf: DataFrame, decimals: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Means over instruments of the four metrics, rounded half-even; a row for each ``by`` group."""
    metrics = ["total_return", "annualized_return", "max_drawdown", "sharpe_ratio"]
    return perf.groupBy(*by).agg(*[F.bround(F.avg(m), decimals).alias(m) for m in metrics])


def panel_matrix(df: DataFrame, value: str, codes: list[str]) -> DataFrame:
    """Day x code matrix of ``value`` for a listed set of codes (for output only).

    A repeated (day, code) is an error rather than a silent choice.
    """
    counted = df.groupBy("trade_date", "ts_code").agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias(value))
    checked = counted.withColumn(
        value, F.when(F.col("_n") > 1, F.raise_error(F.lit("duplicate (trade_date, ts_code)"))).otherwise(F.col(value))
    )
    return checked.groupBy("trade_date").pivot("ts_code", codes).agg(F.first(value))
